"""Reports in addition to the weekly report, computed from the star schema's fact and dimension tables."""
