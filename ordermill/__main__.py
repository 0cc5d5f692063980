"""Entry point for ``python -m ordermill``. Also serves as the application file for ``spark-submit``."""

import sys

from ordermill.cli import main

if __name__ == "__main__":
    sys.exit(main())
