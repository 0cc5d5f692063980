"""Models trained on order data: forecasting, scoring, segmentation and recommendations."""
