"""Models trained on order lines: segmentation, scoring, forecasting, estimation and recommendations."""
