"""Models built on the warehouse: forecasting, volatility, anomaly detection, segmentation and lifecycle management."""
