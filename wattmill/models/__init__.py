"""Models trained on the readings: load shapes, peer groups, forecasting and anomaly detection."""
