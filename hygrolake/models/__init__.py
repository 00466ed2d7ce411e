"""Statistical models for the sensor fleet: baselines, forecasting and fault detection."""
