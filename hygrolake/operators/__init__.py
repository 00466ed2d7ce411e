"""Generic time series operators that stay parallel under data skew. They contain no sensor-specific logic."""
