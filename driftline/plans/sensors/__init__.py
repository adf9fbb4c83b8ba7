"""Count windows, pattern matching, last-value tracking and forecasting for sensor readings."""
