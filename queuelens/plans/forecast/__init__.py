"""Features, models and predictions for forecasting the next wait time."""
