"""Training, tuning and applying the forecasting models."""
