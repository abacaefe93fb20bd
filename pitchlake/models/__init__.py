"""Team rating and forecasting models trained on match results."""
