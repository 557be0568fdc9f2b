"""Models trained on the trip fact table: tariffs, predictions, forecasts and clusters."""
