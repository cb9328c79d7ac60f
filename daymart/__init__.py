"""Turn hourly forecasts into quality-checked daily decisions for any number of locations."""
