"""Container volume: monthly history, model features, explanations and forecasts."""
