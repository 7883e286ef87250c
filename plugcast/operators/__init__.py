"""DataFrame transformations for sessions, panels, predictions and forecasts."""
