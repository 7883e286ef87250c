"""Jobs that incrementally update stored tables as sessions, requests and forecasts arrive."""
