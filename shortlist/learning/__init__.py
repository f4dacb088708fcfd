"""Models fitted to the logs: priors, day effects, forecasts and segments."""
