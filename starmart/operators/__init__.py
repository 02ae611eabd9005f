"""DataFrame transformations for the star schema, its metrics and forecasts."""
