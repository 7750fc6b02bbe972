"""DataFrame-to-DataFrame operators on bars, indicators, forecasts and notifications."""
