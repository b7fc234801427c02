"""DataFrame operators: cleaning, deduplication, geocoding, clustering,
forecasting and backtesting."""
