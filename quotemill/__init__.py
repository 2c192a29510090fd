"""Market time series on Spark: quote ingestion, windowed tick aggregation, history, reporting and forecasting."""

__version__ = "0.2.0"
