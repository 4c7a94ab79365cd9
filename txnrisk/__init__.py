"""Transaction-risk analytics on Spark: ingestion, profiling, modeling and risk policies for payment accounts."""

__version__ = "0.1.0"
