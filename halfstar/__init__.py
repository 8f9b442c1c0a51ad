"""Rating analytics on Apache Spark: ingest, profile, split, fit, tune, score and monitor."""

__version__ = "0.1.0"
