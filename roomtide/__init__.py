"""Room occupancy analytics on Spark, from sensor file ingestion to real-time prediction routing."""

__version__ = "0.1.0"
