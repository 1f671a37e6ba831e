"""A bank ledger data warehouse on Spark: ingestion, daily marts, trial balance and analytics."""

__version__ = "0.1.0"
