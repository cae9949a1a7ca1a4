"""Warehouse, telemetry and ledger analytics for a multi-service online game, on Apache Spark."""

__version__ = "0.2.0"
