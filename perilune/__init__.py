"""A medallion data lake for mission telemetry and space weather, built on PySpark DataFrames."""

__version__ = "0.1.0"
