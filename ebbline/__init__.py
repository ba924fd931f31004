"""Subscriber-attrition analytics on Apache Spark: load, clean, profile, model and monitor."""

__version__ = "0.1.0"
