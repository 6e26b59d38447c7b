"""Glidepath: Spark jobs for predicting landing times from flight feeds."""

__version__ = "0.1.0"
