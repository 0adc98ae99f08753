"""Spark jobs that load, maintain and report on a planning warehouse for cut-flower farms."""

__version__ = "0.1.0"
