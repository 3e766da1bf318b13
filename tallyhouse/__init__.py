"""Order analytics on Spark: incremental star-schema loads, quality gates and reports."""

__version__ = "0.1.0"
