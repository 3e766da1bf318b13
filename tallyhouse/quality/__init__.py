"""Data quality: the pre-publish quality gate, constraint checks, and diagnostic audits."""
