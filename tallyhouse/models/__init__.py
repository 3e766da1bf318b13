"""Models published daily: the staging table, the revenue ranking and two materialized reports."""
