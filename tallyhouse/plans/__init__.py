"""Warehouse ETL jobs: setup, extraction, incremental load and the daily pipeline."""
