"""Data sources and sinks: exports, CSV deliveries, the warehouse and databases."""
