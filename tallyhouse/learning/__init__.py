"""Predictive models on warehouse data. Each model trains only on rows before its cutoff."""
