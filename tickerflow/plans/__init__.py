"""Composed plans: the full enrichment, the warehouse load and the dashboard tables."""
