"""Structured Streaming jobs that keep validated bars, envelope records, summaries and the warehouse current."""
