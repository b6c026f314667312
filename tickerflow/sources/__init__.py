"""Readers and writers: raw tables, extract envelopes, the quote provider, JDBC and JSON sinks."""
