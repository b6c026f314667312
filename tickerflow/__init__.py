"""tickerflow: a PySpark analytics engine for daily stock-bar data.

It validates raw bar fetches, keeps one canonical bar per ticker and day, joins
company profiles, computes row metrics, rolling indicators, peer comparisons and
risk figures, loads a star-schema warehouse idempotently, builds chart-ready
tables and keeps them current with Structured Streaming.

Every operator is a plain ``DataFrame -> DataFrame`` function; ``tickerflow.jobs``
wires them to the raw tables for end-to-end runs.
"""

__version__ = "0.1.0"
