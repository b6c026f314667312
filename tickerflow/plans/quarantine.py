"""Validation that writes valid rows and rejected ones beside each other, in one pass over the input."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tickerflow.functions.text import TICKER_PATTERN
from tickerflow.operators import cleaning
from tickerflow.sources import envelopes


class Split(NamedTuple):
    """``kept`` and ``rejected`` rows as stored, and how many there are of each."""

    kept: DataFrame
    rejected: DataFrame
    counts: dict[str, int]


def write_split(rows: DataFrame, fails: Column, kept: list[Column], rejected: list[Column], folder: str) -> Split:
    """Write each row once under ``folder``: as ``kept`` columns, or where ``fails`` holds as ``rejected`` columns.

    Both kinds lie in one table, whose column ``failed`` tells them apart: a folder for each
    would make every task sort all of its rows first. They are counted while they are written.
    """
    seen = Observation("split")
    parts = rows.select(F.when(~fails, F.struct(*kept)).alias("kept"), F.when(fails, F.struct(*rejected)).alias("rejected"), fails.alias("failed"))
    counted = parts.observe(seen, F.count_if(~F.col("failed")).alias("kept"), F.count_if("failed").alias("rejected"))
    counted.write.parquet(folder)
    table = rows.sparkSession.read.schema(parts.schema).parquet(folder)
    return Split(table.filter("not failed").select("kept.*"), table.filter("failed").select("rejected.*"), seen.get)


def split_bars(raw: DataFrame, folder: str, more: tuple[str, ...] = (), ticker_pattern: str = TICKER_PATTERN) -> Split:
    """Raw bar fetches as canonical valid bars, with the columns ``more`` kept beside them, and rejects with their reason."""
    flagged = cleaning.flag_bars(raw, ticker_pattern)
    kept = [F.col(c) for c in ("batch_id", "fetched_at", "period", *more)] + cleaning.canonical_bar_columns()
    return write_split(flagged, F.col("reject_reason").isNotNull(), kept, [F.col(c) for c in (*raw.columns, "reject_reason")], folder)


def split_envelope_bars(records: DataFrame, folder: str, ticker_pattern: str = TICKER_PATTERN) -> Split:
    """Records flattened from extract envelopes as canonical valid bars, and rejects with their reason."""
    flagged = cleaning.flag_envelope_records(records, ticker_pattern)
    rejected = [F.col(c) for c in (*records.columns, "reject_reason")]
    return write_split(flagged, F.col("reject_reason").isNotNull(), cleaning.envelope_bar_columns(), rejected, folder)


def split_envelopes(batches: DataFrame, folder: str) -> Split:
    """Extract envelopes as one typed record per delivered bar, and the envelopes whose body does not parse."""
    rows = envelopes.records_and_unparsed(batches)
    return write_split(rows, ~F.col("parsed"), envelopes.record_columns(), [F.col(c) for c in envelopes.ENVELOPE_FIELDS], folder)
