"""Kept and rejected rows of one validating pass."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import functions as F

from tickerflow import testing
from tickerflow.operators import cleaning
from tickerflow.plans import quarantine
from tickerflow.sources import envelopes, tables


def rows(df):
    return testing.normalized([tuple(r) for r in df.collect()])


def test_bars_split_in_one_pass(spark, odd_root, scratch):
    raw = tables.bar_fetches(spark, odd_root)
    split = quarantine.split_bars(raw, f"{scratch}/bars")
    assert rows(split.kept) == rows(cleaning.clean_bars(raw)) and rows(split.rejected) == rows(cleaning.rejected_bars(raw))
    assert split.counts == {"kept": split.kept.count(), "rejected": split.rejected.count()}
    assert sum(split.counts.values()) == raw.count() and min(split.counts.values()) > 0


def test_split_is_one_table(spark, odd_root, scratch):
    """A folder for each kind would make every task sort all of its rows before it writes them."""
    quarantine.split_bars(tables.bar_fetches(spark, odd_root), f"{scratch}/bars")
    assert not [p for p in Path(scratch, "bars").iterdir() if p.is_dir()]


def test_envelopes_split_in_one_pass(spark, small_root, scratch):
    whole = tables.extract_batches(spark, small_root).filter("batch_id < '8'")
    # A made-up envelope cut off on its way.
    batches = whole.unionByName(whole.limit(1).withColumns({"batch_id": F.lit("cut"), "body": F.expr("left(body, 40)")}))
    split = quarantine.split_envelopes(batches, f"{scratch}/envelopes")
    assert rows(split.rejected) == rows(envelopes.unparseable_envelopes(batches)) and split.counts["rejected"] > 0
    bars = quarantine.split_envelope_bars(split.kept, f"{scratch}/bars")
    assert sum(bars.counts.values()) == split.counts["kept"]
    assert rows(bars.rejected) == rows(cleaning.rejected_envelope_bars(envelopes.flatten_envelopes(batches)))


def test_nothing_to_split(spark, odd_root, scratch):
    split = quarantine.split_bars(tables.bar_fetches(spark, odd_root).filter("false"), f"{scratch}/none")
    assert split.kept.count() == split.rejected.count() == 0 and split.counts == {"kept": 0, "rejected": 0}
