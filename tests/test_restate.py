"""Corrections of stored facts, and profiles with missing columns, by hand on made-up rows."""

from __future__ import annotations

import datetime as dt

from tickerflow.operators import company, history
from tickerflow.sources import tables


def test_missing_profile_columns_are_null(spark, scratch):
    spark.createDataFrame([("AAA", "Tools")], "ticker string, sector string").write.parquet(f"{scratch}/company_profiles.parquet")
    row = tables.company_profiles(spark, scratch).first()
    assert (row.ticker, row.sector, row.market_cap, len(row)) == ("AAA", "Tools", None, len(tables.PROFILE_COLUMNS))
