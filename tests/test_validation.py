"""Validation of raw bars and envelopes on made-up faulty rows."""

from __future__ import annotations

import datetime as dt
import json
import math


from tickerflow.operators import cleaning
from tickerflow.sources import envelopes

from helpers import RAW_SCHEMA

TS = dt.datetime(2024, 3, 1, 15, 0, 0)


def _raw(ticker="ABC", date="2024-02-28", o=10.0, h=11.0, lo=9.0, c=10.5, v=100, d=0.0):
    return ("b1", TS, "1mo", ticker, date, o, h, lo, c, v, d)


def test_each_fault_is_rejected_with_its_reason(spark):
    # Made-up rows, one fault each, plus rows that must pass.
    rows = [
        (_raw(o=None), "missing_field"),
        (_raw(ticker=None), "bad_ticker"),
        (_raw(ticker="BRK-B"), "bad_ticker"),
        (_raw(ticker="TOOLONG"), "bad_ticker"),
        (_raw(h=float("nan")), "bad_number"),
        (_raw(h=float("inf")), "bad_number"),
        (_raw(d=float("nan")), "bad_number"),
        (_raw(o=0.0, lo=0.0), "non_positive_price"),
        (_raw(v=-1), "negative_volume"),
        (_raw(c=12.0), "inconsistent_ohlc"),
        (_raw(date=""), "bad_date"),
        (_raw(date="2024-02-30"), "bad_date"),
        (_raw(date="12/03/2024"), "bad_date"),
        (_raw(date="2024-02-28\n"), "bad_date"),
        (_raw(ticker="ABC\u0085"), "bad_ticker"),
        (_raw(ticker=" \tabc "), None),
        (_raw(v=0), None),
        (_raw(date="2024-02-28T00:00:00Z"), None),
        (_raw(date="2024-02-28 00:00:00-05:00", d=None), None),
    ]
    df = spark.createDataFrame([r for r, _ in rows], RAW_SCHEMA)
    reasons = [r["reject_reason"] for r in cleaning.with_reject_reason(df).collect()]
    assert reasons == [want for _, want in rows]
    clean = cleaning.clean_bars(df).collect()
    assert len(clean) + cleaning.rejected_bars(df).count() == df.count()
    assert {r["ticker"] for r in clean} == {"ABC"}
    assert {r["trade_date"] for r in clean} == {dt.date(2024, 2, 28)}
    assert all(r["dividend"] == 0.0 for r in clean)


def test_prices_round_half_up(spark):
    df = spark.createDataFrame([_raw(o=10.00005, h=11.00015, lo=9.99994, c=10.5)], RAW_SCHEMA)
    r = cleaning.clean_bars(df).first()
    assert (r["open"], r["high"], r["low"]) == (10.0001, 11.0002, 9.9999)


def _envelope(batch, data, requested="AAA,BBB"):
    return (batch, TS, requested, "1mo", json.dumps({"batch_id": batch, "data": data}))


ENV_SCHEMA = "batch_id string, received_at timestamp, requested string, period string, body string"


def test_envelope_numbers_tokens_and_errors(spark):
    # Made-up envelope bodies: a bare NaN token, a string "NaN", a fractional volume, an error entry.
    record = {"Date": "2024-02-28", "Open": 10, "High": "11.5", "Low": 9, "Close": 10.5, "Volume": 12.7,
              "Ticker": "AAA", "sector": None}
    body = json.dumps({"batch_id": "e1", "data": {"AAA": [record, {**record, "Open": "NaN"}],
                                                  "BBB": {"error": "No data"}, "ZZZ": {"error": "boom"}}})
    body = body.replace('"Low": 9', '"Low": NaN', 1)
    truncated = body[: len(body) // 2]
    df = spark.createDataFrame([("e1", TS, "AAA, bbb ,BBB,,CCC", "1mo", body), ("e1", TS, "AAA", "1mo", body),
                                ("e2", TS, "AAA", "1mo", truncated)], ENV_SCHEMA)
    flat = envelopes.flatten_envelopes(df).orderBy("record_no").collect()
    assert len(flat) == 2
    assert flat[0]["high"] == 11.5 and math.isnan(flat[0]["low"]) and flat[0]["volume"] == 12.7
    assert flat[1]["open"] is None
    errors = {(r["batch_id"], r["ticker"]): r["error"] for r in envelopes.extract_errors(df).collect()}
    assert errors == {("e1", "bbb"): None, ("e1", "BBB"): "No data", ("e1", "CCC"): None, ("e1", "ZZZ"): "boom",
                      ("e2", "AAA"): None}
    assert [r["batch_id"] for r in envelopes.unparseable_envelopes(df).collect()] == ["e2"]
    reasons = cleaning.rejected_envelope_bars(envelopes.flatten_envelopes(df)).select("reject_reason").collect()
    assert sorted(r[0] for r in reasons) == ["bad_number", "missing_field"]


def test_envelopes_keep_good_records_beside_bad_ones(spark):
    # Bodies made up for the test: an element that is no record, far-off tokens, text after the end, objects without an error.
    bodies = ['{"data": {"AAA": [{"Ticker": "AAA", "Low":' + " " * 40 + 'NaN}, 7]}}', '{"data": {"AAA": []}} more', '{"data": {"AAA": {"note": "x"}}}']
    df = spark.createDataFrame([(f"e{k}", TS, "AAA", "1mo", b) for k, b in enumerate(bodies)], ENV_SCHEMA)
    flat = envelopes.flatten_envelopes(df).orderBy("record_no").collect()
    assert [(r["ticker"], r["record_no"]) for r in flat] == [("AAA", 0), (None, 1)] and math.isnan(flat[0]["low"])
    assert [r["batch_id"] for r in envelopes.unparseable_envelopes(df).collect()] == ["e1"]
    assert [r["batch_id"] for r in envelopes.extract_errors(df).collect()] == ["e1"]


def test_numeric_sanitising(spark):
    df = spark.createDataFrame([_raw(o=float("nan"), h=float("-inf"), lo=1.23456, c=None, d=2.00005)], RAW_SCHEMA)
    r = cleaning.sanitize_numeric(df).first()
    assert (r["open"], r["high"], r["low"], r["close"], r["dividend"]) == (None, None, 1.2346, None, 2.0001)
    assert r["ticker"] == "ABC" and r["volume"] == 100
