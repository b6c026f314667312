"""Extract envelopes: JSON bodies ``{"batch_id", "data": {ticker: [records] | {"error": text}}}``.

Bodies are parsed on the JVM with ``from_json``. JSON allows neither ``NaN`` nor
``Infinity``, but providers send them as bare tokens; before parsing, a bare token in
value position is rewritten to a marked string so that it stays distinguishable
from the string ``"NaN"`` (which is not a number and maps to null). Envelopes are
de-duplicated on ``batch_id`` first: a re-delivered envelope is an identical copy,
so each body is parsed once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerflow.functions.numeric import INF
from tickerflow.functions.text import strip_space

# Record fields as the provider names them, with our column names. Text fields stay
# text; numeric fields are converted by ``json_number``.
TEXT_FIELDS = {"Ticker": "ticker", "Date": "trade_date", "sector": "sector", "industry": "industry",
               "currency": "currency"}
NUMBER_FIELDS = {"Open": "open", "High": "high", "Low": "low", "Close": "close", "Volume": "volume",
                 "Dividend": "dividend", "marketCap": "market_cap", "averageVolume": "average_volume",
                 "trailingPE": "trailing_pe", "forwardPE": "forward_pe"}
OTHER_FIELDS = ("fullTimeEmployees", "previousClose", "dividendRate", "dividendYield")
ENVELOPE_FIELDS = ("batch_id", "received_at", "requested", "period", "body")
RECORD_COLUMNS = ("ticker", "trade_date", "open", "high", "low", "close", "volume", "dividend", "sector",
                  "industry", "currency", "market_cap", "average_volume", "trailing_pe", "forward_pe")

# A bare NaN / Infinity / -Infinity token right after a member name, before , } or ].
_BARE_TOKEN = r'(":\s*)(-?Infinity|NaN)(?=\s*[,}\]])'
_MARK = "\u0000"
_MARKED = r'$1"\\u0000$2"'
# A string holding a decimal number, optionally signed and with an exponent.
DECIMAL_TEXT = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"

_RECORD_SCHEMA = T.StructType([T.StructField(k, T.StringType()) for k in (*TEXT_FIELDS, *NUMBER_FIELDS, *OTHER_FIELDS)])
_ELEMENTS = T.ArrayType(T.StringType())
_BODY_SCHEMA = T.ArrayType(T.StructType([T.StructField("data", T.MapType(T.StringType(), T.StringType()))]))


def json_number(text: Column) -> Column:
    """A JSON value captured as text -> double: numbers and numeric strings by value, tokens as NaN or
    infinity, anything else null."""
    return (F.when(text == F.lit(_MARK + "NaN"), F.lit(float("nan")))
            .when(text == F.lit(_MARK + "Infinity"), F.lit(INF))
            .when(text == F.lit(_MARK + "-Infinity"), F.lit(-INF))
            .when(text.rlike(DECIMAL_TEXT), text.try_cast("double")))


def json_text(text: Column) -> Column:
    """A JSON value captured as text -> text, with a marked token shown as the token itself."""
    return F.when(text.isin(*(_MARK + token for token in ("NaN", "Infinity", "-Infinity"))), F.substring(text, 2, 9)).otherwise(text)


def computed_once(value: Column) -> Column:
    """``value`` as a column that each row computes once.

    Spark copies the expression of a plain column into every use and filter of it, so a
    text would be parsed again for each field. It doesn't copy generated columns.
    """
    return F.explode(F.array(value))


def parse_envelopes(envelopes: DataFrame) -> DataFrame:
    """One row per distinct envelope with ``data`` (map of ticker -> raw entry text) and ``parsed``.

    Envelopes are dealt out by their id first, so that the bodies a task sorts to find the
    copies are those of one shuffle partition, however large the task's share of the file was.
    """
    distinct = envelopes.repartition("batch_id").dropDuplicates(["batch_id"])
    marked = F.regexp_replace("body", _BARE_TOKEN, _MARKED)
    # As the one element of a list, a body with anything after its closing brace doesn't parse.
    parsed = F.from_json(F.concat(F.lit("["), marked, F.lit("]")), _BODY_SCHEMA)
    return (distinct.withColumn("_p", computed_once(parsed))
            .withColumn("parsed", F.coalesce((F.size("_p") == 1) & F.get("_p", F.lit(0)).isNotNull(), F.lit(False)))
            .withColumn("data", F.when(F.col("parsed"), F.get("_p", F.lit(0))["data"]))
            .drop("_p"))


def _is_list(entry: Column) -> Column:
    return F.startswith(F.ltrim(entry), F.lit("["))


def _is_error(entry: Column) -> Column:
    """Whether an entry is an object that holds ``error``."""
    return F.startswith(F.ltrim(entry), F.lit("{")) & F.array_contains(F.json_object_keys(entry), "error")


def record_columns() -> list[Column]:
    """A record's columns, from ``r``, its fields as text."""
    typed = ([json_text(F.col(f"r.{k}")).alias(v) for k, v in TEXT_FIELDS.items()]
             + [json_number(F.col(f"r.{k}")).alias(v) for k, v in NUMBER_FIELDS.items()])
    by_name = dict(zip((*TEXT_FIELDS.values(), *NUMBER_FIELDS.values()), typed))
    return [F.col("batch_id"), F.col("data_key"), F.col("record_no").cast("int").alias("record_no"), *[by_name[c] for c in RECORD_COLUMNS]]


def records_and_unparsed(envelopes: DataFrame) -> DataFrame:
    """One row per element of each list under ``data``, with its fields in ``r``, and one per envelope that is not ``parsed``.

    Each element is parsed alone: one that is no object gives a record of nulls and spoils no other.
    """
    lists = F.when(F.col("parsed"), F.map_filter("data", lambda _, entry: _is_list(entry)))
    entries = parse_envelopes(envelopes).select(*ENVELOPE_FIELDS, "parsed", F.explode_outer(lists).alias("data_key", "entry"))
    elements = entries.select(*ENVELOPE_FIELDS, "parsed", "data_key", F.posexplode_outer(F.from_json("entry", _ELEMENTS)).alias("record_no", "element"))
    return elements.filter("not parsed or record_no is not null").withColumn("r", computed_once(F.from_json("element", _RECORD_SCHEMA)))


def flatten_envelopes(envelopes: DataFrame) -> DataFrame:
    """One typed record per element of each list under ``data``; error entries and bad bodies give none."""
    return records_and_unparsed(envelopes).filter("parsed").select(*record_columns())


FUNDAMENTALS = {"marketCap": "market_cap", "averageVolume": "average_volume", "trailingPE": "trailing_pe", "forwardPE": "forward_pe",
                "dividendYield": "dividend_yield", "dividendRate": "dividend_rate", "previousClose": "previous_close"}
_POSTED_SCHEMA = T.ArrayType(T.StructType([T.StructField("raw_data", T.StringType())]))


def _with_posted_list(bodies: DataFrame) -> DataFrame:
    """``bodies`` with ``posted``: the text of the body's ``raw_data`` list; null if it has none or does not parse."""
    parsed = F.from_json(F.concat(F.lit("["), F.regexp_replace("body", _BARE_TOKEN, _MARKED), F.lit("]")), _POSTED_SCHEMA)
    posted = F.when(F.size("_parsed") == 1, F.get("_parsed", F.lit(0))["raw_data"])
    return bodies.withColumn("_parsed", computed_once(parsed)).withColumn("posted", F.when(_is_list(posted), posted)).drop("_parsed")


def read_raw_data(bodies: DataFrame) -> DataFrame:
    """One typed record per element of the ``raw_data`` list in each row's JSON ``body``.

    ``record_no`` is the element's place in its list. An element that is no object gives
    a record of nulls. Bodies without such a list give none; see ``unreadable_bodies``.
    """
    records = (_with_posted_list(bodies).select("batch_id", F.posexplode(F.from_json("posted", _ELEMENTS)).alias("record_no", "element"))
               .select("batch_id", "record_no", computed_once(F.from_json("element", _RECORD_SCHEMA)).alias("r")))
    numbers = {k: v for k, v in NUMBER_FIELDS.items() if k not in FUNDAMENTALS} | FUNDAMENTALS
    return records.select("batch_id", "record_no", *[json_text(F.col(f"r.{k}")).alias(v) for k, v in TEXT_FIELDS.items()],
                          *[json_number(F.col(f"r.{k}")).alias(v) for k, v in numbers.items()])


def unreadable_bodies(bodies: DataFrame) -> DataFrame:
    """Quarantine: bodies that do not parse or hold no ``raw_data`` list, with the reason."""
    reason = F.lit("body is no JSON object with a raw_data list")
    return _with_posted_list(bodies).filter("posted is null").select(*bodies.columns, reason.alias("error"))


def unparseable_envelopes(envelopes: DataFrame) -> DataFrame:
    """Quarantine: distinct envelopes whose body is not valid JSON, with their batch_id."""
    return (parse_envelopes(envelopes).filter(~F.col("parsed"))
            .select("batch_id", "received_at", "requested", "period", "body"))


def extract_errors(envelopes: DataFrame) -> DataFrame:
    """Per envelope, the requested tickers that returned an error or no data, plus unrequested error keys.

    ``error`` is the entry's error text; null for a missing entry or a body that does not parse.
    """
    env = parse_envelopes(envelopes).withColumn(
        "req", F.array_distinct(F.filter(F.transform(F.split("requested", ","), lambda x: strip_space(x)),
                                         lambda x: x != "")))
    # The entries to report are picked inside the envelope, so that no row carries its whole body along.
    asked = F.filter(F.transform("req", lambda t: F.struct(t.alias("ticker"), F.try_element_at("data", t).alias("entry"))),
                     lambda e: ~F.col("parsed") | e["entry"].isNull() | _is_error(e["entry"]))
    unasked = F.transform(F.map_entries(F.map_filter("data", lambda t, entry: _is_error(entry) & ~F.array_contains("req", t))),
                          lambda e: F.struct(e["key"].alias("ticker"), e["value"].alias("entry")))
    reported = env.select("batch_id", F.explode(F.when(F.col("parsed"), F.concat(asked, unasked)).otherwise(asked)).alias("e"))
    return reported.select("batch_id", "e.ticker", F.get_json_object("e.entry", "$.error").alias("error"))


def envelope_data_nested(envelopes: DataFrame) -> DataFrame:
    """Each distinct parsed envelope as nested typed data: ``data`` maps a ticker to its list of records,
    each record a struct of prices, volume and fundamentals (doubles as sent, tokens included)."""
    env = parse_envelopes(envelopes).filter("parsed")
    lists = F.map_filter("data", lambda _k, v: _is_list(v))

    def typed(r):
        return F.struct(
            json_text(r["Date"]).alias("trade_date"),
            F.struct(*[json_number(r[k]).alias(v) for k, v in (("Open", "open"), ("High", "high"), ("Low", "low"),
                                                                ("Close", "close"))]).alias("prices"),
            json_number(r["Volume"]).alias("volume"),
            json_number(r["Dividend"]).alias("dividend"),
            F.array(*[json_number(r[k]) for k in ("marketCap", "averageVolume", "trailingPE", "forwardPE")])
            .alias("fundamentals"))

    nested = F.transform_values(lists, lambda _k, v: F.transform(F.from_json(v, T.ArrayType(_RECORD_SCHEMA)), typed))
    return env.select("batch_id", nested.alias("data"))


# ---- reference statements (DuckDB) over the raw tables --------------------------------------------

_SQL_MARK = "~TOKEN~"
_SQL_ENV = r"""env AS (SELECT DISTINCT ON (batch_id) batch_id, requested,
  regexp_replace(body, '(":\s*)(-?Infinity|NaN)(\s*[,}\]])', '\1"~TOKEN~\2"\3', 'g') AS body
  FROM extract_batches),
ok AS (SELECT batch_id, requested, json_extract(body, '$.data') AS data FROM env WHERE json_valid(body)),
entries AS (SELECT batch_id, e.key AS data_key, e.type AS etype, e.value AS entry FROM ok, json_each(ok.data) e),
recs AS (SELECT batch_id, data_key, CAST(r.key AS INTEGER) AS record_no, r.value AS rec
  FROM entries, json_each(entries.entry) r WHERE etype = 'ARRAY')"""


def _sql_number(field: str) -> str:
    path = f"'$.{field}'"
    s = f"json_extract_string(rec, {path})"
    return (f"(CASE WHEN json_type(rec, {path}) IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') THEN CAST({s} AS DOUBLE)"
            f" WHEN json_type(rec, {path}) = 'VARCHAR' THEN CASE WHEN {s} = '{_SQL_MARK}NaN' THEN 'NaN'::DOUBLE"
            f" WHEN {s} = '{_SQL_MARK}Infinity' THEN 'Infinity'::DOUBLE"
            f" WHEN {s} = '{_SQL_MARK}-Infinity' THEN '-Infinity'::DOUBLE"
            f" WHEN regexp_full_match({s}, '{DECIMAL_TEXT[1:-1]}') THEN TRY_CAST({s} AS DOUBLE) END END)")


def _sql_text(field: str) -> str:
    s = f"json_extract_string(rec, '$.{field}')"
    return f"replace({s}, '{_SQL_MARK}', '')"


FLATTEN_ENVELOPES_SQL = "WITH " + _SQL_ENV + ",\nflat AS (SELECT batch_id, data_key, record_no, " + ", ".join(
    [f"{_sql_text(k)} AS {v}" for k, v in TEXT_FIELDS.items()]
    + [f"{_sql_number(k)} AS {v}" for k, v in NUMBER_FIELDS.items()]) + " FROM recs)\n" + (
    "SELECT batch_id, data_key, record_no, " + ", ".join(RECORD_COLUMNS) + " FROM flat")

EXTRACT_ERRORS_SQL = "WITH " + _SQL_ENV.split(",\nentries AS")[0] + r""",
req AS (SELECT DISTINCT batch_id, regexp_replace(t, '^\s+|\s+$', '', 'g') AS ticker FROM env,
  unnest(string_split(requested, ',')) u(t) WHERE regexp_replace(t, '^\s+|\s+$', '', 'g') <> ''),
entries AS (SELECT batch_id, e.key AS ticker, e.type AS etype, e.value AS entry FROM ok, json_each(ok.data) e)
SELECT r.batch_id, r.ticker, CASE WHEN e.etype = 'OBJECT' THEN json_extract_string(e.entry, '$.error') END AS error
FROM req r LEFT JOIN ok o USING (batch_id) LEFT JOIN entries e ON e.batch_id = r.batch_id AND e.ticker = r.ticker
WHERE o.batch_id IS NULL OR e.ticker IS NULL OR (e.etype = 'OBJECT' AND json_exists(e.entry, '$.error'))
UNION ALL
SELECT e.batch_id, e.ticker, json_extract_string(e.entry, '$.error') FROM entries e
WHERE e.etype = 'OBJECT' AND json_exists(e.entry, '$.error') AND NOT EXISTS (SELECT 1 FROM req r WHERE r.batch_id = e.batch_id AND r.ticker = e.ticker)"""
