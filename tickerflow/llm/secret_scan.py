"""Secret scans with Spark's own functions: known credential forms, and strings too random to be words.

Strings of letters, digits and a few signs are candidates. A window slides over each
one; its Shannon entropy follows from the counts of the one character that enters and
the one that leaves. What is random enough for its character class is a secret, unless
the allow-list knows it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

KINDS = ("assign", "access", "hex", "entropy")
# Pattern, group whose length counts, and its least length.
KNOWN = {
    "assign": (r"((?i)password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
WINDOW = 20
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
# Least entropy in bits of some window, by character class; the first class that fits a string counts. Each is what 99 % of
# random windows over the class's own alphabet reach. Words and numbers that signs join, such as dated paths, are the last
# class: their entropy is that of single-case keys, so they need more.
CLASSES = (
    (r"^[0-9]+$", 99.0),
    (r"^[0-9a-fA-F]+$", 2.9),
    (r"^(?=.*[0-9])(?=.*[a-z])(?=.*[A-Z]).*$", 3.64),
    (r"^(?=.*[2-7])(?=.*[A-Za-z])[A-Za-z2-7]+$", 3.34),
    (r"^(?=.*[0-9])(?=.*[A-Za-z])[A-Za-z0-9]+$", 3.4),
    (r"[0-9][A-Za-z].*[0-9][A-Za-z]", 3.45),
    (r"^(?=.*[0-9])(?=.*[A-Za-z]).*$", 3.9),
)
ALLOWED = (
    r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",
    r"(?i)example|placeholder|changeme|your[_-]",
    r"^[-A-Za-z_/=+]*[0-9]{0,4}$",
)
SPANS = "array<struct<start:int,kind:int,end:int>>"
MARK = "[secret]"


def _spans(text: Column, pattern: str, kind: str, group: int, keep) -> Column:
    """Spans of the matches that ``keep(match, group text)`` accepts, from the lengths of the matches and of the gaps between them."""
    parts = F.arrays_zip(F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.regexp_extract_all(text, F.lit(pattern), F.lit(group)))
    empty = F.expr(f"cast(array() as {SPANS})")

    def add(found: Column, part: Column) -> Column:
        start = found["at"] + F.length(part["0"])
        end = start + F.coalesce(F.length(part["1"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), end.alias("end"))
        kept = part["1"].isNotNull() & keep(part["1"], part["2"])
        return F.struct(end.alias("at"), F.when(kept, F.concat(found["spans"], F.array(span))).otherwise(found["spans"]).alias("spans"))

    every = F.aggregate(parts, F.struct(F.lit(0).alias("at"), empty.alias("spans")), add, lambda found: found["spans"])
    return F.when(text.rlike(pattern), every).otherwise(empty)


def _weight(n: Column) -> Column:
    return F.when(n > 0, n * F.log2(n.cast("double"))).otherwise(0.0)


def _most_random(value: Column) -> Column:
    """The highest entropy of any window over ``value``, in bits. The characters come one by one, and the state holds only the window, so long strings take linear time."""
    def slide(state: Column, enters: Column) -> Column:
        before = state["window"]
        count = lambda c: F.length(before) - F.length(F.replace(before, c, F.lit("")))
        full = F.length(before) == WINDOW
        leaves = F.when(full, before.substr(1, 1)).otherwise("")
        gone = F.when(full, count(leaves)).otherwise(0)
        there = count(enters) - F.when(enters == leaves, 1).otherwise(0)
        total = state["total"] - _weight(gone) + _weight(gone - 1) + _weight(there + 1) - _weight(there)
        window = F.concat(F.when(full, before.substr(2, WINDOW)).otherwise(before), enters)
        bits = F.when(F.length(before) >= WINDOW - 1, F.log2(F.lit(float(WINDOW))) - total / WINDOW).otherwise(0.0)
        return F.struct(window.alias("window"), total.alias("total"), F.greatest(state["most"], bits).alias("most"))

    start = F.struct(F.lit("").alias("window"), F.lit(0.0).alias("total"), F.lit(0.0).alias("most"))
    return F.aggregate(F.split(value, ""), start, slide, lambda state: state["most"])


def _is_random(value: Column, allowed: tuple[str, ...]) -> Column:
    least = F.lit(99.0)
    for pattern, bits in reversed(CLASSES):
        least = F.when(value.rlike(pattern), bits).otherwise(least)
    known = F.lit(False)
    for pattern in allowed:
        known = known | value.rlike(pattern)
    return F.when(known | (least > 90), False).otherwise(_most_random(value) >= least)


def _scanned(docs: DataFrame, allowed: tuple[str, ...]) -> DataFrame:
    """Each row of ``docs`` as one struct ``row``, beside the spans found in its text: no column of ``docs`` can clash with these."""
    rows = docs.select(F.struct(*docs.columns).alias("row"))
    text = F.coalesce(F.col("row.text"), F.lit(""))
    known = [_spans(text, pattern, kind, group, lambda _, value, least=least: F.length(value) >= least) for kind, (pattern, group, least) in KNOWN.items()]
    random = _spans(text, CANDIDATE, "entropy", 0, lambda value, _: _is_random(value, allowed))
    found = rows.select("row", F.sort_array(F.concat(*known)).alias("known"), random.alias("random"))
    new = F.filter("random", lambda x: ~F.exists("known", lambda y: (y["start"] <= x["start"]) & (y["end"] >= x["end"])))
    return found.select("row", "known", F.sort_array(F.concat("known", new)).alias("spans"))


def find_secrets(docs: DataFrame, allowed: tuple[str, ...] = ALLOWED) -> DataFrame:
    """``docs`` with ``known`` and ``spans``: arrays of ``(start, kind, end)`` in order, ``kind`` an index of ``KINDS``.

    Offsets count characters from 0, ends are exclusive. ``known`` holds the matches of
    the known forms, ``spans`` also the random strings that reach beyond all of those. A
    null or empty text has empty arrays. Columns of these names in ``docs`` are replaced.
    """
    own = [F.col("row")[c].alias(c) for c in docs.columns if c not in ("known", "spans")]
    return _scanned(docs, allowed).select(*own, "known", "spans")


def span_text(spans: str) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", F.element_at(names, x["kind"] + 1), x["start"].cast("string"), x["end"].cast("string"))), ",")


def redact_secrets(docs: DataFrame, allowed: tuple[str, ...] = ALLOWED) -> DataFrame:
    """``docs`` with each secret in ``text`` replaced by a mark; overlapping secrets share one. All other columns stay as they are."""
    text = F.col("row.text")

    def cut(done: Column, x: Column) -> Column:
        apart = x["start"] >= done["at"]
        more = F.when(apart, F.concat(text.substr(done["at"] + 1, x["start"] - done["at"]), F.lit(MARK))).otherwise("")
        return F.struct(F.greatest(done["at"], x["end"]).alias("at"), F.concat(done["text"], more).alias("text"))

    rest = lambda done: F.concat(done["text"], text.substr(done["at"] + 1, F.length(text)))
    clean = F.aggregate("spans", F.struct(F.lit(0).alias("at"), F.lit("").alias("text")), cut, rest)
    redacted = F.when(F.size("spans") > 0, clean).otherwise(text)
    return _scanned(docs, allowed).select(*[(redacted if c == "text" else F.col("row")[c]).alias(c) for c in docs.columns])
