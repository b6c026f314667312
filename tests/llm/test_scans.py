"""Scans, scores and token checksums against brute-force versions and hand-derived values, on made-up rows."""

from __future__ import annotations

import base64
import math
import os
import random
import re
import string
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tickerflow.llm import decontamination, license_scan, packing, quality_rules, queries, secret_scan, site_quality

KNOWN = {"assign": r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", "access": r"AKIA[A-Z0-9]+", "hex": r"[0-9a-f]+"}


def brute_secrets(text):
    """All spans of a text, each window's entropy from its own counts."""
    known = [(m.start(), k, m.end()) for k, kind in enumerate(KNOWN) for m in re.finditer(KNOWN[kind], text)
             if len(m[2] if kind == "assign" else m[0]) >= {"assign": 6, "access": 20, "hex": 24}[kind]]
    for m in re.finditer(secret_scan.CANDIDATE, text):
        value = m[0]
        least = next((bits for pattern, bits in secret_scan.CLASSES if re.search(pattern, value)), 99)
        entropy = max(sum(n / 20 * math.log2(20 / n) for n in Counter(value[k:k + 20]).values()) for k in range(len(value) - 19))
        allowed = any(re.search(p, value) for p in secret_scan.ALLOWED)
        if not allowed and entropy >= least - 1e-9 and not any(a <= m.start() and b >= m.end() for a, _, b in known):
            known.append((m.start(), 3, m.end()))
    return sorted(known)


def test_secrets_match_brute_force(spark):
    # Credentials made up for the test.
    rng = random.Random(8)
    alphabets = [string.ascii_lowercase, string.hexdigits, "0123456789", string.ascii_letters + string.digits + "+/", "ab1", "é x"]
    part = lambda: rng.choice(["password = ", "Token:'", "AKIA", " ", "\n", "/", "the word "]) + "".join(rng.choices(rng.choice(alphabets), k=rng.choice([3, 12, 25, 60])))
    texts = ["".join(part() for _ in range(rng.randint(1, 8))) for _ in range(400)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: [tuple(x) for x in r.spans] for r in secret_scan.find_secrets(table).collect()}
    assert sum(map(len, got.values())) > 200
    for k, text in enumerate(texts):
        assert got[k] == brute_secrets(text), text


def test_secrets_are_counted_by_kind_in_any_order(spark, scratch):
    # Credentials made up for the test.
    digest, access, password = "0123456789abcdef" * 2, "AKIA" + "Q7" * 9, "password=abcdef"
    texts = [f"{digest} {password} {access}", f"{access} {access}", f"{password} {digest} {digest}", None]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    got = {r.doc_id: (r.n_assign, r.n_access, r.n_hex) for r in queries.secrets(spark, scratch).collect()}
    assert got == {0: (1, 1, 1), 1: (0, 2, 0), 2: (1, 0, 2), 3: (0, 0, 0)}


def test_an_embedded_image_takes_linear_time(spark):
    # Half a megabyte of made-up bytes; anything quadratic in it would take hours.
    image = base64.b64encode(random.Random(1).randbytes(400_000)).decode()
    table = spark.createDataFrame([(1, f"<img src='{image}'>"), (2, "ab/" * 150_000)], "doc_id long, text string")
    got = {r.doc_id: r.text for r in secret_scan.redact_secrets(table).collect()}
    assert got == {1: "<img src='[secret]'>", 2: "ab/" * 150_000}


def test_redaction_keeps_columns_of_any_name(spark):
    table = spark.createDataFrame([(1, "token=abcdef1", "a", "b", "c")], "doc_id long, text string, known string, spans string, _assign string")
    assert tuple(secret_scan.redact_secrets(table).first()) == (1, "[secret]", "a", "b", "c")


@pytest.mark.parametrize("line, labels, score", [
    ("see the LICENSE file", "", 0.0), ("MIT and more words", "mit", 1.0), ("MIT.", "mit", 1.0), ("GPL-2.0-only WITH Classpath-exception-2.0", "gpl-2.0-only", 1.0),
    ("(Apache-2.0 OR LicenseRef-Own) and python is fun", "apache-2.0,licenseref-own", 1.0), ("Python-2.0 or PHP-3.01", "php-3.01,python-2.0", 1.0), ("(MIT", "", 0.0)])
def test_only_license_identifiers_become_labels(spark, line, labels, score):
    table = spark.createDataFrame([(1, f"SPDX-License-Identifier: {line}\nmore")], "doc_id long, text string")
    got = license_scan.scan_licenses(table).first()
    assert (got.labels, got.score) == (labels, score)


def test_license_phrases_match_brute_force(spark):
    rng = random.Random(9)
    words = ["gnu", "general", "public", "license", "MIT", "apache", "CC", "by", "x", "é"]
    texts = ["".join(rng.choice(words) + rng.choice([" ", "-", "\n", ", "]) for _ in range(rng.randint(0, 60))) for _ in range(300)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in license_scan.scan_licenses(table).collect():
        own = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), texts[r.doc_id]))
        places = [(k, p) for p in license_scan.BASE for k in range(len(own)) if own[k:k + len(p.split())] == p.split()]
        at = [k for k, _ in places]
        assert (r.n_words, r.n_base, r.first_word, r.last_word) == (len(own), len(at), min(at, default=None), max(at, default=None))
        assert r.base_labels == ",".join(sorted({license_scan.BASE[p] for _, p in places}))


def test_symbols_and_verdict_of_the_quality_rules(spark):
    prose = "the cat sat on a mat and it was warm by the fire while rain fell over the old town for most of that long and quiet night of early spring".split()
    good = " ".join(prose + ["then"] + prose[::-1])
    texts = [good, good + " " + "#*$%&|<>" * 40, "short"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (r.n_symbols, r.base_failed, r.kept) for r in quality_rules.judge_quality(table).collect()}
    assert got == {0: (0, False, True), 1: (320, False, False), 2: (0, True, False)}


def test_checksums_of_packed_pieces(spark):
    file = f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    rng = random.Random(10)
    texts = ["It's <b>fine</b>, naïve 漢字!", "", None, " ".join("".join(rng.choices(string.ascii_letters, k=5)) for _ in range(1500))]
    whole = Tokenizer.from_file(file)
    want = {}
    for k, text in enumerate(texts):
        ids = [*whole.encode(text or "", add_special_tokens=False).ids, 0]
        for piece, start in enumerate(range(0, len(ids), 2048)):
            want[k, piece] = zlib.crc32(np.array(ids[start:start + 2048], "<u4").tobytes())
    got = packing.pack_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), file).collect()
    assert {(r.doc_id, r.piece): r.ids_crc32 for r in got} == want and len(want) > len(texts)


def test_path_rates_shrink_toward_their_host(spark):
    # Two hosts with opposite records, each the same on both of its paths.
    rows = [(host, path, int(k % 10 < good)) for host, good in (("a", 9), ("b", 1)) for path in "pq" for k in range(100)]
    labelled = spark.createDataFrame(rows, "host string, path string, quality int")
    hosts, paths, rate = site_quality.site_posteriors(labelled, "quality", "host", "path")
    rates = {r.host: r.host_rate for r in hosts.collect()}
    assert rate == pytest.approx(201 / 402) and rates["a"] == pytest.approx(0.9, abs=0.01) and rates["b"] == pytest.approx(0.1, abs=0.01)
    # Paths differ from their own host no more than chance explains, so the prior is worth 1,000 labels.
    own = {(r.host, r.path): r.path_rate for r in paths.collect()}
    assert own["a", "q"] == pytest.approx((90 + 1000 * rates["a"]) / 1100) and own["b", "p"] == pytest.approx((10 + 1000 * rates["b"]) / 1100)


def test_toxicity_follows_the_site(spark):
    rows = [(k, "some plain words", "bad" if k % 2 else "good", "p") for k in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    labels = docs.select("doc_id", F.lit(1).alias("quality"), F.expr("int(source = 'bad' and doc_id % 10 > 1)").alias("toxic"))
    got = {r.source: r.toxicity for r in site_quality.score_documents(docs, labels).join(docs, "doc_id").collect()}
    assert got["bad"] == pytest.approx(0.8, abs=0.05) and got["good"] < 0.05


def best_alignment(item, words):
    """The textbook table of local alignments, as a share of the item's own score."""
    above, best = [0] * (len(words) + 1), 0
    for a in item:
        row = [0]
        for k, b in enumerate(words):
            row.append(max(0, above[k] + (2 if a == b else -1), above[k + 1] - 1, row[k] - 1))
        above, best = row, max(best, *row)
    return best / (2 * len(item))


def test_leaks_match_brute_force(spark):
    rng = random.Random(8)
    write = lambda n: ["w%d" % rng.randrange(3000) for _ in range(n)]
    items = [write(rng.randint(12, 60)) for _ in range(12)] + [["w1", "w2"]]
    texts = []
    for k in range(80):
        copy = list(items[k % 12])
        for _ in range(k % 7 * len(copy) // 24):
            at = rng.randrange(len(copy))
            copy[at:at + 1] = rng.choice([[], write(1), write(2)])
        # Every fourth text holds no item.
        texts.append(write(rng.randint(0, 80)) + (copy if k % 4 else []) + write(rng.randint(0, 80)))
    docs = spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(texts)], "doc_id long, text string")
    bench = spark.createDataFrame([(k, " ".join(i)) for k, i in enumerate(items)], "item_id long, text string")
    want = {(d, i): score for d, t in enumerate(texts) for i, item in enumerate(items[:12]) if (score := best_alignment(item, t)) >= 0.5}
    got = {(r.doc_id, r.item_id): r.score for r in decontamination.find_leaks(docs, bench).collect()}
    assert len(want) >= 50 and got == want


def test_clean_texts_of_other_languages_are_kept(spark):
    words = ["il gatto dorme sotto tavolo e non vuole uscire per giocare con loro perché fuori piove",
             "кошка спит под столом потому что на улице идёт дождь и дует ветер",
             "kot śpi pod stołem i nie chce wyjść bo na dworze pada deszcz",
             "xkcd qwpo zmxn vbnq wert yuip lkjh gfdz mnbv poiq rtyu fghj"]
    rng = random.Random(3)
    rows = [(k, " ".join(rng.choices(own.split(), k=100))) for k, own in enumerate(words)]
    got = quality_rules.judge_quality(spark.createDataFrame(rows, "doc_id long, text string")).orderBy("doc_id").collect()
    assert [(r.base_failed, r.kept) for r in got] == [(False, True), (False, True), (False, True), (False, False)]
