"""License scans: notices and identifier tags found in one pass, tag expressions evaluated.

An Aho-Corasick automaton looks for all phrases at once in a text's words. Where it
meets an identifier tag, the expression after the tag is parsed by a shunting yard with
the operators ``with``, ``and`` and ``or``, in falling precedence.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import DataFrame

from . import texts

# Phrases of plain words and the label each stands for.
BASE = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
NOTICES = {
    "gnu lesser general public license": "lgpl", "gnu affero general public license": "agpl", "mozilla public license": "mpl",
    "redistribution and use in source and binary forms": "bsd", "bsd license": "bsd", "creative commons attribution": "cc-by",
    "permission is hereby granted free of charge": "mit", "eclipse public license": "epl", "all rights reserved": "proprietary",
    "public domain": "public-domain", "isc license": "isc",
}
TAG = "spdx license identifier"
TAG_START = re.compile(r"spdx-license-identifier\s*:[ \t]*", re.I)
LINE = re.compile(r"[^\r\n]*")
TOKEN = re.compile(r"[()]|[A-Za-z0-9][A-Za-z0-9.+:-]*")
# Published license identifiers by their families: names that stand alone or with suffixes, and names that need a version since
# they are words too. Exceptions follow ``with``.
ALONE = "0bsd|afl|agpl|apache|bsd|bsl|cc0|cddl|cecill|curl|ecl|epl|eupl|gfdl|gpl|hpnd|icu|ijg|isc|lgpl|libpng|lppl|mit|mit-0|mpl|ms-pl|ms-rl|ncsa|ofl|osl|postgresql|sspl|unlicense|upl|wtfpl|x11|zlib"
VERSIONED = "academic|artistic|bittorrent|blueoak|busl|cc-by|cc-by-nc|cc-by-nc-nd|cc-by-nc-sa|cc-by-nd|cc-by-sa|elastic|mulanpsl|odbl|odc-by|openssl|php|psf|python|ruby|unicode-dfs|w3c|zpl"
IDENTIFIER = re.compile(rf"(?:{ALONE})(?:-[a-z0-9.]+)*\+?|(?:{VERSIONED})-v?[0-9][a-z0-9.-]*\+?|(?:documentref-[a-z0-9.-]+:)?licenseref-[a-z0-9.-]+")
EXCEPTION = re.compile(r"[a-z0-9.-]+-exception(?:-[a-z0-9.]+)*|linux-syscall-note|gpl-cc-1\.0|shl-2\.[01]")
PRECEDENCE = {"or": 1, "and": 2, "with": 3}
# Families whose terms let a text be used in a mixed corpus without further duties than naming its author.
PERMISSIVE = ("mit", "apache", "bsd", "isc", "cc0", "cc-by-4", "cc-by-3", "unlicense", "zlib", "0bsd", "public-domain")
WORDS = bytes(c if chr(c).isalnum() and c < 128 or c >= 128 else 32 for c in texts.LOWER)


def parse_expression(text: str) -> list[str] | None:
    """The expression's identifiers and operators in postfix order; null if it isn't well formed.

    A word that is no published identifier ends it, as in a comment that goes on, together
    with an operator before that word.
    """
    output, operators, operand = [], [], False
    for token in TOKEN.findall(text.lower()):
        token = token.rstrip(".:")
        if token in PRECEDENCE:
            if not operand:
                return None
            while operators and operators[-1] != "(" and PRECEDENCE[operators[-1]] >= PRECEDENCE[token]:
                output.append(operators.pop())
            operators.append(token)
            operand = False
        elif token == "(":
            if operand:
                break
            operators.append(token)
        elif token == ")":
            if not operand or "(" not in operators:
                break
            while operators[-1] != "(":
                output.append(operators.pop())
            operators.pop()
        elif operand or not (EXCEPTION if operators[-1:] == ["with"] else IDENTIFIER).fullmatch(token):
            if not operand and output and operators[-1] != "(":
                operators.pop()
                operand = True
            break
        else:
            output.append(token)
            operand = True
    if not operand or "(" in operators:
        return None
    return output + operators[::-1]


def is_permissive(postfix: list[str], permissive=PERMISSIVE) -> bool:
    """Whether the terms can be met by permissive licenses alone: of ``or`` one side is enough, an exception after ``with`` only eases its license."""
    stack = []
    for token in postfix:
        if token in PRECEDENCE:
            right, left = stack.pop(), stack.pop()
            stack.append(left and right if token == "and" else left or right if token == "or" else left)
        else:
            stack.append(token.startswith(permissive))
    return stack[0]


def _automaton(phrases):
    import ahocorasick

    found = ahocorasick.Automaton()
    for phrase in phrases:
        found.add_word(f" {phrase} ", phrase)
    found.make_automaton()
    return found


def scan_text(text: bytes, automaton) -> tuple:
    """``(n_words, places, labels, permissive, score)``; places are ``(first word, phrase)`` of the base phrases."""
    words = text.translate(WORDS).split()
    line = f" {b' '.join(words).decode()} "
    places, labels, tagged = [], set(), False
    spaces, read = 0, 0
    for end, phrase in automaton.iter(line):
        spaces += line.count(" ", read, end + 1)
        read = end + 1
        if phrase in BASE:
            places.append((spaces - phrase.count(" ") - 2, phrase))
        elif phrase == TAG:
            tagged = True
        else:
            labels.add(NOTICES[phrase])
    labels |= {BASE[phrase] for _, phrase in places}
    expressions = [parse_expression(LINE.match(rest)[0]) for rest in TAG_START.split(text.decode())[1:]] if tagged else []
    expressions = [e for e in expressions if e]
    n_notices = len(labels)
    for e in expressions:
        labels.update(x for x in e if x not in PRECEDENCE and not EXCEPTION.fullmatch(x))
    permissive = all(map(is_permissive, expressions)) if expressions else all(x.startswith((*PERMISSIVE, "cc-by")) for x in labels) if labels else None
    return len(words), places, labels, permissive, 1.0 if expressions else 1 - 0.5 ** n_notices


def scan_licenses(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: which licenses its text names, where, and how surely.

    Words are runs of ASCII letters and digits and of all other characters beyond ASCII,
    A-Z in lower case. ``n_base`` counts the places of the ``BASE`` phrases, ``first_word``
    and ``last_word`` are the lowest and highest of their first words; ``base_labels`` and
    ``labels`` (with notices and tag expressions) are sorted and comma-joined. ``score`` is
    1 with a well-formed tag and grows with each notice otherwise; ``permissive`` is null
    where nothing was found. A null or empty text has no words and no labels.
    """
    names = ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score", "permissive"]
    kinds = [None, pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.float64(), pa.bool_()]

    def rows(batches):
        automaton = _automaton([*BASE, *NOTICES, TAG])
        for batch in texts.blocks(batches):
            out = []
            for text in texts.as_bytes(batch):
                n_words, places, labels, permissive, score = scan_text(text, automaton)
                at = [k for k, _ in places]
                out.append((n_words, len(at), min(at, default=None), max(at, default=None), ",".join(sorted({BASE[p] for _, p in places})), ",".join(sorted(labels)), score, permissive))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(x, kind) for x, kind in zip(zip(*out), kinds[1:]))], names)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(rows, f"doc_id {kind}, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double, permissive boolean")
