"""Chat formatting with templates treated as black boxes.

A template turns a list of turns into one text. Rendering one turn more and comparing
with the text before shows where that turn's part lies. If the text before isn't the
beginning of the new one, the template rewrites history, and such turns are reported.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

CONTROLS = ("<s>", "</s>", "[INST]", "[/INST]")
_CONTROL = re.compile("|".join(f"(?={re.escape(c)})." for c in CONTROLS))
_ESCAPED = re.compile(r"\\(.)", re.S)
_TURN = re.compile(r"(?:<s>|\[INST\])((?:\\.|[^\\\n])*)\n(.*)(?:</s>|\[/INST\])\n", re.S)
CONTEXT_TURNS = 8
ROWS_AT_ONCE = 10_000
PROBES = ("a", "b")
Turn = tuple[str, str]


def escape(text: str) -> str:
    """Break up control strings with a backslash after their first character; ``unescape`` undoes it."""
    return _CONTROL.sub(lambda m: m[0] + "\\", text.replace("\\", "\\\\")) if "\\" in text or "<" in text or "[" in text else text


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text) if "\\" in text else text


def instruction_template(turns: list[Turn]) -> str:
    """Each turn in marks of its own, ``<s>`` for the assistant's and ``[INST]`` for all others, headed by its role."""
    parts = []
    for role, text in turns:
        opening, closing = ("<s>", "</s>") if role == "assistant" else ("[INST]", "[/INST]")
        parts.append(f"{opening}{escape(role).replace(chr(10), chr(92) + chr(10))}\n{escape(text)}{closing}\n")
    return "".join(parts)


def read_turn(part: str) -> Turn:
    """The role and text of one turn that ``instruction_template`` has written."""
    role, text = _TURN.fullmatch(part).groups()
    return unescape(role), unescape(text)


def _shared(a: str, b: str) -> int:
    """Length of the common beginning."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if a[:middle] == b[:middle] else (low, middle - 1)
    return low


def locate_turn(template: Callable[[list[Turn]], str], before: list[Turn], turn: Turn) -> tuple[str, int, int, bool]:
    """The part that ``turn`` adds to the rendered text, where its own text lies in that part, and whether the text before changed.

    The turn is rendered with two texts that differ from their first to their last
    character; what both results share is the template's own.
    """
    old, new = template(before) if before else "", template([*before, turn])
    rewrites = not new.startswith(old)
    base = _shared(old, new) if rewrites else len(old)
    one, two = (template([*before, (turn[0], probe)]) for probe in PROBES)
    head = _shared(one, two)
    tail = _shared(one[:head - 1:-1] if head else one[::-1], two[:head - 1:-1] if head else two[::-1])
    return new[base:], head - base, len(new) - tail - base, rewrites


def locate_turns(template: Callable[[list[Turn]], str], turns: list[Turn], context_turns: int = CONTEXT_TURNS) -> list[tuple[str, int, int, bool]]:
    """``locate_turn`` for every turn of a conversation, at first with its first turn and the latest ``context_turns`` before each.

    After 1, 2, 4, 8 ... turns and at the end, the parts so far must make up the whole
    text. If they don't, the template looks farther back, and every turn is rendered
    after all those before it.
    """
    found = []
    for n, turn in enumerate(turns, 1):
        before = turns[:n - 1] if n <= context_turns + 2 else [turns[0], *turns[n - 1 - context_turns:n - 1]]
        found.append(locate_turn(template, before, turn))
        if n > context_turns + 2 and (n & (n - 1) == 0 or n == len(turns)) and "".join(part for part, *_ in found) != template(turns[:n]):
            return [locate_turn(template, turns[:k], turn) for k, turn in enumerate(turns)]
    return found


def format_turns(conversations: DataFrame, template: Callable[[list[Turn]], str] = instruction_template, context_turns: int = CONTEXT_TURNS) -> DataFrame:
    """``(conv_id, turn, role, part, text_start, text_end, in_loss, rewrites_history)``, each conversation's turns in order.

    A conversation's ``part`` values put together are its formatted text. ``in_loss``
    marks assistant turns: a model learns ``part[text_start:text_end]`` of them. Null
    roles and texts count as empty. Turns go by number, null first, and on a tie by role
    and text; repeated rows are turns of their own.

    Time grows with a conversation's length, and with its square only for a template that
    looks back farther than ``context_turns`` or rewrites history. A task holds one
    conversation at a time.
    """
    def rows(batches):
        every = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        out = []
        for _, own in groupby(every, lambda row: row[0]):
            own = list(own)
            found = locate_turns(template, [(role, text) for *_, role, text in own], context_turns)
            for (conv_id, turn, role, _), (part, start, end, rewrites) in zip(own, found):
                out.append((conv_id, turn, role, part, start, end, role == "assistant", rewrites))
                if len(out) == ROWS_AT_ONCE:
                    yield table(out)
                    out = []
        if out:
            yield table(out)

    def table(out):
        kinds = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.bool_(), pa.bool_())
        return pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*out), kinds)], ["conv_id", "turn", "role", "part", "text_start", "text_end", "in_loss", "rewrites_history"])

    empty = F.lit("")
    turns = conversations.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text"))
    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.mapInArrow(rows, "conv_id long, turn long, role string, part string, text_start long, text_end long, in_loss boolean, rewrites_history boolean")


def read_back(formatted: DataFrame) -> DataFrame:
    """One row per conversation, from the output of ``format_turns`` alone.

    ``turns_sha256`` covers role, line break, text and line break of each turn,
    ``loss_sha256`` and ``loss_chars`` the texts under the loss mask, all unescaped;
    ``formatted_chars`` is the length of the formatted text. ``formatted`` must still be in
    the order that ``format_turns`` gives.
    """
    def rows(batches):
        import hashlib

        current, state, done = None, None, []
        for batch in batches:
            for conv_id, part, start, end, in_loss, rewrites in zip(*(batch.column(k).to_pylist() for k in ("conv_id", "part", "text_start", "text_end", "in_loss", "rewrites_history"))):
                if state is None or conv_id != current:
                    if state:
                        done.append((current, *finished(state)))
                    current, state = conv_id, [0, hashlib.sha256(), 0, hashlib.sha256(), 0, False]
                role, text = read_turn(part)
                state[0] += 1
                state[1].update(f"{role}\n{text}\n".encode())
                if in_loss:
                    learned = unescape(part[start:end])
                    state[2] += len(learned)
                    state[3].update(learned.encode())
                state[4] += len(part)
                state[5] |= rewrites
            if done:
                yield table(done)
                done = []
        if state:
            yield table([(current, *finished(state))])

    def finished(state):
        return state[0], state[1].hexdigest(), state[2], state[3].hexdigest(), state[4], state[5]

    def table(done):
        kinds = (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.bool_())
        return pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*done), kinds)], ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars", "rewrites_history"])

    return formatted.mapInArrow(rows, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, rewrites_history boolean")
