"""Write conversations as training text that can be read back exactly.

Each turn stands between the control strings of its role.  The written text is read again by a
deterministic parser and compared with the turns it came from.  A turn whose own words contain
control strings reads back differently; those strings are then escaped in it, until the parser
returns every turn as it was.

An escaped control string has a backslash after its first character; one that had backslashes there
already gets one more, and reading takes one away.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arealink.llm.tables import prepare_workers
from arealink.llm.words import tidy

#: Control strings around the turns of each role; other roles are named before their text.
ROLES = {"system": ("<<SYS>>", "<</SYS>>"), "user": ("[INST]", "[/INST]"), "assistant": ("<s>", "</s>")}
OTHER = ("[ROLE]", "[/ROLE]", "[END]")
CONTROLS = [c for pair in ROLES.values() for c in pair] + list(OTHER)

_CONTROL = re.compile("|".join(map(re.escape, CONTROLS)))
_PLAIN = re.compile("|".join(f"{re.escape(c[0])}\\\\*{re.escape(c[1:])}" for c in CONTROLS))
_ESCAPED = re.compile("|".join(f"{re.escape(c[0])}\\\\+{re.escape(c[1:])}" for c in CONTROLS))
_OPENING = {opening: (role, closing) for role, (opening, closing) in ROLES.items()}

Turn = tuple[str, str]


def escape(text: str) -> str:
    return _PLAIN.sub(lambda m: m[0][0] + "\\" + m[0][1:], text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(lambda m: m[0][0] + m[0][2:], text)


def parse(formatted: str) -> list[tuple[str, str, int, int]]:
    """Turns of a formatted text: role, text, and where the written text begins and ends.

    Raises ValueError where the text breaks the grammar.
    """
    turns, at = [], 0
    marks = _CONTROL.finditer(formatted)
    for mark in marks:
        if mark.start() != at:
            raise ValueError(f"text between turns at {at}")
        if mark[0] == OTHER[0]:
            begin, mark = mark.end(), next(marks, None)
            if mark is None or mark[0] != OTHER[1]:
                raise ValueError(f"role without an end at {at}")
            role, closing = unescape(formatted[begin:mark.start()]), OTHER[2]
        elif mark[0] in _OPENING:
            role, closing = _OPENING[mark[0]]
        else:
            raise ValueError(f"no turn begins at {at}")
        begin, mark = mark.end(), next(marks, None)
        if mark is None or mark[0] != closing:
            raise ValueError(f"turn without an end at {begin}")
        turns.append((role, unescape(formatted[begin:mark.start()]), begin, mark.start()))
        at = mark.end()
    if at != len(formatted):
        raise ValueError(f"text after the last turn at {at}")
    return turns


def _turn(role: str, text: str) -> str:
    if role in ROLES:
        return ROLES[role][0] + text + ROLES[role][1]
    return OTHER[0] + role + OTHER[1] + text + OTHER[2]


def _reads_back(written: str, turn: Turn) -> bool:
    try:
        return [t[:2] for t in parse(written)] == [turn]
    except ValueError:
        return False


def format_turns(turns: list[Turn]) -> str:
    """The conversation as one text; only turns that need it are escaped."""
    parts = []
    for role, text in turns:
        part = _turn(role, text)
        if not _reads_back(part, (role, text)):
            part = _turn(role if role in ROLES else escape(role), escape(text))
        parts.append(part)
    formatted = "".join(parts)
    if [t[:2] for t in parse(formatted)] != turns:
        raise ValueError("the formatted conversation does not read back")
    return formatted


def format_conversations(turns: DataFrame, conv_col: str = "conv_id") -> DataFrame:
    """One row per conversation: (conv_id, formatted, loss_spans).

    ``turns`` has turn, role and text.  Turns are ordered by number, then role and text, turns
    without a number first; repeated rows are turns of their own.  Null roles and texts are empty.
    ``loss_spans`` are the [start, end) code points of the assistant's words in ``formatted``.
    """
    prepare_workers(turns.sparkSession)
    text = F.coalesce(F.col("text"), F.lit(""))
    whole = turns.groupBy(conv_col).agg(F.sort_array(F.collect_list(F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), text.alias("text")))).alias("turns"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, spans = [], []
            for conversation in batch.column(1).to_pylist():
                formatted = format_turns([(t["role"], t["text"]) for t in conversation])
                texts.append(formatted)
                spans.append([{"start": a, "end": b} for role, _, a, b in parse(formatted) if role == "assistant"])
            yield pa.record_batch([batch.column(0), pa.array(texts, pa.string()), pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))],
                                  names=[conv_col, "formatted", "loss_spans"])

    kind = turns.schema[conv_col].dataType.simpleString()
    return whole.mapInArrow(tidy(write), f"`{conv_col}` {kind}, formatted string, loss_spans array<struct<start: long, end: long>>")


def read_back(conversations: DataFrame, conv_col: str = "conv_id") -> DataFrame:
    """What a trainer gets from formatted conversations: (conv_id, turns, loss_text, formatted_chars)."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            turns, loss, chars = [], [], []
            for formatted, spans in zip(batch.column("formatted").to_pylist(), batch.column("loss_spans").to_pylist(), strict=True):
                turns.append([{"role": role, "text": text} for role, text, _, _ in parse(formatted)])
                loss.append("".join(unescape(formatted[s["start"]:s["end"]]) for s in spans))
                chars.append(len(formatted))
            yield pa.record_batch([batch.column(conv_col), pa.array(turns, pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))),
                                   pa.array(loss, pa.string()), pa.array(chars, pa.int64())], names=[conv_col, "turns", "loss_text", "formatted_chars"])

    kind = conversations.schema[conv_col].dataType.simpleString()
    return conversations.mapInArrow(tidy(read), f"`{conv_col}` {kind}, turns array<struct<role: string, text: string>>, loss_text string, formatted_chars long")
