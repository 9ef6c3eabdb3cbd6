"""Format conversations as training text that gives back exactly the turns it was made from.

The text follows a small grammar. A user's turn is ``[INST]text[/INST]``, an
assistant's ``text</s>``, and anybody else's ``[ROLE]name[TEXT]text[/ROLE]``.
No other mark may stand inside a turn.

Every turn is written as it is and parsed again. Where the parser doesn't give
back the same role and text, because the text holds a mark or something that
looks like an escaped one, a backslash is put into each of these, and the turn
is written and parsed anew. Texts without such strings stay untouched.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from keyspan.llm.columns import add_columns, named

USER, USER_END, ASSISTANT_END = "[INST]", "[/INST]", "</s>"
ROLE, ROLE_TEXT, ROLE_END = "[ROLE]", "[TEXT]", "[/ROLE]"
MARKS = (USER, USER_END, ASSISTANT_END, ROLE, ROLE_TEXT, ROLE_END)

_MARK = re.compile("|".join(map(re.escape, MARKS)))
#: A mark with any number of backslashes after its first character.
_ESCAPED = re.compile("|".join(rf"{re.escape(m[0])}\\*{re.escape(m[1:])}" for m in MARKS))

#: A conversation goes on in a further piece once a piece is this long.
PIECE_CHARS = 1 << 20


class Turn(NamedTuple):
    """A parsed turn; its text stands from ``start`` to ``end``, escaped."""

    role: str
    text: str
    start: int
    end: int


class GrammarError(ValueError):
    """The text doesn't follow the grammar."""


def escape(text: str) -> str:
    return _ESCAPED.sub(lambda m: m[0][0] + "\\" + m[0][1:], text)


def unescape(text: str) -> str:
    """Takes one backslash out of each escaped mark."""
    if "\\" not in text:
        return text
    return _ESCAPED.sub(lambda m: m[0][0] + m[0][2:] if m[0][1] == "\\" else m[0], text)


def parse(text: str) -> Iterator[Turn]:
    """The turns of a formatted text; each mark allows only certain marks after it."""
    marks = _MARK.finditer(text)
    at = 0
    while at < len(text):
        mark = _next(marks, at)
        if mark[0] == ASSISTANT_END:
            role, start, end = "assistant", at, mark
        elif mark.start() == at and mark[0] == USER:
            role, start, end = "user", mark.end(), _next(marks, at, USER_END)
        elif mark.start() == at and mark[0] == ROLE:
            name = _next(marks, at, ROLE_TEXT)
            role, start, end = unescape(text[mark.end():name.start()]), name.end(), _next(marks, at, ROLE_END)
        else:
            raise GrammarError(f"{mark[0]} in the turn at {at}")
        yield Turn(role, unescape(text[start:end.start()]), start, end.start())
        at = end.end()


def _next(marks: Iterator[re.Match], turn: int, wanted: str | None = None) -> re.Match:
    mark = next(marks, None)
    if mark is None or wanted and mark[0] != wanted:
        raise GrammarError(f"no {wanted or 'end'} in the turn at {turn}")
    return mark


def _written(role: str, text: str) -> str:
    if role == "user":
        return f"{USER}{text}{USER_END}"
    if role == "assistant":
        return f"{text}{ASSISTANT_END}"
    return f"{ROLE}{role}{ROLE_TEXT}{text}{ROLE_END}"


def format_turn(role: str, text: str) -> str:
    """The turn's text, with marks in ``role`` and ``text`` escaped if it can't be parsed without."""
    name, body = role, text
    while True:
        turn = _written(name, body)
        try:
            if [(t.role, t.text) for t in parse(turn)] == [(role, text)]:
                return turn
        except GrammarError:
            pass
        if (name, body) != (role, text):
            raise ValueError(f"a turn of {len(text)} characters can't be written so that it parses to itself")
        name, body = role if role in ("user", "assistant") else escape(role), escape(text)


def format_conversations(rows: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                         text: str = "text", piece_chars: int = PIECE_CHARS) -> DataFrame:
    """Each conversation as training text: ``conversation``, ``piece``, ``text``, ``loss``.

    ``loss`` lists from where to where a model should learn, in code points:
    the assistant's texts. A piece holds whole turns; only conversations of
    over ``piece_chars`` characters have more than one. The pieces of a
    conversation follow each other in one partition.

    Turns are ordered by ``turn``, nulls first, and equal ones by role and
    text. Null roles and texts are empty, repeated rows are turns of their own,
    and rows without a conversation id form one conversation. Other columns
    are left out.

    Turns are written and parsed where they are read. One shuffle then brings
    a conversation's turns together, of which a task holds one piece at a time.
    """
    plain = rows.select(named(conversation).alias("conversation"), named(turn).alias("turn"),
                        F.coalesce(named(role).cast("string"), F.lit("")).alias("role"),
                        F.coalesce(named(text).cast("string"), F.lit("")).alias("text"))

    def write():
        return lambda roles, texts: [[format_turn(r, t) for r, t in zip(roles.to_pylist(), texts.to_pylist(), strict=True)]]

    turns = (add_columns(plain, "written string", write, F.col("role"), F.col("text"))
             .select("conversation", "turn", "role", "written")
             .repartition("conversation").sortWithinPartitions("conversation", "turn", "role", "written"))
    schema = StructType([StructField("conversation", rows.schema[conversation].dataType),
                         *StructType.fromDDL("piece int, text string, loss array<struct<start: int, end: int>>").fields])

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = to_arrow_schema(schema)
        current, piece, parts, size, done, waiting = None, 0, [], 0, [], 0

        def finish():
            whole = "".join(parts)
            loss = [{"start": t.start, "end": t.end} for t in parse(whole) if t.role == "assistant"]
            done.append({"conversation": current, "piece": piece, "text": whole, "loss": loss})

        for batch in batches:
            for key, written in zip(batch.column(0).to_pylist(), batch.column(3).to_pylist(), strict=True):
                if parts and (key != current or size >= piece_chars):
                    finish()
                    waiting += size
                    piece, parts, size = piece + 1 if key == current else 0, [], 0
                    if waiting >= piece_chars:
                        yield pa.RecordBatch.from_pylist(done, schema=types)
                        done, waiting = [], 0
                current = key
                parts.append(written)
                size += len(written)
        if parts:
            finish()
        if done:
            yield pa.RecordBatch.from_pylist(done, schema=types)

    return turns.mapInArrow(join, schema)


@dataclass
class _Reading:
    """What has been read of one conversation."""

    key: object
    turns: object
    loss: object
    n_turns: int = 0
    loss_chars: int = 0
    chars: int = 0


def read_back(formatted: DataFrame) -> DataFrame:
    """What the output of :func:`format_conversations` says, read by its grammar and its loss spans.

    ``conversation``, ``n_turns``, ``turns_sha256`` (of role, line end, text
    and line end for each turn), ``loss_chars`` and ``loss_sha256`` (of the text
    to learn, unescaped) and ``formatted_chars``. Takes the output as it comes, without
    a shuffle between; pieces out of order are an error.
    """
    from hashlib import sha256

    schema = StructType([formatted.schema["conversation"], *StructType.fromDDL(
        "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long").fields])

    def row(r: _Reading) -> dict:
        return dict(zip(schema.names, (r.key, r.n_turns, r.turns.hexdigest(), r.loss_chars, r.loss.hexdigest(), r.chars),
                        strict=True))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = to_arrow_schema(schema)
        now, pieces = None, 0
        for batch in batches:
            done = []
            for key, piece, text, loss in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if piece == 0:
                    if now:
                        done.append(row(now))
                    now, pieces = _Reading(key, sha256(), sha256()), 0
                if now is None or key != now.key or piece != pieces:
                    raise ValueError(f"piece {piece} of conversation {key} is out of order")
                pieces += 1
                now.chars += len(text)
                for turn in parse(text):
                    now.n_turns += 1
                    now.turns.update(f"{turn.role}\n{turn.text}\n".encode())
                for span in loss:
                    learned = unescape(text[span["start"]:span["end"]])
                    now.loss_chars += len(learned)
                    now.loss.update(learned.encode())
            yield pa.RecordBatch.from_pylist(done, schema=types)
        if now:
            yield pa.RecordBatch.from_pylist([row(now)], schema=types)

    return formatted.mapInArrow(read, schema)
