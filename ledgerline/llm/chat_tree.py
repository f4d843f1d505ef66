"""Conversations packed as prefix trees for training.

Conversations that begin with the same turns share them: sorted by their
turns, they are the leaves of a tree in depth-first order.  Each turn is
written once per sequence, when the first conversation that holds it comes
up.  It carries the position of its first token, counted along its own
branch, and the intervals of the sequence that it may attend to, which are
the turns before it in its conversations.  Tokens are characters (code
points) of the formatted text.

A sequence ends before it grows beyond a given length; the next one repeats
the turns that its branches hang from.  So a first turn that very many
conversations share is spread over many sequences and tasks.  A single longer
conversation gets a sequence of its own and is never cut.

Every turn reads ``<turn ROLE>TEXT</turn>`` and a line feed.  A backslash
before each ``\\``, ``<`` and ``>`` of roles and texts keeps them apart from
marks, and is taken out again on reading.

NULL roles and texts are empty.  Turns are ordered by number, those without
one last; repeated turns stay, ordered by role and text.  Rows without a
conversation id belong to no conversation and are left out.  Other columns
are not read.  A conversation is held in memory whole, as a document is.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SEQUENCE_LENGTH = 65_536
#: Conversations that end in one sequence at most; copies add no text.
SEQUENCE_CONVERSATIONS = 10_000
LEARNED_ROLE = "assistant"

END = "</turn>\n"
ESCAPED = re.compile(r"\\(.)", re.DOTALL)
HEADER_END = re.compile(r"(?:[^\\>]|\\.)*>", re.DOTALL)
HEADER = "<turn "

NUMBERS = ["start", "length", "position", "parent", "learn_from", "learn_to"]
INTERVAL = T.StructType([T.StructField("from", T.IntegerType()), T.StructField("to", T.IntegerType())])
TURN = T.StructType([T.StructField(name, T.IntegerType()) for name in NUMBERS] + [T.StructField("attends", T.ArrayType(INTERVAL))])


def escaped(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"([\\<>])", r"\\$1")


def formatted_turn(role: Column, text: Column) -> Column:
    return F.concat(F.lit(HEADER), escaped(role), F.lit(">"), escaped(text), F.lit(END))


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1", text) if "\\" in text else text


def parse_turn(formatted: str) -> tuple[str, str]:
    """Role and text of one formatted turn."""
    header = HEADER_END.match(formatted, len(HEADER)).end()
    return unescape(formatted[len(HEADER) : header - 1]), unescape(formatted[header : -len(END)])


class Sequence:
    """One packed sequence while it grows; ``path`` holds the turns of the latest conversation."""

    def __init__(self) -> None:
        self.texts: list[str] = []
        self.turns: list[dict] = []
        self.conversations: list[dict] = []
        self.path: list[int] = []
        self.length = 0

    def shared(self, turns: list[str]) -> int:
        """How many of the first ``turns`` the latest conversation has too."""
        n = 0
        while n < len(turns) and n < len(self.path) and self.texts[self.path[n]] == turns[n]:
            n += 1
        return n

    def add(self, conversation, turns: list[str], learned: list[bool]) -> None:
        keep = self.shared(turns)
        del self.path[keep:]
        parent = self.path[-1] if self.path else None
        for text, learn in zip(turns[keep:], learned[keep:]):
            turn = {"start": self.length, "length": len(text), "position": 0, "parent": parent, "learn_from": None, "learn_to": None, "attends": []}
            if parent is not None:
                before = self.turns[parent]
                turn["position"] = before["position"] + before["length"]
                turn["attends"] = joined(before["attends"], before["start"], before["start"] + before["length"])
            if learn:
                turn["learn_from"] = self.length + HEADER_END.match(text, len(HEADER)).end()
                turn["learn_to"] = self.length + len(text) - len(END)
            parent = len(self.turns)
            self.path.append(parent)
            self.texts.append(text)
            self.turns.append(turn)
            self.length += len(text)
        self.conversations.append({"conv_id": conversation, "last_turn": parent})

    def row(self) -> dict:
        return {"text": "".join(self.texts), "turns": self.turns, "conversations": self.conversations}


def joined(intervals: list[dict], start: int, end: int) -> list[dict]:
    """``intervals`` and the later one from ``start`` to ``end``, made one where they touch."""
    if intervals and intervals[-1]["to"] == start:
        return [*intervals[:-1], {"from": intervals[-1]["from"], "to": end}]
    return [*intervals, {"from": start, "to": end}]


def pack_conversations(conversations: DataFrame, length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Sequences of about ``length`` characters that hold all ``conversations`` (``conv_id``, ``turn``, ``role``, ``text``).

    Columns: ``text``; ``turns`` with ``start``, ``length``, ``position``,
    ``parent`` (index of the turn before), ``learn_from`` and ``learn_to``
    (the assistant's words, NULL for other roles) and ``attends``; and
    ``conversations`` with ``conv_id`` and the index of its ``last_turn``.
    """
    id_type = conversations.schema["conv_id"].dataType
    role = F.coalesce("role", F.lit(""))
    turn = F.struct(F.col("turn").isNull().alias("unnumbered"), F.col("turn"), role.alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    whole = conversations.filter(F.col("conv_id").isNotNull()).groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("_rows"))
    formatted = whole.select(
        "conv_id",
        F.transform("_rows", lambda t: formatted_turn(t["role"], t["text"])).alias("turns"),
        F.transform("_rows", lambda t: t["role"] == LEARNED_ROLE).alias("learned"),
    )
    # Hashes keep the sort keys short and shared beginnings together; ids spread copies.
    ordered = formatted.orderBy(F.transform("turns", lambda t: F.xxhash64(t)), "conv_id")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = Sequence()
        for batch in batches:
            ids, turns, learned = (batch.column(i) for i in range(3))
            schema = packed_schema(ids.type)
            for i in range(batch.num_rows):
                texts = turns[i].as_py()
                added = sum(map(len, texts[current.shared(texts) :]))
                if current.conversations and (current.length + added > length or len(current.conversations) >= SEQUENCE_CONVERSATIONS):
                    yield pa.RecordBatch.from_pylist([current.row()], schema=schema)
                    current = Sequence()
                current.add(ids[i].as_py(), texts, learned[i].as_py())
        if current.conversations:
            yield pa.RecordBatch.from_pylist([current.row()], schema=schema)

    ending = T.StructType([T.StructField("conv_id", id_type), T.StructField("last_turn", T.IntegerType())])
    packed = T.StructType([T.StructField("text", T.StringType()), T.StructField("turns", T.ArrayType(TURN)), T.StructField("conversations", T.ArrayType(ending))])
    return ordered.mapInArrow(pack, packed)


def packed_schema(id_type: pa.DataType) -> pa.Schema:
    interval = pa.struct([("from", pa.int32()), ("to", pa.int32())])
    turn = pa.struct([*((name, pa.int32()) for name in NUMBERS), ("attends", pa.list_(interval))])
    conversation = pa.struct([("conv_id", id_type), ("last_turn", pa.int32())])
    return pa.schema([("text", pa.string()), ("turns", pa.list_(turn)), ("conversations", pa.list_(conversation))])


def read_conversations(packed: DataFrame) -> DataFrame:
    """The conversations in packed sequences, one row each.

    Columns: ``conv_id``; ``turns`` with ``role`` and ``text`` as they were and
    ``learned``, the text between the marks of what is learned (NULL for other
    roles); ``n_chars``, the length of the formatted conversation.
    """
    id_type = packed.schema["conversations"].dataType.elementType["conv_id"].dataType

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turn_type = pa.struct([("role", pa.string()), ("text", pa.string()), ("learned", pa.string())])
        for batch in batches:
            id_arrow = batch.column(2).type.value_type.field("conv_id").type
            schema = pa.schema([("conv_id", id_arrow), ("turns", pa.list_(turn_type)), ("n_chars", pa.int64())])
            for text, turns, conversations in zip(*(column.to_pylist() for column in batch.columns)):
                parsed = []
                for turn in turns:
                    role, said = parse_turn(text[turn["start"] : turn["start"] + turn["length"]])
                    learned = None if turn["learn_from"] is None else unescape(text[turn["learn_from"] : turn["learn_to"]])
                    parsed.append({"role": role, "text": said, "learned": learned})
                for some in range(0, len(conversations), 100):
                    rows = []
                    for conversation in conversations[some : some + 100]:
                        at, path = conversation["last_turn"], []
                        last = turns[at]
                        while at is not None:
                            path.append(parsed[at])
                            at = turns[at]["parent"]
                        rows.append({"conv_id": conversation["conv_id"], "turns": path[::-1], "n_chars": last["position"] + last["length"]})
                    yield pa.RecordBatch.from_pylist(rows, schema=schema)

    turn = T.StructType([T.StructField(name, T.StringType()) for name in ("role", "text", "learned")])
    schema = T.StructType([T.StructField("conv_id", id_type), T.StructField("turns", T.ArrayType(turn)), T.StructField("n_chars", T.LongType())])
    return packed.select("text", "turns", "conversations").mapInArrow(unpack, schema)
