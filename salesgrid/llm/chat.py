"""Conversations of any layout as training text with a loss mask.

Tables keep conversations in different ways: a row for each turn, a list of
messages, an instruction with its answer.  The nested field paths of a table are
hashed, and the hash selects a declarative mapping to canonical turns (role and
text).  A template then writes the turns into one string.

Control strings inside roles and texts are escaped, so no text can end its own
turn or pose as another speaker, and reading the string back gives every turn
exactly as it was.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

START, END = "<|im_start|>", "<|im_end|>\n"
# The first character of a control string gives way to its escape; so does an
# ampersand that would read as one.
CONTROLS = [(r"&(?=(?:amp|lt|#91|#10);)", "&amp;"), (r"<(?=\||/?s>|</?SYS>>)", "&lt;"), (r"\[(?=/?INST\])", "&#91;")]
ESCAPES = [("&#10;", "\n"), ("&#91;", "["), ("&lt;", "<"), ("&amp;", "&")]


@dataclass(frozen=True)
class Layout:
    """How a table holds turns.  Either ``each`` names a list of messages (empty:
    every row is a turn, in the order of ``order``) with the fields ``role`` and
    ``text``, or ``speakers`` lists the roles of a record with their fields, which
    are joined by blank lines."""

    each: str = ""
    order: str = ""
    role: str = ""
    text: str = ""
    speakers: tuple[tuple[str, tuple[str, ...]], ...] = ()

    @property
    def paths(self) -> frozenset[str]:
        if self.speakers:
            return frozenset(field for _, fields in self.speakers for field in fields)
        inside = f"{self.each}[]." if self.each else ""
        return frozenset(p for p in (self.order, inside + self.role, inside + self.text) if p)


LAYOUTS = (
    Layout(order="turn", role="role", text="text"),
    Layout(each="messages", role="role", text="content"),
    Layout(each="conversations", role="from", text="value"),
    Layout(speakers=(("user", ("instruction", "input")), ("assistant", ("output",)))),
    Layout(speakers=(("system", ("system",)), ("user", ("prompt",)), ("assistant", ("response",)))),
    Layout(speakers=(("user", ("instruction",)), ("assistant", ("output",)))),
    Layout(speakers=(("user", ("instruction",)), ("assistant", ("response",)))),
    Layout(speakers=(("user", ("prompt",)), ("assistant", ("response",)))),
    Layout(speakers=(("user", ("prompt",)), ("assistant", ("completion",)))),
)
# Names that other layouts use for the canonical roles.
ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}


def field_paths(kind: DataType, prefix: str = "") -> set[str]:
    """Every nested field of a type; lists are marked with ``[]``."""
    if isinstance(kind, StructType):
        inner = ((f.dataType, f"{prefix}.{f.name}" if prefix else f.name) for f in kind.fields)
        return {path for field, name in inner for path in field_paths(field, name)}
    if isinstance(kind, ArrayType):
        return field_paths(kind.elementType, f"{prefix}[]")
    return {prefix}


def fingerprint(paths) -> str:
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()


# The declarative mappings, by the fingerprint of the fields that they read.
MAPPINGS = {fingerprint(layout.paths): layout for layout in LAYOUTS}
KNOWN_PATHS = frozenset[str]().union(*(layout.paths for layout in LAYOUTS))


def layout_of(schema: StructType) -> Layout:
    """The mapping for a table's fields.  Fields that no layout reads don't matter.
    A table whose remaining fields are no layout's exactly has those of another one
    mixed in; then their combinations are looked up, and the first layout in the
    order of ``LAYOUTS`` counts."""
    present = field_paths(schema)
    known = sorted(present & KNOWN_PATHS)
    exact = MAPPINGS.get(fingerprint(known))
    if exact:
        return exact
    sizes = {len(layout.paths) for layout in LAYOUTS}
    keys = {fingerprint(fields) for size in sizes for fields in combinations(known, size)}
    found = [layout for key, layout in MAPPINGS.items() if key in keys]
    if not found:
        raise ValueError(f"no known conversation layout has its fields among {sorted(present)}")
    return found[0]


def canonical_turns(df: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """``conversation``, ``turn``, ``role`` and ``text`` of every turn.  NULL roles
    and texts are empty; fields of a record that are NULL or empty are left out,
    but its user and assistant always have a turn."""
    layout = layout_of(df.schema)
    conversation = F.col(id_col).alias("conversation")
    if layout.speakers:
        turns = []
        for role, fields in layout.speakers:
            parts = F.filter(F.array(*[F.col(f).cast("string") for f in fields]), lambda x: x.isNotNull() & (x != ""))
            turns.append(F.struct(F.lit(role).alias("role"), F.array_join(parts, "\n\n").alias("text")))
        said = F.filter(F.array(*turns), lambda t: (t["text"] != "") | (t["role"] != "system"))
        rows = df.select(conversation, F.posexplode(said).alias("turn", "said"))
        return rows.select("conversation", "turn", "said.role", "said.text")
    if layout.each:
        rows = df.select(conversation, F.posexplode(layout.each).alias("turn", "said"))
        role, text = F.col("said")[layout.role], F.col("said")[layout.text]
    else:
        rows, role, text = df, F.col(layout.role), F.col(layout.text)
        rows = df.select(conversation, F.col(layout.order).alias("turn"), role.alias("role"), text.alias("text"))
        role, text = F.col("role"), F.col("text")
    known = F.create_map(*[F.lit(x) for pair in ROLES.items() for x in pair])
    role = F.coalesce(known[role], role, F.lit("")) if layout.each else F.coalesce(role, F.lit(""))
    return rows.select("conversation", "turn", role.alias("role"), F.coalesce(text, F.lit("")).alias("text"))


def escaped(text: Column) -> Column:
    for pattern, escape in CONTROLS:
        text = F.regexp_replace(text, pattern, escape)
    return text


def unescaped(text: Column) -> Column:
    for escape, plain in ESCAPES:
        text = F.replace(text, F.lit(escape), F.lit(plain))
    return text


def format_conversations(df: DataFrame, id_col: str = "conv_id", learned_role: str = "assistant") -> DataFrame:
    """One training string for each conversation.

    Returns the id, ``formatted`` and ``loss_spans``: start and end, in code
    points, of every text that the loss covers, which are those of ``learned_role``.

    Turns that share a number follow each other by role and text; repeated rows
    are repeated turns.  Rows without an id form one conversation.  Columns that the
    table's layout doesn't need are ignored.  An empty table gives an empty result.
    A conversation becomes one string, so it must fit into a task.
    """
    turns = canonical_turns(df, id_col)
    header = F.concat(F.lit(START), F.replace(escaped(F.col("role")), F.lit("\n"), F.lit("&#10;")), F.lit("\n"))
    order = Window.partitionBy("conversation").orderBy("turn", "role", "text")
    pieces = turns.select("*", header.alias("header"), escaped(F.col("text")).alias("body")).withColumn(
        "length", (F.length("header") + F.length("body") + len(END)).cast("long")
    )
    end = F.sum("length").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    placed = pieces.withColumn("end", end - len(END)).select(
        "conversation",
        F.struct(
            "end",
            (F.col("end") - F.length("body")).alias("start"),
            F.concat("header", "body", F.lit(END)).alias("piece"),
            (F.col("role") == learned_role).alias("learned"),
        ).alias("part"),
    )
    parts = placed.groupBy("conversation").agg(F.sort_array(F.collect_list("part")).alias("parts"))
    return parts.select(
        F.col("conversation").alias(id_col),
        F.array_join(F.transform("parts", lambda p: p["piece"]), "").alias("formatted"),
        F.transform(
            F.filter("parts", lambda p: p["learned"]), lambda p: F.struct(p["start"].alias("start"), p["end"].alias("end"))
        ).alias("loss_spans"),
    )


def read_turns(formatted: str) -> Column:
    """The turns of a formatted string, as structs of role and text."""
    pieces = F.split(F.col(formatted), END.replace("|", r"\|"), -1)

    def turn(piece: Column) -> Column:
        line = F.instr(piece, "\n")
        role = F.substring(piece, F.lit(len(START) + 1), line - len(START) - 1)
        text = F.substring(piece, line + 1, F.length(piece))
        return F.struct(unescaped(role).alias("role"), unescaped(text).alias("text"))

    return F.transform(F.slice(pieces, F.lit(1), F.size(pieces) - 1), turn)


def read_learned(formatted: str, spans: str) -> Column:
    """The text under the loss mask, unescaped, without anything between."""
    cut = F.transform(
        F.col(spans),
        lambda s: unescaped(
            F.substring(F.col(formatted), (s["start"] + 1).cast("int"), (s["end"] - s["start"]).cast("int"))
        ),
    )
    return F.array_join(cut, "")


def conversation_digests(df: DataFrame) -> DataFrame:
    """Format a table of conversations and sum up what the result says when it
    is read back: turns, text under the loss mask, and sizes."""
    read = format_conversations(df).select(
        "conv_id",
        F.length("formatted").cast("long").alias("formatted_chars"),
        read_turns("formatted").alias("turns"),
        read_learned("formatted", "loss_spans").alias("learned"),
    )
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        "formatted_chars",
    )
