"""Chat records of different layouts, turned into one training format.

A layout is recognised by its fingerprint: the hash of the nested field paths a
record fills.  The fingerprint selects a declarative mapping that says where
role and text of each turn are found.  One table may mix layouts, each using
its own columns.

Turns are written as ``<|im_start|>role``, a line break, the text and
``<|im_end|>``, a line break.  Inside texts a backslash is put into anything
that could be read as a control string, and taken out again on reading.
Everything here is built-in expressions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import chain, combinations
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

TURNS = "array<struct<role:string,text:string>>"
START, END = "<|im_start|>", "<|im_end|>\n"
LEARNED_ROLE = "assistant"


class Layout(NamedTuple):
    """Where the turns of a record are.

    ``turns`` lists ``(role, path)`` for single fields; or ``items`` names an
    array, with the fields of role and text in each element.  Paths in
    ``optional`` may be empty in a record.  ``roles`` renames roles.
    """

    turns: tuple[tuple[str, str], ...] = ()
    items: tuple[str, str, str] | None = None
    optional: tuple[str, ...] = ()
    roles: tuple[tuple[str, str], ...] = ()

    def paths(self) -> list[str]:
        if self.items:
            name, role, text = self.items
            return [name, f"{name}[].{role}", f"{name}[].{text}"]
        return [path for _, path in self.turns]


LAYOUTS = (
    Layout(items=("messages", "role", "content"), optional=("messages[].role", "messages[].content")),
    Layout(items=("conversations", "from", "value"), optional=("conversations[].from", "conversations[].value"),
           roles=(("human", "user"), ("gpt", "assistant"))),
    Layout(turns=(("system", "system"), ("user", "prompt"), ("assistant", "response")), optional=("system",)),
    Layout(turns=(("system", "system"), ("user", "instruction"), ("user", "input"), ("assistant", "output")),
           optional=("system", "input")),
)


def _fills(name: str) -> Callable[[Column], Column]:
    return lambda element: element[name].isNotNull()


def _field_paths(schema: StructType, base: Column | None = None, prefix: str = "") -> Iterator[tuple[str, Column]]:
    """``(path, is filled)`` for every field a layout could be told by."""
    for field in schema:
        column = F.col(f"`{field.name}`") if base is None else base[field.name]
        path = prefix + field.name
        yield path, column.isNotNull()
        if isinstance(field.dataType, StructType):
            yield from _field_paths(field.dataType, column, f"{path}.")
        elif isinstance(field.dataType, ArrayType) and isinstance(field.dataType.elementType, StructType):
            for inner in field.dataType.elementType:
                yield f"{path}[].{inner.name}", F.exists(column, _fills(inner.name))


def _hashed(paths: Iterable[str | Column]) -> Column:
    return F.xxhash64(F.concat_ws("\n", *[F.lit(p) if isinstance(p, str) else p for p in paths]))


def fingerprint(records: DataFrame, layouts: Iterable[Layout] = LAYOUTS) -> Column:
    """Hash of the known field paths that a record fills, in order of name."""
    known = set(chain.from_iterable(layout.paths() for layout in layouts))
    found = sorted((p for p in _field_paths(records.schema) if p[0] in known), key=lambda p: p[0])
    return _hashed(F.when(filled, F.lit(path)) for path, filled in found)


def _field(path: str) -> Column:
    first, *rest = path.split(".")
    column = F.col(f"`{first}`")
    for name in rest:
        column = column[name]
    return column


def _turns_of(layout: Layout, available: set[str]) -> Column:
    def renamed(role: Column) -> Column:
        for old, new in layout.roles:
            role = F.when(role == old, new).otherwise(role)
        return role

    if layout.items:
        name, role, text = layout.items
        return F.transform(F.col(name), lambda x: F.struct(
            renamed(F.coalesce(x[role], F.lit(""))).alias("role"), F.coalesce(x[text], F.lit("")).alias("text")))
    turns = [F.when(_field(path).isNotNull(), F.struct(F.lit(role).alias("role"), _field(path).alias("text")))
             for role, path in layout.turns if path in available]
    return F.filter(F.array(*turns), lambda t: t.isNotNull())


def canonical_turns(records: DataFrame, layouts: Iterable[Layout] = LAYOUTS) -> Column:
    """The record's turns as an array of ``(role, text)``, null if no layout has its fingerprint."""
    layouts = tuple(layouts)
    available = {path for path, _ in _field_paths(records.schema)}
    mark, chosen = fingerprint(records, layouts), F.lit(None).cast(TURNS)
    for layout in reversed(layouts):
        needed = [p for p in layout.paths() if p not in layout.optional]
        if not set(needed) <= available:
            continue
        extras = [p for p in layout.optional if p in available]
        forms = chain.from_iterable(combinations(extras, k) for k in range(len(extras) + 1))
        marks = [_hashed(sorted([*needed, *form])) for form in forms]
        chosen = F.when(mark.isin(*marks), _turns_of(layout, available).cast(TURNS)).otherwise(chosen)
    return chosen


def escape(text: Column) -> Column:
    """Put one more backslash between ``<`` and ``|``, so that no control string is left."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _role_line(role: Column) -> Column:
    """A role on one line: its line breaks are percent-encoded."""
    return escape(F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A")))


def _role(line: Column) -> Column:
    return F.replace(F.replace(unescape(line), F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))


def format_chats(records: DataFrame, key: str, layouts: Iterable[Layout] = LAYOUTS) -> DataFrame:
    """``(key, formatted, loss_mask)`` per record.

    ``loss_mask`` lists ``(start, length)`` in characters of ``formatted`` for
    every text to learn from, which are the assistant's.  A null text or role
    counts as empty.  A record without turns gives an empty text, one of an
    unknown layout null.  Equal records give equal rows; other columns are ignored.
    """
    turns = records.select(F.col(key), canonical_turns(records, layouts).alias("_turns"))
    pieces = turns.select(key, F.transform("_turns", lambda t: F.struct(
        F.concat(F.lit(START), _role_line(t["role"]), F.lit("\n")).alias("head"), escape(t["text"]).alias("body"),
        (t["role"] == LEARNED_ROLE).alias("learned"))).alias("_pieces"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))

    def place(done: Column, piece: Column) -> Column:
        body_at, size = done["at"] + F.length(piece["head"]), F.length(piece["body"])
        span = F.array(F.struct(body_at.alias("start"), size.alias("length")))
        return F.struct((body_at + size + len(END)).alias("at"),
                        F.when(piece["learned"], F.concat(done["spans"], span)).otherwise(done["spans"]).alias("spans"))

    text = F.array_join(F.transform("_pieces", lambda p: F.concat(p["head"], p["body"], F.lit(END))), "")
    return pieces.select(key, text.alias("formatted"), F.aggregate("_pieces", start, place)["spans"].alias("loss_mask"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text as an array of ``(role, text)``, as they were before escaping."""
    parts = F.filter(F.split(formatted, r"<\|im_end\|>\n"), lambda p: F.length(p) > 0)
    return F.transform(parts, lambda p: F.struct(
        _role(F.substring_index(F.substr(p, F.lit(len(START) + 1)), "\n", 1)).alias("role"),
        unescape(F.substr(p, F.instr(p, "\n") + 1)).alias("text")))


def read_learned(formatted: Column, loss_mask: Column) -> Column:
    """All text under the loss mask, unescaped, with nothing between."""
    return F.array_join(F.transform(loss_mask, lambda s: unescape(F.substr(formatted, s["start"] + 1, s["length"]))), "")


def chat_digests(records: DataFrame, key: str) -> DataFrame:
    """Format ``records`` and describe what the output says when read back.

    Per record: number of turns, SHA-256 of its roles and texts (each followed
    by a line break), length and SHA-256 of the text under the loss mask, and
    length of the formatted text.
    """
    learned, turns = F.col("_learned"), F.col("_turns")
    listed = F.array_join(F.transform(turns, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return (format_chats(records, key)
            .select(key, "formatted", read_turns(F.col("formatted")).alias("_turns"),
                    read_learned(F.col("formatted"), F.col("loss_mask")).alias("_learned"))
            .select(key, F.size(turns).cast("long").alias("n_turns"), F.sha2(listed, 256).alias("turns_sha256"),
                    F.length(learned).cast("long").alias("loss_chars"), F.sha2(learned, 256).alias("loss_sha256"),
                    F.length("formatted").cast("long").alias("formatted_chars")))
