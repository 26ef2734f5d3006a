"""Chat training texts from conversations of different layouts.

A table's layout is recognised by a hash of the nested field paths it has among
those that any layout uses, so further columns don't matter.  The hash selects a
declarative mapping, one SQL expression that gives the canonical turns.

Each turn is written as ``<|turn|>role``, a line break, the text and ``<|end|>``.
Control strings inside roles and texts are escaped and can be restored.  The
output keeps its segments, each with a flag that says whether it counts in the loss.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

TURN = "<|turn|>"
END = "<|end|>"
TURNS = "array<struct<turn long, role string, text string>>"
#: Openings of control strings: this template's own and those of common chat models.
CONTROL = r"<(?=\||/?s>|</?SYS>>)|\[(?=/?INST\])"


@dataclass(frozen=True)
class Layout:
    """Field paths of a layout and the SQL expression of its turns; None: one row per turn."""

    paths: tuple[str, ...]
    turns: str | None



def exchange(question: str, answer: str) -> str:
    """SQL for a user turn and the assistant's reply."""
    turns = (f"named_struct('turn', {i}L, 'role', '{role}', 'text', {text})" for i, (role, text) in enumerate((("user", question), ("assistant", answer))))
    return f"array({', '.join(turns)})"


LAYOUTS = (
    Layout(("conv_id", "turn", "role", "text"), None),
    Layout(("conv_id", "messages[].role", "messages[].content"),
           "transform(messages, (m, i) -> struct(i, m.role, m.content))"),
    Layout(("conv_id", "conversations[].from", "conversations[].value"),
           "transform(conversations, (m, i) -> struct(i, case m.from when 'human' then 'user' when 'gpt' then 'assistant' else m.from end, m.value))"),
    Layout(("conv_id", "instruction", "input", "output"),
           exchange("concat_ws('\n', instruction, nullif(input, ''))", "output")),
    Layout(("conv_id", "instruction", "output"), exchange("instruction", "output")),
    Layout(("conv_id", "prompt", "completion"), exchange("prompt", "completion")),
)


def field_paths(kind: DataType, prefix: str = "") -> set[str]:
    """Paths of all leaves; ``[]`` marks the elements of an array."""
    if isinstance(kind, StructType):
        dot = f"{prefix}." if prefix else ""
        return set().union(*(field_paths(f.dataType, dot + f.name) for f in kind.fields)) if kind.fields else set()
    if isinstance(kind, ArrayType):
        return field_paths(kind.elementType, f"{prefix}[]")
    return {prefix}


def fingerprint(paths: set[str] | tuple[str, ...]) -> str:
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()


MAPPINGS = {fingerprint(layout.paths): layout for layout in LAYOUTS}


def layout_of(table: DataFrame) -> Layout:
    """The layout whose paths are exactly those known paths that the table has.

    Where a table has the fields of several layouts, the first layout that it fully has counts.
    """
    paths = field_paths(table.schema)
    exact = MAPPINGS.get(fingerprint(paths & {path for layout in LAYOUTS for path in layout.paths}))
    found = exact or next((layout for layout in LAYOUTS if paths.issuperset(layout.paths)), None)
    if found is None:
        raise ValueError(f"no chat layout has the fields {sorted(paths)}")
    return found


def canonical_turns(table: DataFrame) -> DataFrame:
    """(conv_id, turns) per conversation, turns in order; equal turn numbers go by role, then text.

    Turns with null roles or texts count as empty ones.  Rows without a conv_id form one conversation.
    """
    layout = layout_of(table)
    if layout.turns is None:
        turn = F.struct(F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit("")).alias("role"),
                        F.coalesce("text", F.lit("")).alias("text"))
        return table.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    turns = F.coalesce(F.expr(layout.turns).cast(TURNS), F.array().cast(TURNS))
    return table.select("conv_id", F.transform(turns, lambda t: F.struct(
        t.turn.alias("turn"), F.coalesce(t.role, F.lit("")).alias("role"), F.coalesce(t.text, F.lit("")).alias("text"))).alias("turns"))


def escape(text: Column) -> Column:
    """Write ``&`` as ``&amp;`` and put ``&:`` before the opening of a control string."""
    return F.regexp_replace(F.replace(text, F.lit("&"), F.lit("&amp;")), f"({CONTROL})", "&:$1:")


def unescape(text: Column) -> Column:
    return F.replace(F.regexp_replace(text, r"&:(.):", "$1"), F.lit("&amp;"), F.lit("&"))


def format_chats(table: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """(conv_id, text, segments): the formatted text, and its parts with their loss flag."""

    def segments(turn: Column) -> Column:
        role = F.replace(escape(turn.role), F.lit("\n"), F.lit("&n;"))
        parts = ((F.concat(F.lit(TURN), role, F.lit("\n")), F.lit(False)), (escape(turn.text), turn.role == learned_role), (F.lit(END), F.lit(False)))
        return F.array(*(F.struct(text.alias("text"), loss.alias("loss")) for text, loss in parts))

    written = canonical_turns(table).select("conv_id", F.flatten(F.transform("turns", segments)).alias("segments"))
    return written.select("conv_id", F.array_join("segments.text", "").alias("text"), "segments")


def read_turns(text: Column) -> Column:
    """The turns (role, text) of a formatted text."""

    def turn(part: Column) -> Column:
        body = F.substring(part, F.lit(len(TURN) + 1), F.char_length(part))
        role = F.substring_index(body, "\n", 1)
        said = F.substring(body, F.char_length(role) + 2, F.char_length(body))
        return F.struct(unescape(F.replace(role, F.lit("&n;"), F.lit("\n"))).alias("role"), unescape(said).alias("text"))

    parts = F.split(text, r"<\|end\|>")
    return F.transform(F.slice(parts, 1, F.size(parts) - 1), turn)


def learned_text(segments: Column) -> Column:
    """All text under the loss mask, restored."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s.loss), lambda s: unescape(s.text)), "")
