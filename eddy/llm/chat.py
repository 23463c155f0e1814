"""Conversations as training text, with the parts on which a model is trained.

Roles drive a finite-state machine: each turn must be allowed in the state that
the turns before it have led to. A template says how a turn is written and
whose texts count for the loss. Control strings inside texts are escaped, so
that the turns can be read back from the formatted text alone.
"""

from __future__ import annotations

from collections.abc import Mapping, Set
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: How every control string begins. Escaped texts never hold it.
CONTROL = "<|"
_TURN, _TEXT, _END = (f"{CONTROL}{name}|>" for name in ("turn", "text", "end"))
_SHAPE = "array<struct<text:string,loss:boolean>>"


@dataclass(frozen=True)
class ChatTemplate:
    """Which role may speak in which state, the state that follows, and the roles whose texts are learned."""

    moves: Mapping[tuple[str, str], str] = field(
        default_factory=lambda: {
            ("start", "system"): "told",
            ("start", "user"): "asked",
            ("told", "user"): "asked",
            ("asked", "assistant"): "answered",
            ("answered", "user"): "asked",
        }
    )
    start: str = "start"
    final: Set[str] = frozenset({"answered"})
    learned: Set[str] = frozenset({"assistant"})


def escape(text: Column) -> Column:
    """``text`` without control strings: a backslash goes before each backslash and inside each ``<|``."""
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit(CONTROL), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    """Undoes :func:`escape`."""
    return F.regexp_replace(text, r"\\([\\|])", "$1")


def _checked(roles: Column, template: ChatTemplate) -> Column:
    """The state after all turns, empty once a turn was not allowed, and the number of turns up to then."""
    moves = F.create_map(*[F.lit(x) for (state, role), then in template.moves.items() for x in (f"{state}>{role}", then)])
    begin = F.struct(F.lit(template.start).alias("state"), F.lit(0).alias("turns"))

    def step(now: Column, role: Column) -> Column:
        then = F.try_element_at(moves, F.concat(now["state"], F.lit(">"), role))
        return F.struct(F.coalesce(then, F.lit("")).alias("state"), (now["turns"] + then.isNotNull().cast("int")).alias("turns"))

    return F.aggregate(roles, begin, step)


def format_conversations(
    turns: DataFrame, template: ChatTemplate | None = None, *, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """``(conv_id, segments, in_order, complete)`` for each conversation, from one row per turn.

    ``segments`` are pieces of text in order, each with a flag that tells
    whether it counts for the loss; joined, they are the formatted text. Turns
    go by their number, then role and text; those without a number come last.
    ``in_order`` is the number of turns before the first one that the template
    does not allow, and ``complete`` tells whether all are allowed and the last
    leaves the machine in a final state. Conversations that break the order are
    formatted like all others.

    Null roles and texts are empty. Repeated rows are turns of their own. Rows
    with a null conversation id are one conversation. A formatted conversation
    is one row, so it must fit in a task. Other columns are not read. An empty
    table gives an empty table.
    """
    template = template or ChatTemplate()
    own = lambda name: F.coalesce(F.col(name).cast("string"), F.lit(""))
    row = F.struct(F.col(turn).isNull().alias("last"), F.col(turn).alias("turn"), own(role).alias("role"), own(text).alias("text"))
    grouped = turns.groupBy(F.col(conversation).alias("conv_id")).agg(F.array_sort(F.collect_list(row)).alias("turns"))
    piece = lambda content, loss: F.struct(content.alias("text"), loss.alias("loss"))

    def written(x: Column) -> Column:
        header = F.concat(F.lit(_TURN), escape(x["role"]), F.lit(_TEXT))
        learned = x["role"].isin(*template.learned)
        return F.array(piece(header, F.lit(False)), piece(escape(x["text"]), learned), piece(F.lit(_END), F.lit(False)))

    checked = grouped.withColumn("checked", _checked(F.transform("turns", lambda x: x["role"]), template))
    return checked.select(
        "conv_id",
        F.flatten(F.transform("turns", written)).cast(_SHAPE).alias("segments"),
        F.col("checked.turns").alias("in_order"),
        F.col("checked.state").isin(*template.final).alias("complete"),
    )


def formatted_text(segments: Column) -> Column:
    """The text of all segments."""
    return F.array_join(F.transform(segments, lambda x: x["text"]), "")


def learned_text(segments: Column) -> Column:
    """The text that counts for the loss, as it stood in the conversation."""
    return unescape(F.array_join(F.transform(F.filter(segments, lambda x: x["loss"]), lambda x: x["text"]), ""))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text, as an array of ``role`` and ``text``."""
    controls = r"<\|(text|end)\|>"
    parts = F.slice(F.split(formatted, r"<\|turn\|>", -1), 2, 1 << 30)

    def read(part: Column) -> Column:
        role_and_text = F.split(part, controls, -1)
        return F.struct(unescape(role_and_text[0]).alias("role"), unescape(role_and_text[1]).alias("text"))

    return F.transform(parts, read)
