"""Turn conversations into training text with a loss mask, from a declarative template."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START = "start"


@dataclass(frozen=True)
class ChatTemplate:
    """How turns are written and which orders of roles are valid.

    A turn is ``open``, the role, ``after_role``, the text and ``close``. Only
    the texts of ``learned_roles`` carry loss. ``follows`` is the state machine:
    for each state (``start`` or the role of the last turn) the roles that may
    come next. A conversation must end in one of ``final_roles``.
    """

    open: str = "<|im_start|>"
    after_role: str = "\n"
    close: str = "<|im_end|>\n"
    learned_roles: tuple[str, ...] = ("assistant",)
    follows: Mapping[str, tuple[str, ...]] = field(default_factory=lambda: {
        START: ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})
    final_roles: tuple[str, ...] = ("assistant",)


CHAT = ChatTemplate()


def escape(text: Column) -> Column:
    r"""Break up control strings inside a text: ``<|`` becomes ``<\|``, and ``<\|`` becomes ``<\\|``."""
    return F.regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """Undo :func:`escape`."""
    return F.regexp_replace(text, r"<\\(\\*+)\|", "<$1|")


def turn_order_error(roles: Column, template: ChatTemplate = CHAT) -> Column:
    """Run the state machine over an array of roles: the first position it refuses, null if none.

    A conversation that stops in the wrong role is refused at its length.
    """
    steps = F.array(*[F.lit(f"{state}>{role}") for state, roles_next in template.follows.items() for role in roles_next])

    def step(state: Column, role: Column) -> Column:
        allowed = F.array_contains(steps, F.concat_ws(">", state["role"], F.coalesce(role, F.lit(""))))
        return F.struct(F.coalesce(role, F.lit("")).alias("role"), (state["at"] + 1).alias("at"),
                        F.coalesce(state["error"], F.when(~allowed, state["at"])).alias("error"))

    begin = F.struct(F.lit(START).alias("role"), F.lit(0).alias("at"), F.lit(None).cast("int").alias("error"))
    end = F.aggregate(roles, begin, step)
    return F.coalesce(end["error"], F.when(~end["role"].isin(*template.final_roles), end["at"]))


def format_conversations(turns: DataFrame, template: ChatTemplate = CHAT, conversation_col: str = "conv_id",
                         turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per conversation: its id, ``segments`` and ``order_error``.

    ``segments`` is an array of ``text`` and ``loss``; joined, the texts are the
    training text, and those with ``loss`` are what the model learns to write.
    Control strings in roles and texts are escaped and can be restored with
    :func:`unescape`. Conversations in an invalid order are formatted like all
    others; ``order_error`` names the first turn at fault (see
    :func:`turn_order_error`), so callers choose what to do with them. Null
    texts and roles count as empty. Turns with the same number follow by role
    and text, and repeated rows stay. Turns without a conversation id form one
    conversation.
    """
    turn = F.struct(F.col(turn_col).alias("turn"), F.coalesce(F.col(role_col), F.lit("")).alias("role"),
                    F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    ordered = (turns.select(F.col(conversation_col), turn.alias("_turn")).groupBy(conversation_col)
               .agg(F.sort_array(F.collect_list("_turn")).alias("_turns")))

    def segment(text: Column, loss: Column | bool) -> Column:
        return F.struct(text.alias("text"), (loss if isinstance(loss, Column) else F.lit(loss)).alias("loss"))

    def written(one: Column) -> Column:
        return F.array(segment(F.concat(F.lit(template.open), escape(one["role"]), F.lit(template.after_role)), False),
                       segment(escape(one["text"]), one["role"].isin(*template.learned_roles)),
                       segment(F.lit(template.close), False))

    return ordered.select(conversation_col, F.flatten(F.transform("_turns", written)).alias("segments"),
                          turn_order_error(F.transform("_turns", lambda one: one["role"]), template).alias("order_error"))
