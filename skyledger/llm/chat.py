"""Conversations as training text: turn order checked, turns marked, loss flags per segment.

A template states, as data, the strings around each role's text, the roles whose
text is learned, and which role may follow which.  Everything runs as DataFrame
expressions.

Control strings inside a text get a backslash after their first character, and
those that already have backslashes there get one more, so a text can never
close its turn, and unescaping restores it exactly.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """Control strings start with ``<`` or ``[`` and hold neither further on."""

    roles: dict[str, tuple[str, str]] = field(default_factory=lambda: {
        "system": ("[SYS]", "[/SYS]"),
        "user": ("[INST]", "[/INST]"),
        "assistant": ("<s>", "</s>"),
    })
    other_role: tuple[str, str, str] = ("[ROLE]", "[TEXT]", "[/ROLE]")  # before the role's name, before and after the text
    loss_roles: tuple[str, ...] = ("assistant",)
    order: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "": ("system", "user"),  # the start
        "system": ("user",),
        "user": ("assistant",),
        "assistant": ("user",),
    })

    @property
    def control_strings(self) -> list[str]:
        return [*(s for pair in self.roles.values() for s in pair), *self.other_role]


DEFAULT_TEMPLATE = ChatTemplate()


def _alternatives(strings: list[str]) -> str:
    return "|".join(re.escape(s) for s in strings)


def escape(text: Column, template: ChatTemplate = DEFAULT_TEMPLATE) -> Column:
    rest = _alternatives([s[1:] for s in template.control_strings])
    return F.regexp_replace(text, rf"([<\[])(\\*)({rest})", r"$1\\$2$3")


def unescape(text: Column, template: ChatTemplate = DEFAULT_TEMPLATE) -> Column:
    rest = _alternatives([s[1:] for s in template.control_strings])
    return F.regexp_replace(text, rf"([<\[])\\(\\*)({rest})", r"$1$2$3")


def format_conversations(
    rows: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE, id_column: str = "conv_id", turn_column: str = "turn",
    role_column: str = "role", text_column: str = "text",
) -> DataFrame:
    """One row per conversation: id, segments (text, loss), formatted and wrong_turn.

    ``formatted`` is the segments' text end to end.  ``wrong_turn`` is the
    position (from 1) of the first turn that the template's order does not allow,
    or null; such a conversation is formatted all the same.  Turns are ordered by
    number, then role and text; repeated rows stay.  A null text or role is
    empty.  A row without conversation id is a conversation of its own.
    """
    turn = F.struct(
        F.col(turn_column).alias("turn"), F.coalesce(role_column, F.lit("")).alias("role"),
        F.coalesce(text_column, F.lit("")).alias("text"))
    alone = F.when(F.col(id_column).isNull(), F.xxhash64(turn_column, role_column, text_column, F.monotonically_increasing_id()))
    turns = rows.select(F.col(id_column).alias("id"), alone.alias("alone"), turn.alias("turn")).groupBy("id", "alone").agg(
        F.array_sort(F.collect_list("turn")).alias("turns"))

    def segments(item: Column) -> Column:
        role = item["role"]
        before, name_end, after = (F.lit(s) for s in template.other_role)
        head, tail = F.concat(before, escape(role, template), name_end), after
        for name, (opening, closing) in template.roles.items():
            head = F.when(role == name, F.lit(opening)).otherwise(head)
            tail = F.when(role == name, F.lit(closing)).otherwise(tail)
        return F.array(
            F.struct(head.alias("text"), F.lit(False).alias("loss")),
            F.struct(escape(item["text"], template).alias("text"), role.isin(*template.loss_roles).alias("loss")),
            F.struct(tail.alias("text"), F.lit(False).alias("loss")))

    def follows(state: Column, role: Column) -> Column:
        allowed = F.lit(False)
        for before, after in template.order.items():
            allowed = allowed | ((state == before) & role.isin(*after))
        return allowed

    check = F.aggregate(
        "turns", F.struct(F.lit("").alias("state"), F.lit(0).alias("at"), F.lit(None).cast("int").alias("wrong")),
        lambda seen, item: F.struct(
            item["role"].alias("state"), (seen["at"] + 1).alias("at"),
            F.when(seen["wrong"].isNull() & ~follows(seen["state"], item["role"]), seen["at"] + 1)
            .otherwise(seen["wrong"]).alias("wrong")),
        lambda seen: seen["wrong"])
    return (
        turns.select("id", F.flatten(F.transform("turns", segments)).alias("segments"), check.alias("wrong_turn"))
        .select(F.col("id").alias(id_column), "segments", F.concat_ws("", F.col("segments.text")).alias("formatted"), "wrong_turn")
    )


def read_turns(formatted: Column, template: ChatTemplate = DEFAULT_TEMPLATE) -> Column:
    """Roles and texts (array of structs) of a formatted conversation, as they were before."""
    openings = {opening: role for role, (opening, _) in template.roles.items()}
    before, name_end, after = template.other_role
    closings = [closing for _, closing in template.roles.values()] + [after]
    turn = rf"(?s)({_alternatives([*openings, before])})(.*?)({_alternatives(closings)})"
    marks = F.regexp_extract_all(formatted, F.lit(turn), F.lit(1))
    bodies = F.regexp_extract_all(formatted, F.lit(turn), F.lit(2))

    def read(mark: Column, body: Column) -> Column:
        named = mark == before
        role = F.substring_index(body, name_end, 1)
        for opening, name in openings.items():
            role = F.when(mark == opening, F.lit(name)).otherwise(role)
        text = F.when(named, F.substring_index(body, name_end, -1)).otherwise(body)
        return F.struct(unescape(role, template).alias("role"), unescape(text, template).alias("text"))

    return F.zip_with(marks, bodies, read)


def learned_text(segments: Column, template: ChatTemplate = DEFAULT_TEMPLATE) -> Column:
    """All text under the loss flags, unescaped, end to end."""
    learned = F.filter(segments, lambda s: s["loss"])
    return F.concat_ws("", F.transform(learned, lambda s: unescape(s["text"], template)))
