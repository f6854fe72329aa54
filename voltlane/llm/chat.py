"""Chat conversations as training texts, from a declarative template, in DataFrame functions only.

A state machine over the roles checks the order of turns. The template gives each role's marks and whether its text is
learned. Control strings inside texts are escaped, so that a text can neither end its turn nor begin another one, and
every turn can be read back from the formatted text.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Stands after a control string's first character where the string belongs to a text.
ESCAPE = "\\"


@dataclass(frozen=True)
class Template:
    """Marks around each role's text, the roles whose text is learned, and which roles may follow which.

    Turns of any other role stand between the marks ``other``, with the role's name before ``name_end``.
    """

    marks: dict[str, tuple[str, str]] = field(default_factory=lambda: {
        "system": ("[SYS]", "[/SYS]"),
        "user": ("[INST]", "[/INST]"),
        "assistant": ("<s>", "</s>"),
    })
    other: tuple[str, str] = ("[TURN]", "[/TURN]")
    name_end: str = "[/ROLE]"
    learned: tuple[str, ...] = ("assistant",)
    follows: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "": ("system", "user"),
        "system": ("user",),
        "user": ("assistant",),
        "assistant": ("user",),
    })

    def control_pattern(self, escapes: str) -> str:
        """Matches the first character of a control string and ``escapes``, with the rest of the string ahead."""
        controls = {mark for pair in [*self.marks.values(), self.other] for mark in pair} | {self.name_end}
        firsts = "".join(re.escape(c) for c in sorted({c[0] for c in controls}))
        rests = "|".join(re.escape(c) for c in sorted({c[1:] for c in controls}))
        return f"([{firsts}]){escapes}(?={rests})"


def escape(text: Column, template: Template) -> Column:
    """``text`` without control strings: each gets one escape more than it had."""
    one = re.escape(ESCAPE)
    return F.regexp_replace(text, template.control_pattern(f"({one}*)"), f"$1{one}$2")


def unescape(text: Column, template: Template) -> Column:
    """The text that :func:`escape` was given."""
    one = re.escape(ESCAPE)
    return F.regexp_replace(text, template.control_pattern(f"{one}({one}*)"), "$1$2")


def _segments(turn: Column, template: Template) -> Column:
    """A turn as mark, text and mark, each with its loss flag."""
    role, text = turn["role"], escape(turn["text"], template)

    def around(opening: Column, closing: str, learned: bool) -> Column:
        parts = ((opening, False), (text, learned), (F.lit(closing), False))
        return F.array(*(F.struct(part.alias("text"), F.lit(loss).alias("loss")) for part, loss in parts))

    found = around(F.concat(F.lit(template.other[0]), escape(role, template), F.lit(template.name_end)), template.other[1], False)
    for name, (opening, closing) in template.marks.items():
        found = F.when(role == name, around(F.lit(opening), closing, name in template.learned)).otherwise(found)
    return found


def _in_order(turns: Column, template: Template) -> Column:
    """Run the state machine: the state is the last role, or ``!`` once a role came out of turn."""
    steps = F.array(*(F.lit(f"{state}>{role}") for state, roles in template.follows.items() for role in roles))
    return F.aggregate(turns, F.lit(""), lambda state, turn: F.when(
        F.array_contains(steps, F.concat(state, F.lit(">"), turn["role"])), turn["role"]).otherwise("!")) != "!"


def format_chats(turns: DataFrame, template: Template | None = None) -> DataFrame:
    """One training text for each conversation of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Returns ``conv_id``, ``n_turns``, ``in_order`` (whether the roles follow the template's order), ``segments`` (text and
    loss flag) and ``formatted``, the segments joined. Every row is a turn: rows of the same number are ordered by role
    and text, those without number come first, repeated rows repeat the turn. A null role or text is an empty one.
    Conversations out of order are formatted all the same. Rows without ``conv_id`` form one conversation. Other columns
    are ignored. A conversation is one text, so its turns meet in one task.
    """
    template = template or Template()
    empty = F.lit("")
    rows = turns.select("conv_id", F.struct(
        "turn", F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text")).alias("row"))
    chats = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("row")).alias("turns"))
    segments = F.flatten(F.transform("turns", lambda turn: _segments(turn, template)))
    return chats.select("conv_id", F.size("turns").cast("long").alias("n_turns"), _in_order(F.col("turns"), template).alias("in_order"),
                        segments.alias("segments")).withColumn("formatted", F.array_join("segments.text", ""))


def read_turns(formatted: Column, template: Template | None = None) -> Column:
    """The turns (``role``, ``text``) of a formatted text."""
    template = template or Template()
    pairs = [*template.marks.values(), template.other]
    pattern = "(?s)" + "|".join(f"{re.escape(opening)}.*?{re.escape(closing)}" for opening, closing in pairs)

    def inside(turn: Column, opening: str, closing: str) -> Column:
        return F.substring(turn, F.lit(len(opening) + 1), F.length(turn) - len(opening) - len(closing))

    def read(turn: Column) -> Column:
        body = inside(turn, *template.other)
        name = F.substring_index(body, template.name_end, 1)
        text = F.substring(body, F.length(name) + len(template.name_end) + 1, F.length(body))
        for role, (opening, closing) in template.marks.items():
            known = F.startswith(turn, F.lit(opening))
            name = F.when(known, F.lit(role)).otherwise(name)
            text = F.when(known, inside(turn, opening, closing)).otherwise(text)
        return F.struct(unescape(name, template).alias("role"), unescape(text, template).alias("text"))

    return F.transform(F.regexp_extract_all(formatted, F.lit(pattern), F.lit(0)), read)


def chat_digests(turns: DataFrame, template: Template | None = None) -> DataFrame:
    """Format conversations and describe them by what can be read back from the result.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (role and text of each turn, each followed by a line feed),
    ``loss_chars`` and ``loss_sha256`` (learned text), ``formatted_chars`` and ``in_order``.
    """
    template = template or Template()
    chats = format_chats(turns, template).select(
        "conv_id", "in_order", F.length("formatted").cast("long").alias("formatted_chars"), read_turns(F.col("formatted"), template).alias("turns"),
        F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"], template)), "").alias("learned"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return chats.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"), "formatted_chars", "in_order")
