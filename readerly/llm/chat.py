"""Conversations as training text, with a loss flag for every segment.

A template states, as data, how a turn is marked, which roles may follow which,
and whose words the model is to learn. A finite-state machine reads the roles of
a conversation in order and tells whether, and where, it leaves the allowed
order. Everything is made of SQL functions.

Control strings inside a text get a backslash after their first character; where
backslashes stand there already, one is added. So no text can end a turn, and
taking one backslash away gives the text back.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """How a turn is written: ``start`` role ``middle`` text ``end`` ``after``.

    ``follows`` maps a state, which is the last role or "start", to the roles that
    may come next. ``reserved`` are control strings of other formats that no text
    may bring into the output either.
    """

    start: str = "<|im_start|>"
    middle: str = "<|im_sep|>"
    end: str = "<|im_end|>"
    after: str = "\n"
    learned: tuple[str, ...] = ("assistant",)
    reserved: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "<|endoftext|>")
    follows: dict[str, tuple[str, ...]] = field(
        default_factory=lambda: {
            "start": ("system", "user"),
            "system": ("user",),
            "user": ("assistant",),
            "assistant": ("user",),
        }
    )

    def escape(self, text: Column) -> Column:
        return F.regexp_replace(text, self._behind_first_character(""), F.lit(r"\\"))

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, self._behind_first_character(r"\\"), F.lit(""))

    def _behind_first_character(self, taken: str) -> str:
        """Matches ``taken`` behind the first character of any control string, backslashes ignored."""
        controls = sorted({self.start, self.middle, self.end, *self.reserved})
        return "|".join(rf"(?<={re.escape(c[0])}){taken}(?=\\*{re.escape(c[1:])})" for c in controls)


def format_conversations(messages: DataFrame, template: ChatTemplate | None = None) -> DataFrame:
    """One row per ``conv_id``: ``formatted``, its ``segments`` and ``broken_at``.

    ``messages`` has ``conv_id``, ``turn``, ``role`` and ``text``; turns go by
    ``turn``, equal ones by role and text, missing ones first. NULL roles and texts
    are written as empty ones and repeated rows are repeated turns. ``segments``
    are pieces of ``formatted`` with a flag that says whether the model learns
    them. ``broken_at`` is the 0-based turn at which the roles leave the allowed
    order, NULL if they never do; such conversations are formatted like others.
    Other columns are ignored.
    """
    template = template or ChatTemplate()
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    turns = messages.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    segments = F.flatten(F.transform("turns", lambda t: _segments(t, template)))
    return turns.select(
        "conv_id", segments.alias("segments"), _broken_at(F.col("turns"), template).alias("broken_at")
    ).withColumn("formatted", F.array_join(F.col("segments")["text"], ""))


def _segments(turn: Column, template: ChatTemplate) -> Column:
    """Opening, text and ending of a turn; only a learned role's text counts for the loss."""

    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    opening = F.concat(F.lit(template.start), template.escape(turn["role"]), F.lit(template.middle))
    return F.array(
        segment(opening, F.lit(False)),
        segment(template.escape(turn["text"]), turn["role"].isin(*template.learned)),
        segment(F.lit(template.end + template.after), F.lit(False)),
    )


def _broken_at(turns: Column, template: ChatTemplate) -> Column:
    """Run the state machine over the roles; it stays where it first finds no way on."""
    allowed = F.create_map(*[x for state, roles in template.follows.items() for x in (F.lit(state), F.lit(list(roles)))])
    start = F.struct(F.lit("start").alias("state"), F.lit(0).alias("seen"), F.lit(None).cast("int").alias("broken"))

    def step(now: Column, turn: Column) -> Column:
        fits = F.coalesce(F.array_contains(F.try_element_at(allowed, now["state"]), turn["role"]), F.lit(False))
        return F.struct(
            turn["role"].alias("state"),
            (now["seen"] + 1).alias("seen"),
            F.coalesce(now["broken"], F.when(~fits, now["seen"])).alias("broken"),
        )

    return F.aggregate(turns, start, step, lambda last: last["broken"])


def read_turns(formatted: Column, template: ChatTemplate | None = None) -> Column:
    """The turns of a formatted conversation, as an array of ``(role, text)``."""
    template = template or ChatTemplate()
    pieces = F.split(formatted, re.escape(template.end + template.after))

    def turn(piece: Column) -> Column:
        halves = F.split(F.substr(piece, F.lit(len(template.start) + 1)), re.escape(template.middle))
        return F.struct(template.unescape(halves[0]).alias("role"), template.unescape(halves[1]).alias("text"))

    return F.transform(F.slice(pieces, F.lit(1), F.size(pieces) - 1), turn)


def learned_text(segments: Column, template: ChatTemplate | None = None) -> Column:
    """All text under the loss, as it was before escaping."""
    template = template or ChatTemplate()
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: template.unescape(s["text"])), "")
