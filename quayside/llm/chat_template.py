"""Formatting turns as training text with a loss mask, and reading such text back.

A turn is ``<s>[INST] role [/INST]text</s>``. Inside roles and texts, each control string has its
first character written as a character reference, and so has every ampersand. No text can
therefore end its turn or forge another, and the escape is undone exactly. All of this is built-in
expressions. The parts of a long conversation can be formatted apart and put end to end.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """The control strings around a turn and around its role, and the role that is learnt."""

    turn_start: str = "<s>"
    role_start: str = "[INST]"
    role_end: str = "[/INST]"
    turn_end: str = "</s>"
    trained_role: str = "assistant"

    def format(self, conversations: DataFrame) -> DataFrame:
        """Add ``formatted`` and ``loss_spans`` to rows with ``turns``; there is no shuffle.

        The spans (``start`` from 0 and ``length``, in code points) cover the text of each turn of
        the trained role. Null texts and roles are empty; no turns give an empty text, and null
        turns null. Other columns pass through, unless they are named like the new ones.
        """

        def pieces(turn: Column) -> Column:
            role = self._escaped(turn["role"])
            return F.struct(
                F.concat(F.lit(self._before_role), role, F.lit(self._after_role)).alias(
                    "head"
                ),
                self._escaped(turn["text"]).alias("body"),
                turn["role"].eqNullSafe(self.trained_role).alias("trained"),
            )

        def advance(state: Column, turn: Column) -> Column:
            start = state["at"] + F.length(turn["head"])
            length = F.length(turn["body"])
            span = F.struct(start.alias("start"), length.alias("length"))
            spans = F.when(turn["trained"], F.array_append(state["spans"], span))
            return F.struct(
                (start + length + len(self.turn_end)).alias("at"),
                spans.otherwise(state["spans"]).alias("spans"),
            )

        def written(turn: Column) -> Column:
            return F.concat(turn["head"], turn["body"], F.lit(self.turn_end))

        no_spans = F.array().cast("array<struct<start: int, length: int>>")
        origin = F.struct(F.lit(0).alias("at"), no_spans.alias("spans"))
        return conversations.withColumn(
            "formatted", F.transform("turns", pieces)
        ).withColumns(
            {
                "formatted": F.array_join(F.transform("formatted", written), ""),
                "loss_spans": F.aggregate("formatted", origin, advance)["spans"],
            }
        )

    def parse(self, formatted: str | Column) -> Column:
        """The turns of a formatted text."""

        def read(piece: Column) -> Column:
            halves = F.split(piece, re.escape(self._after_role), 2)
            role = F.substr(halves[0], F.lit(len(self._before_role) + 1))
            return F.struct(
                self._unescaped(role).alias("role"),
                self._unescaped(halves[1]).alias("text"),
            )

        return F.transform(
            F.array_remove(F.split(formatted, re.escape(self.turn_end)), ""), read
        )

    def loss_text(self, formatted: str | Column, loss_spans: str | Column) -> Column:
        """All text under the loss mask, unescaped, with nothing between the spans."""

        def under(span: Column) -> Column:
            return self._unescaped(
                F.substr(formatted, span["start"] + 1, span["length"])
            )

        return F.array_join(F.transform(loss_spans, under), "")

    @property
    def _before_role(self) -> str:
        return f"{self.turn_start}{self.role_start} "

    @property
    def _after_role(self) -> str:
        return f" {self.role_end}"

    @property
    def _escapes(self) -> list[tuple[Column, Column]]:
        marks = ("&", self.turn_start, self.role_start, self.role_end, self.turn_end)
        return [(F.lit(mark), F.lit(f"&#{ord(mark[0])};{mark[1:]}")) for mark in marks]

    def _escaped(self, text: Column) -> Column:
        for mark, reference in self._escapes:
            text = F.replace(text, mark, reference)
        return F.coalesce(text, F.lit(""))

    def _unescaped(self, text: Column) -> Column:
        for mark, reference in reversed(self._escapes):
            text = F.replace(text, reference, mark)
        return text
