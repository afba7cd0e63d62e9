"""Write conversations as training text, with the parts to learn from marked.

A template states each role's marks, which roles are learnt from and who may
speak after whom.  A state machine over the roles checks the order of turns.
Marks that occur inside a text or a role's name are escaped, so the formatted
text can be read back exactly.
"""

from __future__ import annotations

import hashlib
import re
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareway.llm.shipping import ship_by_value

ESCAPE = "\\"


@dataclass(frozen=True)
class Marks:
    """What stands before and after a role's text, and whether the text is learnt."""

    before: str
    after: str
    learnt: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """Marks by role; other roles use ``other`` with their name before ``says``.

    All marks need two characters at least, none of them a backslash, and no
    mark may begin with another.  ``follows`` lists the roles that may come
    after each role, with an empty name for the start.
    """

    roles: dict[str, Marks]
    other: Marks
    says: str
    follows: dict[str, tuple[str, ...]]


INSTRUCTIONS = ChatTemplate(
    roles={
        "system": Marks("<<SYS>>", "<</SYS>>"),
        "user": Marks("[INST]", "[/INST]"),
        "assistant": Marks("<s>", "</s>", learnt=True),
    },
    other=Marks("<<TURN>>", "<</TURN>>"),
    says="<<SAYS>>",
    follows={"": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)},
)


class TurnWriter:
    """Formats single turns by a template and reads them back."""

    def __init__(self, template: ChatTemplate):
        self.template = template
        marks = [m for r in (*template.roles.values(), template.other) for m in (r.before, r.after)] + [template.says]
        # The first character of every mark, wherever the rest of the mark follows.
        starts = "|".join(f"{re.escape(m[0])}(?={re.escape(m[1:])})" for m in marks)
        self.special = re.compile(f"{re.escape(ESCAPE)}|{starts}")
        self.escaped = re.compile(re.escape(ESCAPE) + "(.?)", re.DOTALL)

    def escape(self, text: str) -> str:
        """Break every mark with a backslash after its first character; double backslashes."""
        return self.special.sub(lambda m: m[0] + ESCAPE, text)

    def unescape(self, text: str) -> str:
        return self.escaped.sub(lambda m: ESCAPE if m[1] == ESCAPE else m[1], text)

    def write(self, role: str, text: str) -> list[tuple[str, bool]]:
        """(text, learnt) segments of a turn."""
        marks = self.template.roles.get(role)
        before = marks.before if marks else self.template.other.before + self.escape(role) + self.template.says
        marks = marks or self.template.other
        return [(before, False), (self.escape(text), marks.learnt), (marks.after, False)]

    def read(self, turn: str) -> tuple[str, str]:
        """Role and text of a formatted turn."""
        for role, marks in self.template.roles.items():
            if turn.startswith(marks.before):
                return role, self.unescape(turn[len(marks.before) : -len(marks.after)])
        other = self.template.other
        role, _, text = turn[len(other.before) : -len(other.after)].partition(self.template.says)
        return self.unescape(role), self.unescape(text)


SEGMENTS = pa.list_(pa.struct([("text", pa.string()), ("learnt", pa.bool_())]))


def format_conversations(turns: DataFrame, template: ChatTemplate = INSTRUCTIONS) -> DataFrame:
    """(conv_id, turn, segments, in_order) for every row of ``turns`` (conv_id, turn, role, text).

    Rows come grouped by conversation and in turn order inside a partition.
    ``in_order`` is false where a role may not follow the one before.  Null
    roles and texts count as empty; rows without a conv_id form one
    conversation; turns of equal number are ordered by role, then text; other
    columns are ignored.  A conversation streams through one task, which
    holds no more than a batch of it.
    """

    def run(batches):
        writer, conversation, state = TurnWriter(template), (), ""
        for batch in batches:
            segments, in_order = [], []
            for conv_id, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text"))):
                if conversation != (conv_id,):
                    conversation, state = (conv_id,), ""
                in_order.append(role in template.follows.get(state, ()))
                state = role
                segments.append([{"text": t, "learnt": learnt} for t, learnt in writer.write(role, text)])
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), batch.column("turn"), pa.array(segments, SEGMENTS), pa.array(in_order, pa.bool_())],
                ["conv_id", "turn", "segments", "in_order"],
            )

    empty = F.lit("")
    return (
        turns.select(
            F.col("conv_id").cast("long"), F.col("turn").cast("long"),
            F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text"),
        )
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "turn", "role", "text")
        .mapInArrow(run, "conv_id long, turn long, segments array<struct<text: string, learnt: boolean>>, in_order boolean")
    )


def conversation_digests(formatted: DataFrame, template: ChatTemplate = INSTRUCTIONS) -> DataFrame:
    """One row per conversation, read back from the result of ``format_conversations``.

    ``turns_sha256`` digests role, line end, text and line end of each turn;
    ``loss_sha256`` and ``loss_chars`` cover the learnt text, unescaped.
    """
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars", "in_order"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.bool_()]

    def run(batches):
        writer, key = TurnWriter(template), ()
        n_turns = loss_chars = chars = 0
        turns = loss = None
        valid = True

        def row():
            return (key[0], n_turns, turns.hexdigest(), loss_chars, loss.hexdigest(), chars, valid)

        def out(rows):
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

        for batch in batches:
            rows = []
            for conv_id, segments, in_order in zip(
                *(batch.column(c).to_pylist() for c in ("conv_id", "segments", "in_order"))
            ):
                if key != (conv_id,):
                    if key:
                        rows.append(row())
                    key, n_turns, loss_chars, chars, valid = (conv_id,), 0, 0, 0, True
                    turns, loss = hashlib.sha256(), hashlib.sha256()
                whole = "".join(s["text"] for s in segments)
                role, text = writer.read(whole)
                learnt = writer.unescape("".join(s["text"] for s in segments if s["learnt"]))
                turns.update(f"{role}\n{text}\n".encode())
                loss.update(learnt.encode())
                n_turns, loss_chars, chars = n_turns + 1, loss_chars + len(learnt), chars + len(whole)
                valid = valid and in_order
            if rows:
                yield out(rows)
        if key:
            yield out([row()])

    return formatted.mapInArrow(
        run,
        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
        "formatted_chars long, in_order boolean",
    )


ship_by_value(__name__)
