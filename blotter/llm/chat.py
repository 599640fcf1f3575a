"""Chat turns as training text.

A turn's content is a list of typed parts.  A visitor flattens them in order: text is
escaped, and an image, audio or document part becomes a numbered placeholder, with its
reference and the number of tokens that it will expand to.  Turns are wrapped in
control strings; escaping keeps a text from forging one, and is undone when reading.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
ASSISTANT = "assistant"
PART = "kind string, text string, uri string, width int, height int, seconds double, pages int"
TURN = (
    "formatted string, loss array<struct<start: int, stop: int>>, "
    "attachments array<struct<place: int, kind: string, uri: string, tokens: int>>"
)
CONTROL = re.compile(r"<(\\*)\|")
ESCAPED = re.compile(r"<\\(\\*)\|")


def escape(text: str) -> str:
    r"""Put a backslash into every ``<|``, and one more where there are some already."""
    return CONTROL.sub(r"<\\\1|", text)


def unescape(text: str) -> str:
    """Undo :func:`escape`."""
    return ESCAPED.sub(r"<\1|", text)


def escape_role(role: str) -> str:
    """As :func:`escape`, and keep a role on its line."""
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def unescape_role(role: str) -> str:
    """Undo :func:`escape_role`."""
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


@dataclass(frozen=True)
class TokenCosts:
    """Tokens that an attachment expands to."""

    patch: int = 28
    audio_per_second: float = 25.0
    per_page: int = 512


@dataclass
class PartVisitor:
    """Collects the text and the attachments of one turn."""

    costs: TokenCosts = TokenCosts()
    # (is text, content); neighbouring texts are one, so that no control string forms
    # between them.
    pieces: list[tuple[bool, str]] = field(default_factory=list)
    attachments: list[dict] = field(default_factory=list)

    def visit(self, part: dict) -> None:
        """Visit one part by its kind; an unknown kind is an error."""
        visit = getattr(self, f"visit_{part['kind']}", None)
        if visit is None:
            raise ValueError(f"unknown kind of content part: {part['kind']!r}")
        visit(part)

    def visit_text(self, part: dict) -> None:
        before = self.pieces.pop()[1] if self.pieces and self.pieces[-1][0] else ""
        self.pieces.append((True, before + (part["text"] or "")))

    def visit_image(self, part: dict) -> None:
        sides = [math.ceil((part[side] or 0) / self.costs.patch) for side in ("width", "height")]
        self._attach(part, max(1, sides[0] * sides[1]))

    def visit_audio(self, part: dict) -> None:
        self._attach(part, max(1, math.ceil((part["seconds"] or 0) * self.costs.audio_per_second)))

    def visit_document(self, part: dict) -> None:
        self._attach(part, max(1, part["pages"] or 0) * self.costs.per_page)

    def _attach(self, part: dict, tokens: int) -> None:
        place = len(self.attachments)
        self.pieces.append((False, f"<|{part['kind']}_{place}|>"))
        self.attachments.append(
            {"place": place, "kind": part["kind"], "uri": part["uri"], "tokens": tokens}
        )


def format_turn(role: str | None, parts: list[dict], costs: TokenCosts = TokenCosts()) -> tuple:
    """Formatted turn, the spans under the loss mask (an assistant's texts) and attachments."""
    visitor = PartVisitor(costs)
    for part in parts:
        visitor.visit(part)
    formatted, loss = f"{START}{escape_role(role or '')}\n", []
    for is_text, piece in visitor.pieces:
        added = escape(piece) if is_text else piece
        if is_text and added and role == ASSISTANT:
            loss.append({"start": len(formatted), "stop": len(formatted) + len(added)})
        formatted += added
    return f"{formatted}{END}\n", loss, visitor.attachments


def read_turn(formatted: str) -> tuple[str, str]:
    """Role and text of a formatted turn; placeholders stay in the text."""
    if not formatted.startswith(START) or not formatted.endswith(f"{END}\n"):
        raise ValueError("not a formatted turn")
    role, _, text = formatted[len(START) : -len(END) - 1].partition("\n")
    return unescape_role(role), unescape(text)


def text_part(text: Column) -> Column:
    """Content of a single text part."""
    rest = [F.lit(None).cast(kind).alias(name) for name, kind in map(str.split, PART.split(", ")[2:])]
    return F.array(F.struct(F.lit("text").alias("kind"), text.alias("text"), *rest))


def with_formatted_turn(
    df: DataFrame,
    parts: Column,
    role: str = "role",
    into: str = "turn_text",
    costs: TokenCosts = TokenCosts(),
) -> DataFrame:
    """Append struct ``into`` with the formatted turn, its loss spans and attachments.

    ``parts`` is an array of structs (``PART``).  Null texts, roles and contents read as
    empty.  Offsets count characters of the formatted turn.  A conversation's text is its
    turns, one after the other.
    """

    @F.pandas_udf(TURN)
    def format_rows(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for roles, contents in batches:
            rows = [
                format_turn(r, [] if c is None else [p if isinstance(p, dict) else p.asDict() for p in c], costs)
                for r, c in zip(roles, contents)
            ]
            yield pd.DataFrame(rows, columns=["formatted", "loss", "attachments"])

    return df.withColumn(into, format_rows(F.col(role), parts))


def conversation_digests(turns: DataFrame, key: str, order: list[str], turn: str = "turn_text") -> DataFrame:
    """One row per conversation, read back from its formatted turns.

    Turns stream through a task in order, so the longest conversation needs no more
    memory than one batch.  ``loss_*`` cover the text under the loss mask.  Turns that
    ``order`` leaves equal follow their formatted text; null keys are one conversation.
    """
    schema = (
        "key string, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
        "formatted_chars long"
    )

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, sums = None, None
        for batch in batches:
            done = []
            for conversation, formatted, loss in zip(batch["key"], batch["formatted"], batch["loss"]):
                if sums is None or conversation != current:
                    if sums is not None:
                        done.append(row(current, sums))
                    current, sums = conversation, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                role, text = read_turn(formatted)
                learned = "".join(unescape(formatted[s["start"] : s["stop"]]) for s in loss)
                sums[0] += 1
                sums[1].update(f"{role}\n{text}\n".encode())
                sums[2] += len(learned)
                sums[3].update(learned.encode())
                sums[4] += len(formatted)
            yield frame(done)
        if sums is not None:
            yield frame([row(current, sums)])

    def row(conversation: str | None, sums: list) -> tuple:
        return (conversation, sums[0], sums[1].hexdigest(), sums[2], sums[3].hexdigest(), sums[4])

    def frame(rows: list[tuple]) -> pd.DataFrame:
        return pd.DataFrame(rows, columns=[part.split()[0] for part in schema.split(", ")])

    rows = (
        turns.select(
            F.col(key).cast("string").alias("key"),
            *[F.col(name).alias(f"order_{i}") for i, name in enumerate(order)],
            F.col(f"{turn}.formatted").alias("formatted"),
            F.col(f"{turn}.loss").alias("loss"),
        )
        .repartition("key")
        .sortWithinPartitions("key", *[f"order_{i}" for i in range(len(order))], "formatted")
        .mapInPandas(digest, schema)
    )
    return rows.select(F.col("key").cast(turns.schema[key].dataType).alias(key), *rows.columns[1:])
