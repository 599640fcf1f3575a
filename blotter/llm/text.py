"""Helpers for tasks that work through many texts."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

GROUP_CHARS = 1 << 19


def text_groups(texts: Iterable[str | None], chars: int = GROUP_CHARS) -> Iterator[list[str]]:
    """The texts in order, in groups of about ``chars`` characters; null becomes empty."""
    group: list[str] = []
    held = 0
    for text in texts:
        group.append(text or "")
        held += len(group[-1])
        if held >= chars:
            yield group
            group, held = [], 0
    if group:
        yield group
