"""Helpers for batches of texts inside Arrow functions."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa

#: Code points that array operations hold at a time; a longer text is handled alone and whole.
GROUP_CHARS = 500_000


def arrow_texts(batches: Iterable[pa.RecordBatch], rows: int = 500) -> Iterator[tuple[pa.Array, list[str]]]:
    """(first column, texts of the second) in small runs of rows; a null text is an empty one."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            part = batch.slice(at, rows)
            yield part.column(0), [t or "" for t in part.column(1).to_pylist()]


def text_groups(texts: list[str]) -> Iterator[list[str]]:
    """Neighbouring texts of about ``GROUP_CHARS`` code points together."""
    group: list[str] = []
    size = 0
    for text in texts:
        if group and size + len(text) > GROUP_CHARS:
            yield group
            group, size = [], 0
        group.append(text)
        size += len(text)
    if group:
        yield group
