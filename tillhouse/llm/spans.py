"""Helpers for text spans, represented as zero-based, half-open intervals `[start, end)`."""

from collections.abc import Iterable, Mapping, Sequence
from typing import AnyStr

SPANS_TYPE = "array<struct<start: int, end: int>>"


def merge_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent spans and return them in sorted order."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], end))
        else:
            merged.append((start, end))
    return merged


def remove_spans(text: AnyStr, spans: Sequence[Mapping[str, int]] | None) -> AnyStr:
    """Return the text with the spans removed. Spans must be sorted and non-overlapping."""
    segments, position = [], 0
    for span in spans or ():
        segments.append(text[position : span["start"]])
        position = span["end"]
    return text[:0].join([*segments, text[position:]])
