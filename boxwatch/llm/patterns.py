"""Regex-based span matching and text redaction."""

import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from boxwatch.llm.words import decode_utf8


@dataclass(frozen=True)
class Pattern:
    """A detection rule: the leftmost, non-overlapping matches of `regex`, validated by `accepts`.

    `hint` is a simpler regex that must match every text containing a valid match. It is applied to the
    whole batch as a vectorised prefilter, so the slower `regex` search runs on only a few texts.
    """

    kind: str
    regex: str
    hint: str
    accepts: Callable[[re.Match], bool] = bool


def matches(
    texts: list[bytes], patterns: Sequence[Pattern]
) -> Iterator[tuple[int, str, re.Match]]:
    """Yield (text index, kind, match) for each valid match, in pattern order. Offsets are in code points."""
    batch = pa.array(texts, pa.large_binary())
    for pattern in patterns:
        for row in np.flatnonzero(
            pc.match_substring_regex(batch, pattern.hint)
        ).tolist():
            for match in filter(
                pattern.accepts,
                re.finditer(pattern.regex, decode_utf8(texts[row]), re.ASCII),
            ):
                yield row, pattern.kind, match


def drop_contained_spans(
    spans: Sequence[tuple], other_spans: Sequence[tuple]
) -> list[tuple]:
    """Return the spans not contained in any of `other_spans`. Each span is a tuple (kind, start, end, ...)."""
    if not spans or not other_spans:
        return list(spans)
    starts, ends = np.array(sorted(other[1:3] for other in other_spans)).T
    running_max_end = np.append(-1, np.maximum.accumulate(ends))
    return [
        span
        for span in spans
        if span[2] > running_max_end[np.searchsorted(starts, span[1], side="right")]
    ]


def redacted(text: str, spans: Iterable[tuple]) -> str:
    """Replace each span with a placeholder for its kind, such as <EMAIL>. Overlapping spans are merged."""
    parts, cursor = [], 0
    for kind, start, end, *_ in sorted(spans, key=lambda span: (span[1], -span[2])):
        if start >= cursor:
            parts += [text[cursor:start], f"<{kind.upper()}>"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
