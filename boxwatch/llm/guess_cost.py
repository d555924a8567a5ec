"""Estimate the guesses needed to crack a password from its minimum-cost segmentation (Wheeler, 2016).

A value is split into segments: dictionary words, dates, repeats, keyboard walks, and brute force for the
rest. Costs are log10 guess counts, so they are additive, and dynamic programming finds the minimum-cost
segmentation in time linear in the value's length. Values are UTF-8 bytes.
"""

import math
import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from boxwatch.llm.words import LOWER_CASE, KeyIndex, Words, hash_slices

# Top-ranked dictionary words: common passwords and documentation placeholders.
COMMON_PASSWORDS = """
    password 123456 secret admin test example your changeme token key api here qwerty letmein welcome default
    dummy sample placeholder insert replace redacted none null true false required optional string value pass
    user root login guest master dragon monkey football baseball iloveyou sunshine princess hunter shadow
    summer winter love hello access private change enter the new
""".split()

_LEET_TABLE = bytes.maketrans(b"4@31!0$57", b"aaeiiosst")

# US keyboard rows from top to bottom, unshifted and shifted. Each is offset half a key right of the row above.
_KEY_ROWS = ["1234567890-=", "qwertyuiop[]", "asdfghjkl;'", "zxcvbnm,./"]
_SHIFTED_KEY_ROWS = ["!@#$%^&*()_+", "QWERTYUIOP{}", 'ASDFGHJKL:"', "ZXCVBNM<>?"]
_KEY_POSITIONS = {
    ord(key): (row, column, shifted)
    for shifted, rows in enumerate([_KEY_ROWS, _SHIFTED_KEY_ROWS])
    for row, keys in enumerate(rows)
    for column, key in enumerate(keys)
}
_NEIGHBOURS = {(0, -1), (0, 1), (-1, 0), (-1, 1), (1, -1), (1, 0)}

_DAY = rb"(?:0[1-9]|[12]\d|3[01])"
_MONTH = rb"(?:0[1-9]|1[0-2])"
_YEAR = rb"(?:19|20)\d\d"
# Maps each date regex to the number of plausible dates in that format.
_DATE_PATTERN_GUESSES = {
    _YEAR: 120,
    rb"%b([-/._]?)%b\2%b" % (_YEAR, _MONTH, _DAY): 120 * 366,
    rb"%b([-/._]?)%b\2%b" % (_DAY, _MONTH, _YEAR): 120 * 366,
    rb"%b([-/._]?)%b\2%b" % (_MONTH, _DAY, _YEAR): 120 * 366,
    rb"%b([-/._]?)%b\2\d\d" % (_DAY, _MONTH): 100 * 366,
    rb"%b([-/._]?)%b\2\d\d" % (_MONTH, _DAY): 100 * 366,
}

_WORD_LENGTHS = np.arange(3, 21)
_CHUNK_BYTES = 4096
_MAX_REPEAT_UNIT_LENGTH = 32
# Penalty for each segment after the first, which could be any of the five segment types.
_SEGMENT_COST = math.log10(5)
_BYTE_COSTS = [
    math.log10(10 if bytes([n]).isdigit() else 26 if bytes([n]).isalpha() else 33)
    for n in range(256)
]


class Segment(NamedTuple):
    kind: str
    start: int
    end: int
    cost: float


class GuessEstimator:
    """Estimate guess counts using a ranked dictionary: `COMMON_PASSWORDS`, then `word_hashes` in order."""

    def __init__(self, word_hashes: Sequence[int] = ()):
        common_hashes = (
            Words([word.encode() for word in COMMON_PASSWORDS], LOWER_CASE)
            .hashes()
            .view(np.int64)
        )
        self._ranks = KeyIndex(
            np.array(list(dict.fromkeys([*common_hashes.tolist(), *word_hashes])))
        )

    def cost(self, value: bytes) -> float:
        """Return the minimum cost in log10 guesses, or 0 for an empty value. Long values are segmented in chunks."""
        chunks = (
            value[start : start + _CHUNK_BYTES]
            for start in range(0, len(value), _CHUNK_BYTES)
        )
        total = sum(
            segment.cost + _SEGMENT_COST
            for chunk in chunks
            for segment in self.cheapest_cover(chunk)
        )
        return max(total - _SEGMENT_COST, 0.0)

    def cheapest_cover(self, value: bytes) -> list[Segment]:
        by_end = defaultdict(list)
        for segment in self.patterns(value):
            by_end[segment.end].append(segment)
        min_costs = [0.0]
        backpointers = [None]
        brute_force = Segment("brute_force", 0, 0, 0.0)
        for end, byte in enumerate(value, 1):
            # The per-byte brute-force cost is independent of the segment's start, so track only the best start.
            if min_costs[-1] < min_costs[brute_force.start] + brute_force.cost:
                brute_force = Segment("brute_force", end - 1, end - 1, 0.0)
            brute_force = Segment(
                "brute_force",
                brute_force.start,
                end,
                brute_force.cost + _BYTE_COSTS[byte],
            )
            backpointers.append(
                min(
                    [*by_end.get(end, ()), brute_force],
                    key=lambda s: min_costs[s.start] + s.cost,
                )
            )
            min_costs.append(
                min_costs[backpointers[-1].start]
                + backpointers[-1].cost
                + _SEGMENT_COST
            )
        segments, end = [], len(value)
        while end:
            segments.append(backpointers[end])
            end = backpointers[end].start
        return segments[::-1]

    def patterns(self, value: bytes) -> list[Segment]:
        """Return all dictionary, date, repeat and keyboard walk matches, which may be cheaper than brute force."""
        return [
            *self._words(value),
            *_match_dates(value),
            *self._repeats(value),
            *_match_keyboard_walks(value),
        ]

    def _words(self, value: bytes) -> Iterator[Segment]:
        """Yield dictionary matches. Guesses are the word's rank, doubled per leet substitution, times case variants."""
        starts, length_indices = np.nonzero(
            np.arange(len(value))[:, None] + _WORD_LENGTHS <= len(value)
        )
        ends = starts + _WORD_LENGTHS[length_indices]
        for variant in dict.fromkeys(
            [value.lower(), value.lower().translate(_LEET_TABLE)]
        ):
            ranks = (
                self._ranks.of(
                    hash_slices(variant + bytes(8), starts, ends).view(np.int64)
                )
                + 1
            )
            for start, end, rank in np.stack([starts, ends, ranks], axis=1)[
                ranks > 0
            ].tolist():
                n_leet = sum(
                    a != b for a, b in zip(value[start:end].lower(), variant[start:end])
                )
                yield Segment(
                    "word",
                    start,
                    end,
                    math.log10(
                        rank * 2**n_leet * _count_case_variants(value[start:end])
                    ),
                )

    def _repeats(self, value: bytes) -> Iterator[Segment]:
        """Yield repeats of both the shortest and longest unit. Guesses are the unit's guesses times its count."""
        costs = {}
        for lazy_modifier in (b"?", b""):
            for match in re.finditer(
                rb"(?s)(.{1,%d}%b)\1++" % (_MAX_REPEAT_UNIT_LENGTH, lazy_modifier),
                value,
            ):
                if match[1] not in costs:
                    costs[match[1]] = (
                        self.cost(match[1])
                        if len(match[1]) > 1
                        else _BYTE_COSTS[match[1][0]]
                    )
                yield Segment(
                    "repeat",
                    *match.span(),
                    costs[match[1]] + math.log10(len(match[0]) / len(match[1]))
                )


def _count_case_variants(word: bytes) -> int:
    if word == word.lower():
        return 1
    if word in (word.upper(), word.capitalize()):
        return 2
    return math.comb(len(word), sum(a != b for a, b in zip(word, word.lower())))


def _match_dates(value: bytes) -> Iterator[Segment]:
    for pattern, guesses in _DATE_PATTERN_GUESSES.items():
        for match in re.finditer(rb"(?=(%b))" % pattern, value):
            yield Segment("date", *match.span(1), math.log10(guesses))


def _match_keyboard_walks(value: bytes) -> Iterator[Segment]:
    """Yield keyboard walks, with costs based on the starting key, length, turns and shift key changes."""
    keys = [_KEY_POSITIONS.get(byte) for byte in value]
    start, direction, transition_cost = 0, None, 0.0
    for end, (prev, key) in enumerate(zip(keys, keys[1:]), 2):
        step = prev and key and (key[0] - prev[0], key[1] - prev[1])
        if step not in _NEIGHBOURS:
            start = end - 1
            direction = None
            transition_cost = 0.0
            continue
        transition_cost += math.log10(len(_NEIGHBOURS)) * (
            step != direction
        ) + math.log10(4) * (key[2] != prev[2])
        direction = step
        if end - start >= 3:
            yield Segment(
                "keyboard_walk",
                start,
                end,
                math.log10(len(_KEY_POSITIONS) * (end - start)) + transition_cost,
            )
