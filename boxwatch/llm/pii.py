"""Detect and redact personally identifiable information (PII).

Regexes with validators detect e-mail addresses, IP addresses, card numbers and international phone numbers.
A conditional random field (CRF) over word shapes detects free-form or context-dependent PII. When trained on
the synthetic examples, it covers names, street addresses, birth dates, national ids and phone numbers, and
obfuscated e-mail addresses. Tagging runs per partition and needs no shuffle.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, struct, xxhash64

from boxwatch.llm.batches import Columns, with_text_results
from boxwatch.llm.crf import Crf, fit_crf
from boxwatch.llm.patterns import Pattern, matches, redacted, drop_contained_spans
from boxwatch.llm.words import (
    PRESERVE_CASE,
    KeyIndex,
    NgramHashes,
    Words,
    to_code_point_offsets,
    decode_utf8,
    hash_slices,
    is_run_start,
    mix64,
    encode_utf8,
)

SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int, by_pattern: boolean>>"

# Word shapes map lower-case and non-ASCII letters to x, upper-case letters to X and digits to d.
_SHAPES = bytes.maketrans(
    (ascii_lowercase + ascii_uppercase + digits).encode() + bytes(range(128, 256)),
    b"x" * 26 + b"X" * 26 + b"d" * 10 + b"x" * 128,
)
_IS_TRAILING_PUNCTUATION = np.isin(np.arange(256), list(b".,;:!?"))
_CONTEXT_RADIUS = 3
_MIN_OCCURRENCES = 3


def _extract_digits(match: re.Match) -> str:
    return re.sub("[^0-9]", "", match[0])


def _is_ipv4_address(match: re.Match) -> bool:
    return all(
        len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
        for octet in match[0].split(".")
    )


def _is_card_number(match: re.Match) -> bool:
    """Return whether the match has 16 to 19 digits and passes the Luhn checksum."""
    reversed_digits = _extract_digits(match)[::-1]
    return (
        16 <= len(reversed_digits) <= 19
        and sum(sum(divmod(int(d) << i % 2, 10)) for i, d in enumerate(reversed_digits))
        % 10
        == 0
    )


# The optional domain and the look-behind keep the search linear on long runs of letters or digits.
PATTERNS = (
    Pattern(
        "email",
        r"[A-Za-z0-9._%+-]+(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)++)?",
        "@",
        lambda match: bool(match[1]),
    ),
    Pattern(
        "ip",
        r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}",
        r"[0-9]\.[0-9]+\.[0-9]+\.[0-9]",
        _is_ipv4_address,
    ),
    Pattern(
        "card", r"[0-9](?:[ -]?[0-9])++", r"[0-9]([ -]?[0-9]){15}", _is_card_number
    ),
    Pattern(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        r"\+[0-9]",
        lambda match: 8 <= len(_extract_digits(match)) <= 15,
    ),
)


@dataclass(frozen=True)
class PiiTagger:
    """A trained CRF, its vocabulary of token `attributes`, and the PII `kinds` for labels 1 and up."""

    crf: Crf
    attributes: KeyIndex
    kinds: list[str]

    def find(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add `pii_spans`: each span's kind, start and exclusive end in code points, and whether a regex found it.

        Regex spans come first, ordered by pattern and start, and are never overridden by the CRF. A null or
        empty text has no spans. All rows are preserved, including duplicates. An existing `pii_spans` column
        is overwritten.
        """
        return with_text_results(
            docs,
            text_col,
            f"pii_spans {SPANS_SCHEMA}",
            lambda texts: [self.spans(texts)],
        )

    def redact(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Replace each span from `find` with a placeholder such as <EMAIL>. Null texts and other columns are unchanged."""
        df = docs.select(struct("*").alias("row"), col(text_col).alias("text"))
        df = with_text_results(df, "text", "redacted string", self._redacted)
        return df.withColumn(
            "row", col("row").withField(text_col, coalesce("redacted", "text"))
        ).select("row.*")

    def spans(self, texts: list[bytes]) -> list[list[tuple[str, int, int, bool]]]:
        regex_spans_by_row = [[] for _ in texts]
        crf_spans_by_row = [[] for _ in texts]
        for row, kind, match in matches(texts, PATTERNS):
            regex_spans_by_row[row].append((kind, *match.span(), True))
        for row, kind, start, end in self._tagged(texts):
            crf_spans_by_row[row].append((kind, start, end, False))
        return [
            regex_spans + drop_contained_spans(crf_spans, regex_spans)
            for regex_spans, crf_spans in zip(regex_spans_by_row, crf_spans_by_row)
        ]

    def _redacted(self, texts: list[bytes]) -> Columns:
        """Redact each text, returning None for unchanged texts to avoid sending them back to the JVM."""
        return [
            [
                redacted(decode_utf8(text), spans) if spans else None
                for text, spans in zip(texts, self.spans(texts))
            ]
        ]

    def _tagged(self, texts: list[bytes]) -> Iterator[tuple[int, str, int, int]]:
        tokens = _Tokens(texts)
        words, (features, window_ids) = tokens.words, tokens.windows(self.attributes)
        labels = self.crf.decode(self.crf.emissions(features), window_ids, words.bounds)
        for row in np.unique(words.owners()[labels > 0]).tolist():
            doc_slice = slice(words.bounds[row], words.bounds[row + 1])
            run_starts = np.flatnonzero(is_run_start(labels[doc_slice]))
            byte_offsets = (
                words.starts[doc_slice][run_starts],
                tokens.bare_ends[doc_slice][np.append(run_starts[1:], 0) - 1],
            )
            starts, ends = (
                to_code_point_offsets(texts[row], offsets - words.text_starts[row])
                for offsets in byte_offsets
            )
            for label, start, end in zip(labels[doc_slice][run_starts], starts, ends):
                if label:
                    yield row, self.kinds[label - 1], start, end


def fit_pii_tagger(examples: DataFrame, max_examples: int = 20_000) -> PiiTagger:
    """Train a tagger on a hash-based sample of up to `max_examples` short texts with `spans` (kind, start, end).

    A word is labelled with the kind of the span it overlaps. Null texts, null span lists, null spans and spans
    with a null field contribute no labels. If there are no spans, the CRF tags nothing and only the regexes apply.
    """
    table = (
        examples.select("text", "spans")
        .orderBy(xxhash64("text", "spans"))
        .limit(max_examples)
        .toArrow()
    )
    texts = encode_utf8(table["text"])
    annotations = [
        (row, span)
        for row, spans in enumerate(table["spans"].to_pylist())
        for span in spans or ()
        if span and None not in span.values()
    ]
    tokens = _Tokens(texts)
    kinds = sorted({span["kind"] for _, span in annotations})
    words = tokens.words
    labels = np.zeros(len(tokens.words), np.int64)
    for row, span in annotations:
        start, end = (
            words.text_starts[row] + len(decode_utf8(texts[row])[: span[key]].encode())
            for key in ("start", "end")
        )
        overlapping = slice(
            np.searchsorted(words.ends, start, side="right"),
            np.searchsorted(words.starts, end),
        )
        labels[overlapping] = 1 + kinds.index(span["kind"])
    unique_attributes, counts = np.unique(tokens.attributes, return_counts=True)
    vocabulary = KeyIndex(unique_attributes[counts >= _MIN_OCCURRENCES])
    features, window_ids = tokens.windows(vocabulary)
    n_features = (2 * _CONTEXT_RADIUS + 1) * (len(vocabulary) + 2)
    return PiiTagger(
        fit_crf(features[window_ids], labels, words.bounds, n_features, len(kinds) + 1),
        vocabulary,
        kinds,
    )


class _Tokens:
    """Whitespace-delimited tokens, each with three hashed `attributes`.

    The attributes are the short word shape (every run collapsed to one character), the shape with digit runs
    preserved, and the lower-cased token. The last two exclude a trailing punctuation mark.
    """

    def __init__(self, texts: list[bytes]):
        self.words = words = Words(texts, PRESERVE_CASE)
        has_trailing_punct = _IS_TRAILING_PUNCTUATION[
            np.frombuffer(words.data, np.uint8)[words.ends - 1]
        ] & (words.ends - words.starts > 1)
        self.bare_ends = words.ends - has_trailing_punct
        shapes = np.frombuffer(words.data.translate(_SHAPES), np.uint8)
        is_new_run = is_run_start(shapes)
        is_digit = shapes == ord("d")
        short_shapes, digit_shapes = (
            Words([shapes[mask].tobytes()], PRESERVE_CASE)
            for mask in (is_new_run, is_new_run | is_digit)
        )
        self.attributes = [
            short_shapes.hashes(),
            hash_slices(
                digit_shapes.data,
                digit_shapes.starts,
                digit_shapes.ends - has_trailing_punct,
            )
            + np.uint64(1),
            hash_slices(words.data.lower(), words.starts, self.bare_ends)
            + np.uint64(2),
        ]

    def windows(self, vocabulary: KeyIndex) -> tuple[np.ndarray, np.ndarray]:
        """Return the deduplicated feature rows of the context windows, and each token's row index.

        Ordinary prose has few distinct rows. A feature is an attribute at a relative offset of up to
        `_CONTEXT_RADIUS` words. Out-of-vocabulary attributes share one id, and padding outside the text has another.
        """
        n_ids = len(vocabulary) + 2
        window_size = 2 * _CONTEXT_RADIUS + 1
        window_starts = (
            np.arange(len(self.words)) + _CONTEXT_RADIUS * self.words.owners()
        )
        attribute_ids = np.zeros(
            (
                len(self.attributes),
                len(self.words) + _CONTEXT_RADIUS * (len(self.words.counts) + 1),
            ),
            np.int64,
        )
        token_keys = np.zeros(attribute_ids.shape[1], np.uint64)
        for row, hashes in zip(attribute_ids, self.attributes):
            row[window_starts + _CONTEXT_RADIUS] = vocabulary.of(hashes) + 2
            token_keys = token_keys * np.uint64(n_ids) + row.view(np.uint64)
        window_ids, unique_hashes = pd.factorize(
            NgramHashes(mix64(token_keys)).of(
                window_starts, window_starts + window_size
            )
        )
        representative_starts = np.empty(len(unique_hashes), np.int64)
        representative_starts[window_ids] = window_starts
        return (
            np.vstack(
                [
                    attribute_ids[:, representative_starts + offset] + offset * n_ids
                    for offset in range(window_size)
                ]
            ).T,
            window_ids,
        )
