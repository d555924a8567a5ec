"""Secret detection: known key formats, and hard-to-guess values in credential contexts.

The guess cost distinguishes real passwords from placeholders such as `changeme`. Each task scans its own texts.
"""

import re
from functools import cache, partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from boxwatch.llm.batches import Columns, with_text_results
from boxwatch.llm.counting import count_keys
from boxwatch.llm.guess_cost import GuessEstimator
from boxwatch.llm.patterns import Pattern, matches, drop_contained_spans
from boxwatch.llm.rows import text_or_empty
from boxwatch.llm.words import NO_PUNCTUATION, Words
from boxwatch.sources.scratch import Workspace

SPANS_SCHEMA = """array<struct<
    kind: string, start: int, end: int, value_start: int, log10_guesses: double, by_pattern: boolean>>"""

PATTERNS = (
    Pattern(
        "assign",
        r"""(?i)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?(?P<value>[A-Za-z0-9+/_.=-]+)""",
        "(?i)passw|secret|token|api_?key",
        lambda match: len(match["value"]) >= 12,
    ),
    Pattern("access", "(?P<value>AKIA[A-Z0-9]{14,})", "AKIA"),
    Pattern("hex", "(?P<value>[0-9a-f]{16,})", "[0-9a-f]{16}"),
)

_KEY_NAMES = "pass(?:word|wd|phrase|code)|pwd|secret|token|credentials?|(?:api|access|private|secret)[_-]?key"
# Variables, template placeholders and function calls refer to a secret but are not secrets themselves.
_PLACEHOLDER_REGEX = re.compile(
    r"\$\w+$|\$[{(]|\{\{|<.*>$|%\w+%$|%\(|[A-Za-z_][A-Za-z_.]*[(\[]"
)


def _is_literal(match: re.Match) -> bool:
    return not _PLACEHOLDER_REGEX.match(match["value"])


# Contexts in which credentials appear: after a key name, in a URL, and in an Authorization header.
CONTEXT_PATTERNS = (
    Pattern(
        "credential",
        rf"""(?i)(?:{_KEY_NAMES})["']? *(?:=>|:=|[:=]) *(["'])?(?P<value>(?(1)[^"'\n]+|[^\s"',;]+))""",
        f"(?i){_KEY_NAMES}",
        _is_literal,
    ),
    Pattern(
        "credential",
        r"(?<=://)[^\s:/@]+:(?P<value>[^\s/@]+)(?=@)",
        "://[^/]+@",
        _is_literal,
    ),
    Pattern("credential", r"Bearer +(?P<value>[A-Za-z0-9._~+/=-]{12,})", "Bearer "),
)


def fit_guess_estimator(
    docs: DataFrame, n_words: int = 30_000, text_col: str = "text"
) -> GuessEstimator:
    """Fit an estimator whose attack dictionary is the `n_words` most frequent corpus words, in any language."""

    def hash_words(texts: list[bytes]) -> np.ndarray:
        return Words(texts, NO_PUNCTUATION).hashes().view(np.int64)

    with Workspace(docs.sparkSession, "dictionary") as workspace:
        counts = workspace.step(
            count_keys(
                docs.select(text_or_empty(text_col).alias("text")), hash_words, least=5
            )
        )
        # Prefilter so that at most a million words reach the top-k task.
        frequent_words = counts.filter(
            col("n") >= (counts.agg(F.sum("n")).first()[0] or 0) / 1e6
        )
        return GuessEstimator(
            frequent_words.orderBy(desc("n"), "key")
            .limit(n_words)
            .toArrow()["key"]
            .to_pylist()
        )


def find_secrets(
    docs: DataFrame,
    guesser: GuessEstimator | None = None,
    min_log10_guesses: float = 8.0,
    text_col: str = "text",
) -> DataFrame:
    """Add `secret_spans`, ordered by start, with end-exclusive offsets in code points.

    A span covers the full match; the secret runs from `value_start` to `end` and has guess cost `log10_guesses`.
    Every `PATTERNS` match is reported, with `by_pattern` set. A `CONTEXT_PATTERNS` match not covered by those
    is added if its guess cost is at least `min_log10_guesses`. A null or empty text has no spans. All rows are
    preserved, including duplicates; an existing `secret_spans` column is replaced.
    """
    scan = partial(
        _scan_texts, guesser=guesser or GuessEstimator(), least=min_log10_guesses
    )
    return with_text_results(docs, text_col, f"secret_spans {SPANS_SCHEMA}", scan)


def _scan_texts(texts: list[bytes], guesser: GuessEstimator, least: float) -> Columns:
    guess_cost = cache(lambda value: guesser.cost(value.encode()))
    pattern_spans = [[] for _ in texts]
    context_spans = [[] for _ in texts]
    for row, kind, match in matches(texts, PATTERNS):
        pattern_spans[row].append(
            (
                kind,
                *match.span(),
                match.start("value"),
                guess_cost(match["value"]),
                True,
            )
        )
    for row, kind, match in matches(texts, CONTEXT_PATTERNS):
        if guess_cost(match["value"]) >= least:
            context_spans[row].append(
                (
                    kind,
                    *match.span(),
                    match.start("value"),
                    guess_cost(match["value"]),
                    False,
                )
            )
    return [
        [
            sorted(base + drop_contained_spans(extra, base), key=lambda span: span[1])
            for base, extra in zip(pattern_spans, context_spans)
        ]
    ]
