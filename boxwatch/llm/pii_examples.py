"""Synthetic labelled examples for bootstrapping the PII tagger. All names and numbers are fictitious.

Names and filler words are random letters, so the tagger learns word shapes and context cues instead of
memorising a vocabulary.
"""

import random
import re
from string import ascii_lowercase, digits

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

EXAMPLES_SCHEMA = "text string, spans array<struct<kind: string, start: int, end: int>>"

# Template placeholders: # is a digit, ~ a random word and ^ a capitalised random word.
# Maps each PII kind to (context cues that may precede a value, value templates).
_PII_TEMPLATES = {
    "name": (
        [
            "Mr.",
            "Mrs.",
            "Ms.",
            "Dr.",
            "Prof.",
            "Mme",
            "Herr",
            "Frau",
            "Dear",
            "my name is",
            "Name:",
            "signed by",
        ],
        ["^ ^", "^ ^", "^ ^-^"],
    ),
    "address": (
        ["", "", "lives at", "Address:", "ship to"],
        [
            f"{number} {name} {street_type}"
            for number in ("#", "##", "###", "####")
            for name in ("^", "^ ^")
            for street_type in (
                "Street",
                "Avenue",
                "Road",
                "Lane",
                "Drive",
                "Boulevard",
            )
        ],
    ),
    "phone": (
        ["", "", "call", "Tel:", "phone", "fax"],
        [
            "(###) ###-####",
            "###-###-####",
            "###.###.####",
            "+# (###) ###-####",
            "#-###-###-####",
        ],
    ),
    "email": (
        ["", "", "write to", "Email:"],
        [
            "~ at ~ dot com",
            "~ at ~ dot org",
            "~ [at] ~ [dot] ~",
            "~ (at) ~.~",
            "~.~ [at] ~.~",
            "~[at]~.~",
        ],
    ),
    "national_id": (["", "SSN", "SSN:", "social security number"], ["###-##-####"]),
    "birth_date": (
        ["born", "born on", "DOB:", "date of birth:"],
        ["####-##-##", "##/##/####", "##.##.####"],
    ),
}

# Hard negatives: phrases that look like PII but are not.
_NON_PII_TEMPLATES = [
    "^ ^ ^ ^ ^ ^",
    "the ^ ^ ^",
    "^ ^, Version #.#.",
    "version #.##.#",
    "ISO ####",
    "ABC DE-FG #.#.",
    "^. ^. ^.",
    "on ####-##-##",
    "until ##/##/####",
    "date: ##.##.####",
    "####-##-##",
    "##/##/####",
    "in ####",
    "#### ^ ^",
    "order ################",
    "#### #### #### ####",
    "###.###.##.###",
    "##.#.###.#",
    "ISBN ###-#-##-######-#",
    "### ^",
    "## ~",
    "pages ###-###",
    "####-####",
    "(####)",
    "(###)",
    "$##.##",
    "##,###",
    "##:##",
    "+##",
    "~ at ~ ~ ~",
    "~ at the ~",
    "~ at ^",
    "~ at ~.",
    "at ~ at ~",
    "a dot",
    "the street",
    "the road",
    "the name is ~",
    "~ is ^ ^",
    "made by ^ ^",
    "born in ^",
    "dear ~",
    "call ~",
    "to ^ ^",
    "^ ^-^",
    "~ | ^ | ~ |",
    "ABC!! DEF!!",
    "~*** ^%%% ~&&&",
    '~ = "#~##~#"',
    "~.~",
    "[~] (~)",
    "~.##@~#.~.~",
]

# Filler text templates and their sampling weights.
_FILLER_WEIGHTS = {
    "~": 24,
    "~,": 3,
    "~. ^": 4,
    "^.": 2,
    "^,": 1,
    "^": 1,
    "^ ^": 1,
    "A.": 1,
    "|": 1,
    "ABC!!": 1,
} | {
    template: 0.4
    for word in ("the", "of", "to", "in", "is", "at", "on", "by")
    for template in (word, word.title(), f"{word}.")
}


def generate_synthetic_examples(
    spark: SparkSession, n_examples: int = 2000, seed: int = 0
) -> DataFrame:
    """Generate short texts annotated with PII `spans`. Offsets are in code points."""
    rng = random.Random(seed)
    return spark.createDataFrame(
        pa.Table.from_pylist([_generate_example(rng) for _ in range(n_examples)]),
        EXAMPLES_SCHEMA,
    )


def _generate_example(rng: random.Random) -> dict:
    if rng.random() < 0.5:
        return {
            "text": " ".join(
                [
                    _generate_filler(rng),
                    _fill_template(rng.choice(_NON_PII_TEMPLATES), rng),
                    _generate_filler(rng),
                ]
            ),
            "spans": [],
        }
    kind = rng.choice(["name", *_PII_TEMPLATES])
    cue, value = (
        _fill_template(rng.choice(templates), rng) for templates in _PII_TEMPLATES[kind]
    )
    prefix = f"{_generate_filler(rng)} {cue} "
    span = {"kind": kind, "start": len(prefix), "end": len(prefix) + len(value)}
    return {
        "text": f"{prefix}{value}{rng.choice(['', '', ',', '.'])} {_generate_filler(rng)}",
        "spans": [span],
    }


def _generate_filler(rng: random.Random) -> str:
    """Generate filler text, sometimes long or repetitive, so the tagger learns not to extend spans across it."""
    templates = rng.choices(
        list(_FILLER_WEIGHTS),
        list(_FILLER_WEIGHTS.values()),
        k=rng.choice([0, 1, 2, 3, 3, 4, 4, 5, 16]),
    )
    return _fill_template(
        " ".join(
            template
            for template in templates
            for _ in range(7 if rng.random() < 0.05 else 1)
        ),
        rng,
    )


def _fill_template(template: str, rng: random.Random) -> str:
    def replace_placeholder(match: re.Match) -> str:
        if match[0] == "#":
            return rng.choice(digits)
        word = "".join(rng.choices(ascii_lowercase, k=rng.randint(3, 9)))
        return word.capitalize() if match[0] == "^" else word

    return re.sub("[#~^]", replace_placeholder, template)
