"""Synthetic text generators and edge-case helpers for the operator tests."""

from __future__ import annotations

import random
from itertools import accumulate, product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TEXT_SCHEMA = "doc_id bigint, text string"

_SYLLABLES = [
    "ba",
    "ké",
    "di",
    "fo",
    "gü",
    "ha",
    "ji",
    "lo",
    "mu",
    "ne",
    "pa",
    "ri",
    "so",
    "tu",
    "ve",
    "zo",
]
VOCABULARY = [
    "".join(parts) for size in (1, 2, 3) for parts in product(_SYLLABLES, repeat=size)
]
_ZIPF_CUM_WEIGHTS = list(accumulate(1 / rank for rank in range(2, len(VOCABULARY) + 2)))

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "bucket content copies copy count digest draw end handle home kept kind link node owner payload place"
    " preference row salt size start target threshold toxic value weight words"
).split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate random text with Zipf-distributed word frequencies."""
    return " ".join(
        random.Random(seed).choices(
            VOCABULARY, cum_weights=_ZIPF_CUM_WEIGHTS, k=num_words
        )
    )


def replace_random_words(text: str, seed: int, num_replacements: int) -> str:
    """Replace ``num_replacements`` randomly chosen words with random vocabulary words."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = rng.choice(VOCABULARY)
    return " ".join(words)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names may collide with an operator's internal columns."""
    return df.withColumns(
        {
            name: F.lit("extra")
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        }
    )


def uses_python_worker(plans: list[str]) -> bool:
    """Return whether any of the physical plans sends rows to a Python worker."""
    return any(
        node in plan for plan in plans for node in ("EvalPython", "InPandas", "InArrow")
    )
