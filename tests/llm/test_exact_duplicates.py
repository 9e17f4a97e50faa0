import hashlib
import re
from collections import defaultdict

import pytest

from tests.llm.corpus import generate_text
from tests.support import assert_rows
from tillhouse.llm.exact_duplicates import drop_exact_duplicates, find_exact_duplicates

LONG_TEXT = generate_text(0, 200_000)
ROWS = [
    *[
        (1, "a b"),
        (2, "a \t\n\v\f\rb"),
        (3, "ab"),
        (4, "A b"),
        (5, "a\xa0b"),
        (6, "é x"),
        (7, "éx "),
    ],
    *[
        (8, None),
        (9, ""),
        (10, "  "),
        (11, LONG_TEXT),
        (12, LONG_TEXT + " "),
        (13, LONG_TEXT + "."),
        (None, "é x"),
    ],
    *[(14, "twice"), (14, "twice"), (None, "no id")],
    *(
        (doc_id, "flood" if doc_id % 3 else f"text {doc_id % 40}")
        for doc_id in range(100, 400)
    ),
]


def brute_force_exact_duplicates(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append(
            (-len(text or ""), doc_id is None, doc_id)
        )
    for content, members in groups.items():
        ids = [doc_id for *_, doc_id in sorted(members)]
        digest = hashlib.sha256(content.encode()).digest()
        yield from (
            (doc_id, ids[0], len(ids), rank == 0, digest)
            for rank, doc_id in enumerate(ids)
        )


@pytest.mark.parametrize("salts", [1, 4])
def test_duplicate_groups_match_brute_force(docs, salts, small_batches, no_broadcast):
    assert_rows(
        find_exact_duplicates(docs(ROWS), salts), brute_force_exact_duplicates(ROWS)
    )


def test_hash_collisions_do_not_merge_groups(docs, small_batches):
    groups = find_exact_duplicates(
        docs(ROWS), salts=2, digest=lambda content: b"the same for all"
    )
    assert_rows(
        groups.drop("digest"), (row[:-1] for row in brute_force_exact_duplicates(ROWS))
    )


def test_deduplication_preserves_all_columns(docs):
    df = docs([(1, "a b"), (2, "a  b"), (3, "c")])
    assert_rows(drop_exact_duplicates(df), df.where("doc_id > 1"))


def test_handles_empty_input(docs):
    assert find_exact_duplicates(docs([])).count() == 0
