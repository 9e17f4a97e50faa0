import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import generate_text
from tests.support import assert_rows
from tillhouse.llm.repeated_passages import remove_repeated_passages
from tillhouse.llm.suffix_sort import find_matching_suffixes


def brute_force_passage_removal(rows, length):
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    counts = Counter(
        text[start : start + length]
        for _, text in texts
        for start in range(len(text) - length + 1)
    )
    for doc_id, text in texts:
        repeat_mask = bytearray(len(text))
        for start in range(len(text) - length + 1):
            if counts[text[start : start + length]] > 1:
                repeat_mask[start : start + length] = b"\1" * length
        retained_bytes = bytes(
            byte for byte, is_repeated in zip(text, repeat_mask) if not is_repeated
        )
        yield doc_id, len(text), [
            match.span() for match in re.finditer(b"\1+", repeat_mask)
        ], retained_bytes


def assert_matches_brute_force(docs, rows, length, **options):
    cleaned = remove_repeated_passages(docs(rows), length, **options).collect()
    assert_rows(
        ((*row[:2], list(map(tuple, row.spans)), row.kept) for row in cleaned),
        brute_force_passage_removal(rows, length),
    )


def test_removes_injected_repeated_passages(docs, small_batches):
    passage = generate_text(0, 80)
    long_text = generate_text(1, 40_000)
    ascii_text = generate_text(2, 200).encode("ascii", "ignore").decode()
    at_threshold = ascii_text[:200]
    too_short = ascii_text[-199:]
    rows = [
        (n, f"{generate_text(n, n)} {passage[n % 50 :]} {generate_text(n + 100, 30)}")
        for n in range(10, 70)
    ]
    rows += [
        (1, None),
        (2, ""),
        (3, f"<{at_threshold}>"),
        (4, f"[{at_threshold}]"),
        (5, f"<{too_short}>"),
        (6, f"[{too_short}]"),
    ]
    rows += [
        (7, long_text + long_text[90_000:90_300]),
        (8, "#" * 201),
        (9, "%" * 200),
        (None, "xyz" * 68),
        (7, "same id"),
    ]
    rows += [
        (80, generate_text(4, 90)),
        (80, generate_text(4, 90)),
        (81, long_text[:150]),
        (82, long_text[150:300]),
    ]
    assert_matches_brute_force(docs, rows, 200)


@pytest.mark.parametrize("length, bucket_suffixes", [(1, 1), (9, 1000), (6, 4)])
def test_handles_binary_alphabet_and_oversized_buckets(
    docs, length, bucket_suffixes, small_batches, no_broadcast
):
    rows = [
        (n, "".join(random.Random(n).choices("ab", k=n))) for n in range(3 * length + 3)
    ]
    assert_matches_brute_force(
        docs, [*rows, (-1, "c")], length, bucket_suffixes=bucket_suffixes
    )


@settings(deadline=None, database=None, derandomize=True)
@given(st.text("a\0", min_size=20, max_size=120), st.integers(1, 20))
def test_radix_sort_returns_exactly_the_duplicate_windows(text, depth):
    windows = [text[start : start + depth] for start in range(len(text) - depth + 1)]
    data = np.frombuffer(text.encode(), np.uint8)
    offsets = find_matching_suffixes(
        data, np.arange(len(windows)), np.zeros(len(windows)), depth
    )
    assert [windows[start] for start in offsets] == sorted(
        window for window in windows if windows.count(window) > 1
    )


def test_handles_empty_input(docs):
    assert remove_repeated_passages(docs([])).count() == 0
