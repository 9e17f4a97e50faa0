import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tests.llm.corpus import generate_text, replace_random_words
from tests.support import assert_rows
from tillhouse.llm.components import connected_components
from tillhouse.llm.darts import WeightedSets, compute_dart_signatures
from tillhouse.llm.near_duplicates import NearDuplicateSettings, find_near_duplicates


def shingles(text):
    words = re.findall(r"\w+", (text or "").lower())
    return Counter(
        tuple(words[n : n + 5]) or text or "" for n in range(max(len(words) - 4, 1))
    )


def brute_force_near_duplicates(rows):
    doc_shingles = [
        (doc_id, shingles(text)) for doc_id, text in rows if doc_id is not None
    ]
    clusters = {doc_id: {doc_id} for doc_id, _ in doc_shingles}
    for (left_id, left), (right_id, right) in combinations(doc_shingles, 2):
        if (
            right_id not in clusters[left_id]
            and (left & right).total() / (left | right).total() >= 0.8
        ):
            clusters |= dict.fromkeys(
                merged := clusters[left_id] | clusters[right_id], merged
            )
    return [
        (doc_id, min(members), len(members), doc_id == min(members))
        for doc_id, members in clusters.items()
    ]


def test_clusters_match_brute_force(docs):
    texts = [
        replace_random_words(generate_text(n // 6, 150), n, n % 6) for n in range(120)
    ]
    chain = [generate_text(500, 150)]
    for step in range(12):
        chain.append(replace_random_words(chain[-1], step, 3))
    long_text = generate_text(600, 20_000)
    threshold_text = " ".join(f"w{n}" for n in range(14))
    edge_cases = [
        None,
        "",
        "?!",
        "?!",
        "...",
        "One two.",
        "one TWO",
        "one",
        long_text,
        replace_random_words(long_text, 0, 50),
    ]
    edge_cases += [
        threshold_text,
        threshold_text.removesuffix(" w12 w13"),
        "la " * 100,
        "la " * 90,
        "la " * 20,
    ]
    rows = list(
        enumerate(
            random.Random(0).sample(
                texts + chain + edge_cases, len(texts + chain + edge_cases)
            )
        )
    )
    rows += [rows[0], (None, rows[1][1]), (2, rows[3][1])]
    assert_rows(find_near_duplicates(docs(rows)), brute_force_near_duplicates(rows))


def test_finds_matches_across_tiles_of_large_candidate_group(docs, no_broadcast):
    base_text = generate_text(0, 200)
    variants = [replace_random_words(base_text, n, 1 + n % 8) for n in range(100)]
    rows = list(
        enumerate(
            variants
            + [
                replace_random_words(text, 1000 + n, 2)
                for n, text in enumerate(variants)
            ]
        )
    )
    expected = brute_force_near_duplicates(rows)
    assert sum(size == 2 for _, _, size, _ in expected) > 30
    assert_rows(
        find_near_duplicates(docs(rows), NearDuplicateSettings(tile_documents=15)),
        expected,
    )


def test_signature_match_rate_approximates_weighted_jaccard():
    weights = np.array(
        [[0.3, 2.5, 1.0, 7.0], [0.9, 2.0, 0.1, 3.5], [0.3, 2.5, 1.0, 7.0]]
    )
    sets = WeightedSets(
        np.repeat([0, 1, 2], 4),
        np.tile(np.arange(4, dtype=np.uint64), 3),
        weights.ravel(),
    )
    first, second, duplicate = compute_dart_signatures(sets, 8192)
    assert (first == second).mean() == pytest.approx(
        weights.min(axis=0).sum() / weights.max(axis=0).sum(), abs=0.02
    )
    assert np.isfinite(first).all() and (first == duplicate).all()
    single_set = WeightedSets(sets.owners[:4], sets.elements[:4], sets.weights[:4])
    assert (compute_dart_signatures(single_set, 8192) == first).all()


def test_connected_components_of_chain_and_star_graphs(table):
    edges = [
        *((n, n + 1) for n in range(12)),
        *((99, n) for n in range(50, 60)),
        (70, 70),
    ]
    expected = [
        *((n, 0) for n in range(1, 13)),
        *((n, 50) for n in [*range(51, 60), 99]),
    ]
    assert_rows(
        connected_components(table(edges, "one bigint, other bigint")), expected
    )


def test_handles_empty_input(docs):
    assert find_near_duplicates(docs([])).count() == 0
