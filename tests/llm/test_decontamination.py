"""Tests for benchmark decontamination. All benchmark items are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpus import TEXT_SCHEMA, generate_text, replace_random_words
from tests.support import assert_rows
from tillhouse.llm.decontamination import (
    RetrievalSettings,
    find_leaks,
    fit_latent_space,
)
from tillhouse.llm.latent_space import (
    fit_vocabulary,
    extract_passages,
    randomised_svd,
    to_word_matrix,
)
from tillhouse.llm.passages import (
    Passages,
    common_subsequence_lengths,
    compute_match_masks,
)
from tillhouse.llm.words import split_words

BENCHMARK_SCHEMA = "item_id bigint, text string"


def build_contaminated_text(seed, text):
    return f"{generate_text(seed, seed % 90)} {text} {generate_text(seed + 1, 40)}"


def test_retrieval_recall_against_exhaustive_search(docs):
    items = [(n, generate_text(n, 15 + n % 50)) for n in range(500)]
    leaked_texts = [
        replace_random_words(text, n, len(text.split()) * (n % 4) // 12)
        for n, text in items[:150]
    ]
    rows = [
        (n, build_contaminated_text(10_000 + 2 * n, text))
        for n, text in enumerate(leaked_texts + [""] * 100)
    ]

    def find_leak_pairs(**options):
        leaks = find_leaks(
            docs(rows), docs(items, BENCHMARK_SCHEMA), RetrievalSettings(**options)
        )
        return {(row.doc_id, row.item_id) for row in leaks.collect()}

    exhaustive = find_leak_pairs(min_cosine=-2)
    retrieved = find_leak_pairs(block_passages=500)
    assert exhaustive == {(n, n) for n in range(150)}
    assert retrieved <= exhaustive and len(retrieved) >= 0.95 * len(exhaustive)


def test_requires_answer_for_loose_paraphrases_and_handles_edge_cases(
    docs, no_broadcast
):
    words = [f"term{n}" for n in range(20)]
    paraphrase = " ".join("other" if n % 2 else word for n, word in enumerate(words))
    long_item = generate_text(1, 300)
    items = [
        (1, " ".join(words), "Forty two"),
        (2, long_item, None),
        (2, long_item, None),
        (3, None, None),
    ]
    items += [(4, "ba ké", ""), (None, generate_text(2, 30), None)]
    rows = [
        (1, build_contaminated_text(10, paraphrase)),
        (2, build_contaminated_text(20, paraphrase) + " It is forty-two."),
        (3, None),
        (4, ""),
    ]
    rows += [
        (5, f"{generate_text(3, 100_000)} {', '.join(words).upper()}"),
        (6, " ".join(long_item.split()[100:170])),
    ]
    rows += [
        rows[1],
        (None, generate_text(2, 30)),
        (7, " ".join(words[:13])),
        (8, " ".join(words[:12])),
    ]
    leaks = find_leaks(docs(rows), docs(items, f"{BENCHMARK_SCHEMA}, answer string"))
    expected = [
        (2, 1, 0.5, True),
        (5, 1, 1.0, False),
        (6, 2, 1.0, False),
        (None, None, 1.0, True),
    ]
    assert_rows(leaks.drop("cosine"), [*expected, (7, 1, 0.65, False)])


def test_randomised_svd_matches_exact_svd(table):
    topics = [[f"topic{topic}word{n}" for n in range(8)] for topic in range(5)]
    rows = [
        (n, " ".join(random.Random(n).choices(topics[n % 5], k=60))) for n in range(100)
    ]
    texts = table(rows, TEXT_SCHEMA).coalesce(3)
    passages = extract_passages(texts)
    vocabulary = fit_vocabulary(texts, passages)
    assert vocabulary.corpus_passages == 300
    singular_values, basis = randomised_svd(
        passages.withColumn("weight", F.lit(1.0)), vocabulary, rank=5
    )
    term_indices, matrix = vocabulary.dense_tf_idf(
        to_word_matrix(passages.toArrow()["words"])
    )
    _, exact_values, right_vectors = np.linalg.svd(matrix, full_matrices=False)
    assert singular_values == pytest.approx(exact_values[:5], rel=0.01)
    assert np.linalg.norm(
        right_vectors[:5] @ basis[term_indices], axis=1
    ) == pytest.approx(1, abs=0.01)


def test_latent_space_is_fit_on_all_documents_of_large_corpus(table):
    # Each word occurs in only one document, so every document is needed for full-rank term vectors.
    words = [f"term{n}" for n in range(32)]
    texts = table(
        [(n, f"{word} " * 32_001) for n, word in enumerate(words)], TEXT_SCHEMA
    ).coalesce(3)
    queries = extract_passages(table([(0, " ".join(words))], TEXT_SCHEMA))
    vocabulary, term_vectors = fit_latent_space(texts, queries, RetrievalSettings())
    assert vocabulary.corpus_passages == 64_000
    assert np.linalg.matrix_rank(term_vectors) == len(words)


def test_svd_of_mixed_text_and_passage_rows_matches_exact_weighted_svd(table):
    words = [f"term{n}" for n in range(12)]
    sizes = [0, 1, 16, 17, 33, 500, 70_000]
    rows = [
        (" ".join(random.Random(size).choices([*words, "other"], k=size)), 0.5)
        for size in sizes
    ]
    texts = table([*rows, ("other", 0.5)], "text string, weight double").coalesce(2)
    queries = extract_passages(table([(0, " ".join(words))], TEXT_SCHEMA)).withColumn(
        "weight", F.lit(3.0)
    )
    vocabulary = fit_vocabulary(texts, queries)
    singular_values, _ = randomised_svd(
        queries.unionByName(texts, allowMissingColumns=True), vocabulary, rank=12
    )
    passages = queries.union(
        extract_passages(texts).withColumn("weight", F.lit(0.5))
    ).toArrow()
    _, matrix = vocabulary.dense_tf_idf(to_word_matrix(passages["words"]))
    exact_values = np.linalg.svd(
        matrix * passages["weight"].to_numpy()[:, None], compute_uv=False
    )
    assert singular_values == pytest.approx(exact_values[:12], rel=1e-4)


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.integers(1, 4), max_size=32),
    st.lists(st.integers(0, 4), min_size=1, max_size=64),
)
def test_lcs_length_matches_dynamic_programming(passage, other):
    lengths = [0] * (len(other) + 1)
    for word in passage:
        previous, lengths = lengths, [0]
        for index, candidate in enumerate(other):
            lengths.append(
                previous[index] + 1
                if word == candidate
                else max(previous[index + 1], lengths[-1])
            )
    masks = compute_match_masks(
        np.array([passage + [0] * (32 - len(passage))]), np.array([other])
    )
    assert common_subsequence_lengths(masks)[0] == lengths[-1]


def test_passages_cover_all_words_without_crossing_document_boundaries():
    words = split_words(
        pa.array([" ".join(f"t{size}w{n}" for n in range(size)) for size in range(70)])
    )
    passages = Passages.of(words)
    for text_index in range(70):
        passage_indices = np.flatnonzero(passages.texts == text_index)
        assert set(passages.joined(passages.blocks)[passage_indices].ravel()) - {
            0
        } == set(words.of_text(text_index))
        assert set(passages.surroundings(passage_indices).ravel()) - {0} == set(
            words.of_text(text_index)
        )


def test_handles_empty_inputs(docs):
    assert (
        find_leaks(
            docs([]), docs([(1, generate_text(0, 20))], BENCHMARK_SCHEMA)
        ).count()
        == 0
    )
    assert (
        find_leaks(
            docs([(1, generate_text(0, 20))]), docs([], BENCHMARK_SCHEMA)
        ).count()
        == 0
    )
