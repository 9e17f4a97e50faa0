"""Detect benchmark contamination in a corpus, including paraphrases, using latent semantic retrieval.

Each document passage is projected into a latent space and compared with the benchmark passages by
cosine similarity. Candidates are then verified by word-level longest common subsequence (LCS);
looser paraphrases also require the item's answer to be present. The corpus is
scanned partition by partition, without shuffling its text or vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import matrix_to_list_array, slice_batches
from tillhouse.llm.latent_space import (
    Vocabulary,
    embed,
    fit_vocabulary,
    extract_passages,
    randomised_svd,
    normalise_rows,
    to_word_matrix,
)
from tillhouse.llm.passages import (
    Passages,
    common_subsequence_lengths,
    build_covering_passages,
    compute_match_masks,
    has_common_ngram,
)
from tillhouse.llm.tables import null_to_empty, stored, select_texts, exclude_documents
from tillhouse.llm.words import Words, split_words
from tillhouse.runtime import broadcast_with_code, register_pickle_by_value
from tillhouse.sources.literals import literal_table

register_pickle_by_value(__name__)

_LEAK_SCHEMA = (
    "doc_id bigint, item_id bigint, cosine double, overlap double, has_answer boolean"
)
_SEARCH_BLOCKS = 256
_PAIR_BATCH_SIZE = 1024
_PRESENCE_SLOTS = 512
_SVD_PASSAGES_PER_TASK = 4096


@dataclass(frozen=True)
class RetrievalSettings:
    """Settings for candidate retrieval.

    The latent space is fitted on all benchmark and corpus passages. Corpus passages determine the term
    weights, and their total weight is ``corpus_weight`` times that of the benchmark. The corpus is
    scanned once per block of about ``block_passages`` benchmark passages.
    """

    rank: int = 128
    min_cosine: float = 0.45
    corpus_weight: float = 0.25
    block_passages: int = 20_000


@dataclass(frozen=True)
class LeakRule:
    """Thresholds for classifying a candidate as a leak.

    Overlap is the fraction of a benchmark passage's words that occur in order within a window of the
    document. It must reach ``min_overlap``, or ``min_overlap_with_answer`` if the document also contains the
    item's answer; an exact n-gram match of ``quoted_words`` words also qualifies. At least ``min_words`` must match,
    and the shared words must make up ``min_weight`` of the passage's term weight, so common words alone
    cannot trigger a match. If an item has no answer, its last ``closing_words`` words are used instead.
    """

    min_overlap: float = 0.7
    min_overlap_with_answer: float = 0.5
    quoted_words: int = 13
    min_words: int = 8
    min_weight: float = 0.4
    closing_words: int = 4


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    retrieval: RetrievalSettings = RetrievalSettings(),
    rule: LeakRule = LeakRule(),
) -> DataFrame:
    """Return each leaking (``doc_id``, ``item_id``) pair with its maximum ``cosine`` and ``overlap``, and ``has_answer``.

    ``benchmark`` has ``item_id``, ``text`` and optionally ``answer``. Case and punctuation are ignored.
    Texts are never truncated, and one matching passage of a long item is enough. Null and empty
    texts, and items shorter than ``min_words``, never match. Thresholds are inclusive.
    Pairs are deduplicated and null ids are preserved. Empty input returns no rows.
    """
    texts = select_texts(docs)
    queries = stored(_build_query_passages(benchmark, rule), "benchmark-passages")
    query_count = queries.count()
    if not query_count:
        return literal_table(docs.sparkSession, [], _LEAK_SCHEMA)
    vocabulary, term_vectors = fit_latent_space(texts, queries, retrieval)
    num_blocks = -(-query_count // retrieval.block_passages)
    block_id = F.pmod(F.xxhash64("item_id", "words"), F.lit(num_blocks))
    indexes = (
        QueryIndex.of(queries.where(block_id == i).toArrow(), vocabulary, term_vectors)
        for i in range(num_blocks)
    )
    leaks = reduce(
        DataFrame.union, (_search(texts, index, retrieval, rule) for index in indexes)
    )
    return leaks.groupBy("doc_id", "item_id").agg(
        F.round(F.max("cosine"), 3).alias("cosine"),
        F.max("overlap").alias("overlap"),
        F.bool_or("has_answer").alias("has_answer"),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Drop the rows of ``docs`` whose id is flagged as leaking a benchmark item."""
    return exclude_documents(docs, find_leaks(docs, benchmark))


def fit_latent_space(
    texts: DataFrame, queries: DataFrame, retrieval: RetrievalSettings
) -> tuple[Vocabulary, np.ndarray]:
    """Fit a vocabulary on the queries' ``words`` and return it with an IDF-weighted latent vector per term."""
    vocabulary = fit_vocabulary(texts, queries)
    text_weight = (
        retrieval.corpus_weight * queries.count() / max(vocabulary.corpus_passages, 1)
    ) ** 0.5
    weighted_rows = queries.select("words", F.lit(1.0).alias("weight")).unionByName(
        texts.select("text", F.lit(text_weight).alias("weight")),
        allowMissingColumns=True,
    )
    _, basis = randomised_svd(weighted_rows, vocabulary, retrieval.rank)
    return vocabulary, basis * vocabulary.idf[:, None]


@dataclass(frozen=True)
class QueryIndex:
    """A self-contained search index for one block of benchmark passages, broadcast to tasks."""

    vocabulary: Vocabulary
    term_vectors: np.ndarray
    item_ids: pa.Array
    words: np.ndarray
    weights: np.ndarray
    vectors: np.ndarray
    answers: list[bytes]

    @classmethod
    def of(
        cls, queries: pa.Table, vocabulary: Vocabulary, term_vectors: np.ndarray
    ) -> QueryIndex:
        """Build an index from rows of ``item_id``, ``words`` and ``answer``."""
        words = to_word_matrix(queries["words"])
        terms = vocabulary.terms(words)
        weights = vocabulary.idf[terms] / vocabulary.idf[terms].sum(
            axis=1, keepdims=True
        )
        vectors = normalise_rows(embed(term_vectors, terms))
        item_ids = queries["item_id"].combine_chunks()
        answers = queries["answer"].to_pylist()
        return cls(vocabulary, term_vectors, item_ids, words, weights, vectors, answers)

    def candidates(
        self, passages: Passages, min_cosine: float
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the passage index, query index and cosine similarity of each pair that reaches ``min_cosine``."""
        terms = self.vocabulary.terms(passages.blocks)
        block_to_passage = np.full(len(terms), -1)
        block_to_passage[passages.starts] = np.arange(len(passages.starts))
        matches = []
        for start in range(0, len(terms), _SEARCH_BLOCKS):
            block_vectors = embed(
                self.term_vectors, terms[start : start + _SEARCH_BLOCKS + 1]
            )
            cosines = (
                normalise_rows(block_vectors[:-1] + block_vectors[1:]) @ self.vectors.T
            )
            row_idx, query_idx = np.divmod(
                np.flatnonzero(cosines >= min_cosine), len(self.vectors)
            )
            matches.append(
                (
                    block_to_passage[start + row_idx],
                    query_idx,
                    cosines[row_idx, query_idx],
                )
            )
        passage_idx, query_idx, cosine = map(np.concatenate, zip(*matches))
        return (
            passage_idx[passage_idx >= 0],
            query_idx[passage_idx >= 0],
            cosine[passage_idx >= 0],
        )


def _build_query_passages(benchmark: DataFrame, rule: LeakRule) -> DataFrame:
    """Split items of at least ``rule.min_words`` words into passages, each with the word hashes of the item's answer."""

    def split_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            words, answer_words = split_words(batch["text"]), split_words(
                batch["answer"]
            )
            item_idx, passages = build_covering_passages(words)
            suffix = slice(-rule.closing_words, None)
            answers = [
                answer_words.of_text(i).tobytes() or words.of_text(i)[suffix].tobytes()
                for i in item_idx
            ]
            columns = {
                "item_id": batch["item_id"].take(item_idx),
                "words": matrix_to_list_array(passages.view(np.int64)),
                "answer": pa.array(answers, pa.binary()),
            }
            yield pa.record_batch(columns).filter(
                words.counts[item_idx] >= rule.min_words
            )

    answer = (
        null_to_empty("answer")
        if "answer" in benchmark.columns
        else F.lit("").alias("answer")
    )
    items = benchmark.select(
        F.col("item_id").cast("bigint"), null_to_empty("text"), answer
    )
    return items.mapInArrow(
        split_items, "item_id bigint, words array<bigint>, answer binary"
    ).distinct()


def _search(
    texts: DataFrame, index: QueryIndex, retrieval: RetrievalSettings, rule: LeakRule
) -> DataFrame:
    index_bc = broadcast_with_code(texts.sparkSession, index)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            words = split_words(batch["text"])
            passages = Passages.of(words)
            passage_idx, query_idx, cosine = index_bc.value.candidates(
                passages, retrieval.min_cosine
            )
            candidate_idx = np.flatnonzero(
                _compute_weight_upper_bounds(
                    passages, index_bc.value, passage_idx, query_idx
                )
                >= rule.min_weight
            )
            for start in range(0, len(candidate_idx), _PAIR_BATCH_SIZE):
                pair_batch = [
                    column[candidate_idx[start : start + _PAIR_BATCH_SIZE]]
                    for column in (passage_idx, query_idx, cosine)
                ]
                yield _verify_candidates(
                    batch["doc_id"], words, passages, index_bc.value, rule, *pair_batch
                )

    leaks = stored(texts.mapInArrow(search_partition, _LEAK_SCHEMA), "leaks")
    index_bc.unpersist()
    return leaks


def _compute_weight_upper_bounds(
    passages: Passages,
    index: QueryIndex,
    passage_idx: np.ndarray,
    query_idx: np.ndarray,
) -> np.ndarray:
    """Compute a cheap upper bound on the fraction of query term weight in each candidate's context window."""
    bounds = np.empty(len(query_idx))
    for start in range(0, len(query_idx), _PAIR_BATCH_SIZE):
        batch = slice(start, start + _PAIR_BATCH_SIZE)
        row_offsets = np.arange(len(query_idx[batch]))[:, None] * _PRESENCE_SLOTS
        is_present = np.zeros(len(row_offsets) * _PRESENCE_SLOTS, bool)
        is_present[
            row_offsets
            + (
                passages.surroundings(passage_idx[batch]).view(np.int64)
                & (_PRESENCE_SLOTS - 1)
            )
        ] = True
        query_slots = row_offsets + (
            index.words[query_idx[batch]].view(np.int64) & (_PRESENCE_SLOTS - 1)
        )
        bounds[batch] = (index.weights[query_idx[batch]] * is_present[query_slots]).sum(
            axis=1
        )
    return bounds


def _verify_candidates(
    doc_ids: pa.Array,
    words: Words,
    passages: Passages,
    index: QueryIndex,
    rule: LeakRule,
    passage_idx: np.ndarray,
    query_idx: np.ndarray,
    cosine: np.ndarray,
) -> pa.RecordBatch:
    """Return the candidates that satisfy the leak rule."""
    query_words = index.words[query_idx]
    text_idx = passages.texts[passage_idx]
    masks = compute_match_masks(query_words, passages.surroundings(passage_idx))
    lcs_lengths = common_subsequence_lengths(masks)
    overlap = lcs_lengths / np.count_nonzero(query_words, axis=1)
    is_present = (
        np.bitwise_or.reduce(masks, axis=1)[:, None] >> np.arange(query_words.shape[1])
        & 1
    )
    has_min_weight = (index.weights[query_idx] * is_present).sum(
        axis=1
    ) >= rule.min_weight
    is_strong_match = (overlap >= rule.min_overlap) | has_common_ngram(
        masks, rule.quoted_words
    )
    is_eligible = (
        has_min_weight
        & (lcs_lengths >= rule.min_words)
        & (is_strong_match | (overlap >= rule.min_overlap_with_answer))
    )

    has_answer = np.zeros(len(query_idx), bool)
    answer_cache = {}
    for pair_idx in np.flatnonzero(is_eligible):
        key = text_idx[pair_idx], index.answers[query_idx[pair_idx]]
        if key not in answer_cache:
            answer_cache[key] = key[1] in words.of_text(key[0]).tobytes()
        has_answer[pair_idx] = answer_cache[key]
    columns = {
        "doc_id": doc_ids.take(text_idx),
        "item_id": index.item_ids.take(query_idx),
        "cosine": cosine.astype(np.float64),
        "overlap": overlap,
        "has_answer": has_answer,
    }
    return pa.record_batch(columns).filter(is_eligible & (is_strong_match | has_answer))
