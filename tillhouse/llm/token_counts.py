"""Count tokens using a cache keyed by text digest and tokenizer digest.

Only digests are shuffled to find cache misses. One row per uncached text is tokenized, and the new
counts are appended to the cache, so later runs tokenize only new texts.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Callable, Iterator, Sized
from dataclasses import dataclass
from functools import cached_property, partial
from importlib.metadata import version
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tillhouse.llm.arrays import slice_batches
from tillhouse.llm.tables import join_to_texts, null_to_empty, stored, select_texts
from tillhouse.llm.token_pieces import (
    Counter,
    CachedPieceCounter,
    supports_piecewise_counting,
)
from tillhouse.operators.joins import spread_join
from tillhouse.runtime import broadcast_with_code, register_pickle_by_value
from tillhouse.sources.folders import Folder, escape_glob_path

register_pickle_by_value(__name__)

_COUNTS_SCHEMA = "content_digest binary, n_tokens bigint"
_LIBRARY_BY_EXTENSION = {".json": "tokenizers", ".model": "sentencepiece"}
_ENCODE_BATCH_BYTES = 1 << 22


@dataclass(frozen=True)
class TokenizerFile:
    """The content of a vocabulary file, and the library that reads it."""

    library: str
    content: bytes

    @classmethod
    def load(cls, name: str, directory: str | None = None) -> TokenizerFile:
        """Read a ``.json`` or ``.model`` file from ``directory``, which defaults to ``TOKENIZER_DIR``."""
        path = Path(directory or os.environ["TOKENIZER_DIR"], name)
        if path.suffix not in _LIBRARY_BY_EXTENSION:
            raise ValueError(
                f"a tokenizer file must end in one of {sorted(_LIBRARY_BY_EXTENSION)}, unlike {name}"
            )
        return cls(_LIBRARY_BY_EXTENSION[path.suffix], path.read_bytes())

    @property
    def digest(self) -> str:
        """A cache key that changes with the file content and the library version."""
        return hashlib.sha256(
            f"{self.library} {version(self.library)}\n".encode() + self.content
        ).hexdigest()

    def counter(self) -> Counter:
        """Build a function that counts tokens per text, without truncation, special tokens or padding."""
        if self.library == "sentencepiece":
            return _make_batched_counter(
                partial(
                    SentencePieceProcessor(model_proto=self.content).encode,
                    num_threads=1,
                )
            )

        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_buffer(self.content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        count_fn = _make_batched_counter(
            partial(tokenizer.encode_batch_fast, add_special_tokens=False)
        )
        return (
            CachedPieceCounter(count_fn)
            if supports_piecewise_counting(json.loads(self.content))
            else count_fn
        )


def _make_batched_counter(encode: Callable[[list[str]], list[Sized]]) -> Counter:
    """Build a counter that encodes texts in batches, since tokens take far more memory than their text."""

    def count(texts: pa.Array) -> np.ndarray:
        encoded = (
            encode(batch["text"].to_pylist())
            for batch in slice_batches([pa.record_batch({"text": texts})])
        )
        return np.fromiter(map(len, chain.from_iterable(encoded)), np.int64, len(texts))

    return count


def count_tokens(
    docs: DataFrame,
    tokenizer: TokenizerFile,
    cache_dir: str,
    normalise: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and the cache hit flag ``cached`` for each row.

    ``cache_dir`` is created if missing. Null ``text`` is treated as empty, which has no tokens, and
    ``normalise`` is then applied if given. No other normalisation is done, since any change to a text
    can change its count. Texts are never truncated. Duplicate rows and rows without an id are counted
    like any other. Empty input returns no rows.
    """
    spark = docs.sparkSession
    texts = select_texts(docs)
    if normalise is not None:
        texts = texts.withColumn("text", normalise(F.col("text"))).select(
            "doc_id", null_to_empty("text")
        )
    # Rows that share a ``handle`` join key are fetched together, which at worst causes redundant tokenization.
    texts = texts.withColumn("handle", F.coalesce("doc_id", F.lit(-1)))
    digest = F.unhex(F.sha2("text", 256)).alias("content_digest")
    n_bytes = F.octet_length("text").cast("bigint").alias("n_bytes")
    doc_digests = stored(texts.select("doc_id", "handle", digest, n_bytes), "digests")

    cache_partition = Folder(spark, f"{cache_dir}/tokenizer_digest={tokenizer.digest}")
    distinct_digests = doc_digests.groupBy("content_digest").agg(
        F.min("handle").alias("handle")
    )
    lookups = stored(
        distinct_digests.join(
            _read_cached_counts(spark, cache_partition), "content_digest", "left"
        ),
        "lookups",
    )
    cache_misses = _fetch_texts(
        texts, doc_digests, lookups.where("n_tokens IS NULL").select("handle")
    )
    new_counts = stored(
        _compute_token_counts(
            cache_misses.select(digest, "text"), tokenizer
        ).distinct(),
        "fresh-counts",
    )
    if not new_counts.isEmpty():
        new_counts.write.mode("append").parquet(cache_partition.path)

    cache_hits = lookups.where("n_tokens IS NOT NULL").drop("handle")
    counts = cache_hits.withColumn("cached", F.lit(True)).unionByName(
        new_counts.withColumn("cached", F.lit(False))
    )
    doc_counts = spread_join(
        doc_digests, counts, "content_digest", right_is_unique=True
    )
    return doc_counts.select("doc_id", "n_bytes", "n_tokens", "cached")


def _read_cached_counts(spark: SparkSession, cache_partition: Folder) -> DataFrame:
    cache_partition.create()
    # Deduplicate, since concurrent runs may each append a count for the same text.
    return (
        spark.read.schema(_COUNTS_SCHEMA)
        .parquet(escape_glob_path(cache_partition.path))
        .dropDuplicates(["content_digest"])
    )


def _fetch_texts(
    texts: DataFrame, doc_digests: DataFrame, requested_keys: DataFrame
) -> DataFrame:
    """Fetch texts by ``handle`` using a semi join or an anti join, whichever needs fewer keys."""
    if 2 * requested_keys.count() < doc_digests.count():
        return join_to_texts(
            texts, stored(requested_keys, "wanted"), "handle", "left_semi"
        )
    excluded_keys = doc_digests.select("handle").join(
        requested_keys, "handle", "left_anti"
    )
    return join_to_texts(texts, stored(excluded_keys, "skipped"), "handle", "left_anti")


@dataclass
class _LazyCounter:
    """A token counter built on first use. When broadcast, it keeps its cached state across tasks."""

    tokenizer: TokenizerFile

    @cached_property
    def count(self) -> Counter:
        return self.tokenizer.counter()


def _compute_token_counts(texts: DataFrame, tokenizer: TokenizerFile) -> DataFrame:
    broadcast_counter = broadcast_with_code(texts.sparkSession, _LazyCounter(tokenizer))

    def count_batch_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, _ENCODE_BATCH_BYTES):
            counts = pa.array(broadcast_counter.value.count(batch["text"]), pa.int64())
            yield pa.record_batch(
                {"content_digest": batch["content_digest"], "n_tokens": counts}
            )

    return texts.mapInArrow(count_batch_tokens, _COUNTS_SCHEMA)
