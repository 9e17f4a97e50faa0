import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.corpus import generate_text
from tests.support import assert_rows
from tillhouse.llm.token_counts import TokenizerFile, count_tokens
from tillhouse.llm.token_pieces import CachedPieceCounter, split_pieces

TEXT_FRAGMENTS = [
    "a",
    "the",
    "é",
    "😀",
    "'",
    "'s",
    "1",
    ".",
    "<|endoftext|>",
    *" \n\t\r\x1c\x85\xa0\u180e\u2028\u3000",
]
TEXT_FRAGMENTS += [*",;:!?àж×語।"]


@pytest.fixture(scope="module")
def byte_level():
    return TokenizerFile.load("byte_bpe_50k.json")


def make_reference_counter(tokenizer_file):
    if tokenizer_file.library == "sentencepiece":
        processor = SentencePieceProcessor(model_proto=tokenizer_file.content)
        return lambda text: len(processor.encode(text))
    tokenizer = Tokenizer.from_buffer(tokenizer_file.content)
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False).ids)


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def test_counts_match_reference_tokenizer(name):
    tokenizer_file = TokenizerFile.load(name)
    counter = tokenizer_file.counter()
    reference_counter = make_reference_counter(tokenizer_file)

    @settings(deadline=None, database=None, derandomize=True, max_examples=300)
    @given(
        st.lists(
            st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join),
            max_size=5,
        )
    )
    def assert_counts_match(texts):
        assert counter(pa.array(texts, pa.string())).tolist() == list(
            map(reference_counter, texts)
        )

    assert_counts_match()


def test_counts_match_reference_for_characters_before_whitespace_or_punctuation(
    byte_level,
):
    texts = [f"a{char}.{char}  {char}\n\n{char},," for char in map(chr, range(0x3100))]
    assert byte_level.counter()(pa.array(texts)).tolist() == list(
        map(make_reference_counter(byte_level), texts)
    )


def test_splits_pieces_before_whitespace_and_punctuation():
    pieces, offsets = split_pieces(pa.array(["", "Olé,  1.5\n", " "]))
    assert pieces.to_pylist() == ["Olé", ",", "  1.5", "\n", " "]
    assert offsets.tolist() == [0, 0, 4, 5]


def test_full_cache_evicts_rare_pieces_first():
    cache_misses = []

    def count_characters(pieces):
        cache_misses.extend(pieces.to_pylist())
        return list(map(len, pieces.to_pylist()))

    counter = CachedPieceCounter(count_characters, memory_bytes=100)
    for text in [f"rare{n % 20} often" for n in range(40)]:
        assert counter(pa.array([text, text])).tolist() == [len(text)] * 2
    assert cache_misses.count(" often") == 1
    assert cache_misses.count("rare10") == 2


def test_only_distinct_misses_are_added_to_the_cache(
    spark, docs, tmp_path, byte_level, no_broadcast
):
    reference_counter = make_reference_counter(byte_level)
    first_batch = [
        (1, None),
        (2, ""),
        (3, generate_text(0, 100_000)),
        (4, "é <|endoftext|>"),
        (None, "no id"),
        (4, "same id"),
    ]
    first_batch += [(5, "twice"), (5, "twice"), *((n, "flood") for n in range(10, 14))]
    second_batch = [*first_batch, (100, "new"), (101, "new"), (102, "twice")]
    for rows, cached_texts in (
        (first_batch, set()),
        (second_batch, {text or "" for _, text in first_batch}),
    ):
        texts = [(doc_id, text or "") for doc_id, text in rows]
        expected = [
            (doc_id, len(text.encode()), reference_counter(text), text in cached_texts)
            for doc_id, text in texts
        ]
        assert_rows(count_tokens(docs(rows), byte_level, str(tmp_path)), expected)
        assert spark.read.parquet(str(tmp_path)).count() == len(
            {text for _, text in texts}
        )


def test_cache_is_keyed_by_tokenizer_and_normalized_text(docs, tmp_path, byte_level):
    def was_cached(text, tokenizer_file):
        return (
            count_tokens(docs([(1, text)]), tokenizer_file, str(tmp_path), F.trim)
            .first()
            .cached
        )

    assert not was_cached("some text", byte_level)
    assert was_cached(" some text ", byte_level)
    assert not was_cached("some text", TokenizerFile.load("piece_bpe_32k.model"))


def test_empty_input_returns_no_rows(docs, tmp_path, byte_level):
    assert count_tokens(docs([]), byte_level, str(tmp_path)).count() == 0
