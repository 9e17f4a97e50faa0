import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tillhouse.llm.words import split_words

TEXTS_STRATEGY = st.lists(st.text("aaaabB1éÉ字 .\n\xa0—。\0", max_size=60), max_size=6)


@settings(deadline=None, database=None, derandomize=True)
@given(TEXTS_STRATEGY)
def test_words_and_hashes_map_one_to_one(texts):
    words = split_words(pa.array(["skipped", *texts])[1:])
    expected = [re.findall(r"\w+", text.lower()) for text in texts]
    assert list(words.counts) == list(map(len, expected))
    pairs = set(
        zip((word for text_words in expected for word in text_words), words.hashes)
    )
    assert (
        len(pairs)
        == len({word for word, _ in pairs})
        == len({word_hash for _, word_hash in pairs})
    )


def test_hash_includes_suffix_of_very_long_word():
    words = split_words(pa.array([f"{'a' * 100_000}b {'a' * 100_000}c"]))
    assert len(set(words.hashes)) == 2
    assert len(set(words.stem_hashes(4))) == 1
