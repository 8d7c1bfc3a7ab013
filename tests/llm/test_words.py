import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyloom.llm.words import Words, hash_ngrams
from tests.llm.corpus import split_words

TEXTS = st.lists(st.none() | st.text("ab\x00é \t\n\x0b\x1c", max_size=60), max_size=6)


@settings(database=None, deadline=None)
@given(TEXTS)
def test_splits_sliced_batch_into_words_with_consistent_hashes(texts):
    words = Words(pa.array(["before", *texts], pa.string())[1:])
    actual = [
        words.data[start:end].tobytes().decode()
        for start, end in zip(words.starts, words.ends, strict=True)
    ]
    assert actual == [word for text in texts for word in split_words(text)]
    assert words.counts.tolist() == [len(split_words(text)) for text in texts]
    assert (
        len(set(actual))
        == len(set(words.hashes()))
        == len(set(zip(actual, words.hashes(), strict=True)))
    )


def test_long_word_hash_depends_on_every_byte():
    variants = {
        "a" * position + "b" + "a" * (size - position)
        for size in range(50)
        for position in range(size + 1)
    }
    assert len(set(Words(pa.array(variants)).hashes())) == len(variants)


def test_ngram_hash_depends_on_word_order_but_not_position():
    first, second, third = hash_ngrams(np.array([7, 8, 7, 8], np.uint64), 2)[:3]
    assert first == third != second
