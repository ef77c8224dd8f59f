"""The vectorized array helpers match their plain Python equivalents."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import split
from tillroll.llm.arrays import concat_ranges
from tillroll.llm.words import distinct_in_runs, hash_sequences, split_words

TEXTS = st.lists(st.none() | st.text("ab\x00é \t\n\x1c\u00a0", max_size=60), max_size=8)


@given(TEXTS)
@settings(deadline=None, database=None)
def test_word_and_ngram_hashes_match_only_for_equal_values(texts):
    tokens = split_words(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [word for text in texts for word in split(text)]
    assert [
        bytes(tokens.data[start:end]) for start, end in zip(tokens.starts, tokens.ends)
    ] == expected
    assert tokens.counts.tolist() == [len(split(text)) for text in texts]
    for ngram_size in (1, 2):
        ngrams = list(zip(*(expected[offset:] for offset in range(ngram_size))))
        hashes = hash_sequences(
            tokens.hashes(), np.arange(len(ngrams)), ngram_size
        ).tolist()
        assert len(set(ngrams)) == len(set(hashes)) == len(set(zip(ngrams, hashes)))


@given(st.lists(st.lists(st.integers(0, 3), max_size=5), max_size=5))
@settings(deadline=None, database=None)
def test_deduplicates_values_within_each_run(runs):
    sizes = np.array([len(run) for run in runs], np.int64)
    values, counts = distinct_in_runs(np.array(sum(runs, []), np.uint64), sizes)
    assert values.tolist() == [value for run in runs for value in sorted(set(run))]
    assert counts.tolist() == [len(set(run)) for run in runs]
    assert concat_ranges(0, sizes).tolist() == [
        i for run in runs for i in range(len(run))
    ]
