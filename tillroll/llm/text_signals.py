"""Document-level content and layout features for the quality classifier."""

import numpy as np
import pyarrow as pa

from tillroll.llm.arrays import concat_ranges, segment_sums
from tillroll.llm.words import Words, distinct_in_runs, hash_sequences, split_words

_SHORT_WORD_LENGTH = 3
_LONG_WORD_LENGTH = 20
_PHRASE_LENGTH = 5


def _character_ratios(words: Words) -> list[np.ndarray]:
    """Return the fraction of each text's non-whitespace bytes in each character class.

    The classes are uppercase letters, digits, periods and commas, other ASCII symbols, and non-ASCII bytes.
    """
    data = words.data

    def count_bytes(mask: np.ndarray) -> np.ndarray:
        return np.add.reduceat(mask, words.byte_bounds[:-1], dtype=np.int32)

    lower, upper, digits = (
        count_bytes((data >= ord(low)) & (data <= ord(high)))
        for low, high in ("az", "AZ", "09")
    )
    punctuation = count_bytes((data == ord(".")) | (data == ord(",")))
    non_ascii = count_bytes(data > 127)
    word_bytes = segment_sums(words.ends - words.starts, words.bounds)
    symbols = word_bytes - lower - upper - digits - punctuation - non_ascii
    return [
        count / np.maximum(word_bytes, 1)
        for count in (upper, digits, punctuation, symbols, non_ascii)
    ]


def _line_starts(words: Words) -> np.ndarray:
    """Return the index of the first word of each line, followed by the total word count."""
    is_line_start = np.zeros(len(words.starts) + 1, bool)
    is_line_start[
        np.searchsorted(words.starts, np.flatnonzero(words.data == ord("\n")))
    ] = is_line_start[0] = True
    return np.flatnonzero(is_line_start)


def compute_text_signals(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return content and layout feature matrices with one row per text. Both rows start with 0 if it has no words."""
    words = split_words(texts)
    hashes = words.hashes()
    word_counts = words.counts
    word_lengths = words.ends - words.starts

    def mean_per_word(values: np.ndarray) -> np.ndarray:
        return segment_sums(values, words.bounds) / np.maximum(word_counts, 1)

    def duplicate_ratio(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return (counts - distinct_in_runs(values, counts)[1]) / np.maximum(counts, 1)

    repeats_previous_word = np.zeros(len(hashes) + 1, bool)
    repeats_previous_word[1:-1] = hashes[1:] == hashes[:-1]
    repeats_previous_word[words.bounds] = False
    ngram_counts = np.maximum(word_counts - _PHRASE_LENGTH + 1, 0)
    line_starts = _line_starts(words)
    line_offsets = np.searchsorted(line_starts, words.bounds)
    words_per_line = np.diff(line_starts)
    line_counts = np.diff(line_offsets)

    def mean_per_line(values: np.ndarray) -> np.ndarray:
        return segment_sums(values, line_offsets) / np.maximum(line_counts, 1)

    content_features = [
        np.log1p(word_counts),
        *_character_ratios(words),
        mean_per_word(word_lengths),
        mean_per_word(word_lengths <= _SHORT_WORD_LENGTH),
        mean_per_word(word_lengths >= _LONG_WORD_LENGTH),
        mean_per_word(repeats_previous_word[:-1]),
        # Normalise by log length, since longer texts naturally repeat more words.
        duplicate_ratio(hashes, word_counts) / np.log(word_counts + 2),
        duplicate_ratio(
            hash_sequences(
                hashes, concat_ranges(words.bounds[:-1], ngram_counts), _PHRASE_LENGTH
            ),
            ngram_counts,
        ),
    ]
    layout_features = [
        np.log1p(line_counts),
        np.log1p(mean_per_line(words_per_line)),
        mean_per_line(words_per_line <= _SHORT_WORD_LENGTH),
        mean_per_line(words.data[words.ends[line_starts[1:] - 1] - 1] == ord(".")),
        duplicate_ratio(
            hash_sequences(hashes, line_starts[:-1], words_per_line), line_counts
        ),
    ]
    return np.stack(content_features, axis=1), np.stack(layout_features, axis=1)
