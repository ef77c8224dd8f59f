"""Vectorized tokenization and word hashing. Words are delimited by ASCII whitespace."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillroll.llm.arrays import (
    sizes_to_offsets,
    get_bytes_and_offsets,
    concat_ranges,
    segment_sums,
)

_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def mixed(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit values."""
    values = values.astype(np.uint64) + _HASH_MULTIPLIER
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> shift
        values *= multiplier
    return values ^ (values >> 31)


def hash_bytes(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte range of ``data``, reading it in 8-byte chunks."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_windows = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    chunk_counts = (sizes + 7) >> 3
    chunk_offsets = concat_ranges(0, chunk_counts) << 3
    remaining_bytes = np.repeat(sizes, chunk_counts) - chunk_offsets
    excess_bits = (np.maximum(8 - remaining_bytes, 0) << 3).view(np.uint64)
    chunks = (
        uint64_windows[np.repeat(starts, chunk_counts) + chunk_offsets] << excess_bits
    )
    return segment_sums(
        mixed(chunks + remaining_bytes.view(np.uint64) * _HASH_MULTIPLIER),
        sizes_to_offsets(chunk_counts),
    )


def hash_sequences(
    hashes: np.ndarray, starts: np.ndarray, sizes: np.ndarray | int
) -> np.ndarray:
    """Compute an order-sensitive rolling hash of each range of ``hashes``, in constant time per range."""

    def powers(base: int) -> np.ndarray:
        return np.cumprod(np.full(len(hashes), base, np.uint64))

    prefix_sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * powers(_HASH_MULTIPLIER), out=prefix_sums[1:])
    return mixed(
        (prefix_sums[starts + sizes] - prefix_sums[starts])
        * powers(pow(_HASH_MULTIPLIER, -1, 2**64))[starts]
    )


@dataclass(frozen=True)
class Words:
    """A batch of tokenized texts. The words of text ``i`` have indices in ``range(bounds[i], bounds[i + 1])``.

    ``data`` holds the texts, each followed by a newline; ``starts``, ``ends`` and ``byte_bounds`` are offsets into it.
    """

    data: np.ndarray
    byte_bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        return hash_bytes(self.data, self.starts, self.ends - self.starts)


def split_words(texts: pa.Array | pa.ChunkedArray) -> Words:
    """Split each text into words, treating null texts as empty."""
    data, byte_offsets = get_bytes_and_offsets(
        pc.binary_join_element_wise(texts.cast(pa.string()).fill_null(""), "", "\n")
    )
    in_word = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
    word_boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
    starts = word_boundaries[0::2].copy()
    ends = word_boundaries[1::2].copy()
    return Words(
        data, byte_offsets, starts, ends, np.searchsorted(starts, byte_offsets)
    )


def distinct_in_runs(
    values: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate each segment of ``values``, returning the concatenated results and the count per segment."""
    values = values.copy()
    offsets = sizes_to_offsets(sizes)
    for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
        values[start:end].sort()
    is_first = np.ones(len(values) + 1, bool)
    is_first[1:-1] = values[1:] != values[:-1]
    is_first[offsets] = True
    return values[is_first[:-1]], segment_sums(is_first[:-1], offsets)
