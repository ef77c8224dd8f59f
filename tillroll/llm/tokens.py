"""Tokenize documents into chunks of token ids with a ``tokenizers`` model.

Ids are packed into binary values as little-endian unsigned 32-bit integers, so Spark can move them without
per-element overhead and training code can read them directly.
"""

import os
import string
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from tillroll.llm.arrays import (
    to_binary_array,
    to_list_array,
    sizes_to_offsets,
    get_bytes_and_offsets,
    concat_ranges,
    iter_text_slices,
    combine_chunks,
)

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
ID_TYPE = np.dtype("<u4")
# Each worker's token id cache stops growing once it holds this many words, at about 40 bytes each.
REMEMBERED_WORDS = 1_000_000

_WORD_BATCH_SIZE = 4096
_TEXT_BATCH_SIZE = 4 * 2**20
# Trailing punctuation that can be split from a word. Excludes the apostrophe, which may be part of the word.
_PUNCTUATION = string.punctuation.replace("'", "")


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not directory:
        raise ValueError(
            f"name the folder that holds {name}, or set {TOKENIZER_DIR_ENV_VAR}"
        )
    return os.path.join(directory, name)


class _Encoder:
    """Text encoder that caches token ids per distinct word if the tokenizer discards whitespace.

    If the tokenizer also ignores case and splits on punctuation, ``Word``, ``word,`` and ``word.`` share a cache entry.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known = pa.schema({"word": pa.string(), "ids": pa.binary()}).empty_table()

        def encodings_match(text: str, *parts: str) -> bool:
            full_ids, *part_ids = self._encode(pa.array([text, *parts])).to_pylist()
            return full_ids == b"".join(part_ids)

        probe = " It's a\ttest,\r\n\vof  ({white\f12 34 space}) . "
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._by_word = encodings_match(probe, *probe.split())
        self._by_stem = all(
            encodings_match(f"WoRd{suffix}", "word", suffix)
            for suffix in [*_PUNCTUATION, _PUNCTUATION]
        )
        self._by_stem &= not any(
            token.rstrip(_PUNCTUATION).isalpha() for token in added_tokens
        )

    def _encode(self, texts: pa.StringArray) -> pa.BinaryArray:
        encoded = []
        for start in range(0, len(texts), _WORD_BATCH_SIZE):
            batch = (
                texts[start : start + _WORD_BATCH_SIZE]
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            ids = [
                encoding.ids
                for encoding in self._tokenizer.encode_batch_fast(
                    batch, add_special_tokens=False
                )
            ]
            offsets = sizes_to_offsets(list(map(len, ids))) * ID_TYPE.itemsize
            encoded.append(
                to_binary_array(np.fromiter(chain.from_iterable(ids), ID_TYPE), offsets)
            )
        return combine_chunks(pa.chunked_array(encoded, pa.binary()))

    def _encode_words(self, column: pa.StringArray) -> pa.BinaryArray:
        dict_array = column.dictionary_encode()
        hit_indices = pc.index_in(self._known["word"], dict_array.dictionary)
        cached_ids = self._known["ids"].filter(hit_indices.is_valid())
        hit_indices = hit_indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(dict_array.dictionary)), hit_indices)
        words = dict_array.dictionary.take(miss_indices)
        new_entries = pa.table({"word": words, "ids": self._encode(words)})
        if len(new_entries) and len(self._known) < REMEMBERED_WORDS:
            self._known = pa.concat_tables([self._known, new_entries])
        ids = pa.concat_arrays(
            [combine_chunks(cached_ids), combine_chunks(new_entries["ids"])]
        )
        return ids.take(np.argsort(np.concatenate([hit_indices, miss_indices]))).take(
            dict_array.indices
        )

    def _encode_stems(self, words: pa.StringArray) -> pa.BinaryArray:
        dict_array = words.dictionary_encode()
        stems = pc.ascii_rtrim(dict_array.dictionary, _PUNCTUATION)
        stems = pc.if_else(
            pc.utf8_is_alpha(stems), pc.ascii_lower(stems), dict_array.dictionary
        )
        data, offsets = get_bytes_and_offsets(dict_array.dictionary)
        sizes = np.diff(offsets) - pc.binary_length(stems).to_numpy()
        suffixes = to_binary_array(
            data[concat_ranges(offsets[1:] - sizes, sizes)], sizes_to_offsets(sizes)
        ).view(pa.string())
        suffixes = suffixes.dictionary_encode()
        suffix_ids = self._encode(suffixes.dictionary).take(suffixes.indices)
        return pc.binary_join_element_wise(
            self._encode_words(stems), suffix_ids, b""
        ).take(dict_array.indices)

    def ids_of(self, texts: pa.StringArray) -> pa.BinaryArray:
        if not self._by_word:
            return self._encode(texts)
        word_lists = pc.ascii_split_whitespace(texts)
        ids = (
            self._encode_stems(word_lists.values)
            if self._by_stem
            else self._encode_words(word_lists.values)
        )
        return pc.binary_join(to_list_array(ids, word_lists.offsets), b"")


def tokenize_into_chunks(
    docs: DataFrame, tokenizer_path: str, *, end_id: int, window: int
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split into chunks of ``window`` ids; the last may be shorter.

    Each chunk has ``doc_id``, ``start``, ``length``, ``doc_tokens`` and ``ids``. A null text is treated as empty and
    produces one chunk containing only ``end_id``. Every row is a separate document, regardless of its id. Only the
    ``doc_id`` and ``text`` columns are read.
    """
    # Workers retain broadcast values between tasks, so the encoder and its word cache are reused.
    state = docs.sparkSession.sparkContext.broadcast(
        {"definition": Path(tokenizer_path).read_text("utf-8")}
    )
    end_bytes = np.array([end_id], ID_TYPE).tobytes()

    def tokenize_batch(rows: pa.RecordBatch, encoder: _Encoder) -> pa.RecordBatch:
        data, offsets = get_bytes_and_offsets(
            pc.binary_join_element_wise(
                encoder.ids_of(rows["text"].fill_null("")), end_bytes, b""
            )
        )
        token_counts = np.diff(offsets) // ID_TYPE.itemsize
        chunk_counts = -(-token_counts // window)
        doc_indices = np.repeat(np.arange(len(rows)), chunk_counts)
        starts = concat_ranges(0, chunk_counts) * window
        lengths = np.minimum(token_counts[doc_indices] - starts, window)
        ids = to_binary_array(data, sizes_to_offsets(lengths) * ID_TYPE.itemsize)
        columns = [
            rows["doc_id"].take(doc_indices),
            starts,
            lengths,
            token_counts[doc_indices],
            ids,
        ]
        return pa.record_batch(
            columns, ["doc_id", "start", "length", "doc_tokens", "ids"]
        )

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if "encoder" not in state.value:
                state.value["encoder"] = _Encoder(state.value["definition"])
            yield from (
                tokenize_batch(batch[rows], state.value["encoder"])
                for rows in iter_text_slices(batch["text"], _TEXT_BATCH_SIZE)
            )
            pa.default_memory_pool().release_unused()

    texts = docs.select(col("doc_id").cast("long"), col("text").cast("string"))
    return texts.mapInArrow(
        tokenize_partition,
        "doc_id long, start long, length long, doc_tokens long, ids binary",
    )
