"""SentencePiece encoding and decoding, producing the same ids as the SentencePiece library.

Only distinct words go through the lattice search (``lattice``); occurrences are never exploded into rows. Each block
of documents sends its distinct words to hash buckets, receives their piece lengths in the same order, and uses
those to encode its documents.

Each group of at most ``DISTRICT_BLOCKS`` blocks has its own buckets. A word that occurs throughout the corpus is
therefore tokenized once per group, and its bucket receives requests from at most that many blocks, limiting skew.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, octet_length, xxhash64

from tillroll.llm.arrays import (
    to_binary_array,
    to_list_array,
    sizes_to_offsets,
    get_bytes_and_offsets,
    find_run_offsets,
    flatten_lists,
    iter_text_slices,
    combine_chunks,
)
from tillroll.llm.columns import hash_bucket, explode_range
from tillroll.llm.lattice import find_best_paths
from tillroll.llm.piece_model import PieceModel, read_model
from tillroll.llm.scratch import Scratch
from tillroll.llm.words import hash_bytes
from tillroll.operators.frames import shuffle_task_count

BLOCK_BYTES = 8 * 2**20
DISTRICT_BLOCKS = 2**12
# The lattice fold is quadratic in word length. Longer words, such as text in a script without spaces or an encoded
# file, fall back to the SentencePiece library, which gives the same result.
MAX_DEDUP_LENGTH = 256

# This byte never occurs in valid UTF-8.
_WORD_SEPARATOR = b"\xff"
_BLOCKS_PER_BUCKET = 4
_ROW_BYTES = 32


def _hash_to_buckets(words: pa.Array, buckets: int) -> np.ndarray:
    data, offsets = get_bytes_and_offsets(words)
    return (hash_bytes(data, offsets[:-1], np.diff(offsets)) % buckets).view(np.int64)


class _Block:
    """A block's ``docs`` sorted by text, and their distinct ``words`` sorted by destination ``buckets``."""

    def __init__(self, docs: pa.Table, model: PieceModel, buckets: int):
        self.docs = docs.sort_by("text")
        self.slices = list(iter_text_slices(self.docs["text"]))
        normaliser = model.normaliser()
        words, self.word_counts = zip(
            *(
                model.words(self.docs["text"][batch], normaliser)
                for batch in self.slices
            )
        )
        dict_encoded = combine_chunks(pa.chunked_array(words).dictionary_encode())
        bucket_ids = _hash_to_buckets(dict_encoded.dictionary, buckets)
        order = np.argsort(bucket_ids, kind="stable")
        self.words = dict_encoded.dictionary.take(order)
        self.buckets = bucket_ids[order]
        self._places = np.argsort(order)
        self._numbers = dict_encoded.indices

    def spelled(self, word_values: pa.Array) -> Iterator[pa.Array]:
        """Expand one value per distinct word to one per occurrence, yielding an array for each document slice."""
        lookup = word_values.take(self._places)
        offsets = sizes_to_offsets([counts.sum() for counts in self.word_counts])
        return (
            lookup.take(self._numbers[start:end])
            for start, end in zip(offsets, offsets[1:])
        )


def _group_into_blocks(docs: DataFrame) -> tuple[GroupedData, int]:
    """Return the documents grouped by block, and the number of blocks. Each row represents ``count`` identical rows.

    Blocks are assigned by content hash so that both passes agree. Duplicate rows hash to the same block, so they are
    pre-aggregated when there are enough of them to cause skew.
    """
    df = docs.select(col("doc_id").cast("long"), col("text").cast("string"))
    row_bytes = coalesce(octet_length("text"), lit(0)) + _ROW_BYTES
    distinct_bytes, max_dup_bytes = (
        df.groupBy(xxhash64("doc_id", "text"))
        .agg(F.max(row_bytes).alias("once"), F.sum(row_bytes).alias("in_all"))
        .agg(F.sum("once"), F.max(col("in_all") - col("once")))
        .fillna(0)
        .first()
    )
    df = (
        df.groupBy("doc_id", "text").count()
        if max_dup_bytes > BLOCK_BYTES
        else df.selectExpr("*", "1L AS count")
    )
    num_blocks = max(
        distinct_bytes // BLOCK_BYTES + 1,
        docs.sparkSession.sparkContext.defaultParallelism,
    )
    return (
        df.withColumn("block", hash_bucket(num_blocks, "doc_id", "text")).groupBy(
            "block"
        ),
        num_blocks,
    )


def _asked_words(requests: pa.Table) -> pa.ListArray:
    return pc.split_pattern(combine_chunks(requests["words"]), _WORD_SEPARATOR)


def _distinct_words(requests: pa.Table) -> pa.Table:
    words = pc.unique(_asked_words(requests).values).cast(pa.string())
    words = words.filter(pc.less_equal(pc.utf8_length(words), MAX_DEDUP_LENGTH))
    return pa.table(
        {"bucket": pa.repeat(requests["bucket"][0], len(words)), "word": words}
    )


def _piece_sizes(
    words: pa.StringArray, paths: pa.Table, model: PieceModel
) -> pa.BinaryArray:
    """Return each word's piece lengths, one byte per piece. Characters not merged by a path are separate pieces."""
    data, word_offsets = get_bytes_and_offsets(words)
    char_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
    word_starts = np.searchsorted(char_offsets, word_offsets)[
        pc.index_in(paths["word"], words).to_numpy()
    ]
    interior = np.repeat(
        word_starts, pc.list_value_length(paths["inside"]).to_numpy()
    ) + flatten_lists(paths["inside"])
    piece_offsets = np.delete(char_offsets, interior)
    sizes = to_binary_array(
        np.diff(piece_offsets).astype(np.uint8),
        np.searchsorted(piece_offsets, word_offsets),
    )

    too_long = pc.greater(pc.utf8_length(words), MAX_DEDUP_LENGTH)
    if not too_long.true_count:
        return sizes
    return pc.replace_with_mask(
        sizes, too_long, pa.array(model.piece_sizes(words.filter(too_long).to_pylist()))
    )


def encode(docs: DataFrame, model_path: str, *, decoded: bool = False) -> DataFrame:
    """Encode each document, returning its ``doc_id``, its piece ``ids`` and, optionally, the ``decoded`` text.

    Null text gives null and empty text an empty list. Unknown characters use byte fallback if the model supports it.
    All rows are preserved, including duplicates and null ids. Other columns are ignored; empty input gives no rows.
    """
    spark = docs.sparkSession
    model = read_model(model_path)
    docs_by_block, num_blocks = _group_into_blocks(docs)
    num_groups = -(-num_blocks // DISTRICT_BLOCKS)
    buckets_per_group = max(
        num_blocks // (num_groups * _BLOCKS_PER_BUCKET),
        spark.sparkContext.defaultParallelism,
    )

    def build_requests(rows: pa.Table) -> pa.Table:
        block = _Block(rows, model, buckets_per_group)
        offsets = find_run_offsets(block.buckets)
        words = pc.binary_join(to_list_array(block.words, offsets), _WORD_SEPARATOR)
        block_id = rows["block"][0]
        bucket_ids = (
            block_id.as_py() % num_groups * buckets_per_group
            + block.buckets[offsets[:-1]]
        )
        return pa.table(
            {
                "block": pa.repeat(block_id, len(words)),
                "bucket": bucket_ids,
                "words": words,
            }
        )

    def build_responses(requests: pa.Table, paths: pa.Table) -> pa.Table:
        requested_words = _asked_words(requests)
        words = requested_words.values.dictionary_encode()
        sizes = _piece_sizes(words.dictionary.cast(pa.string()), paths, model).take(
            words.indices
        )
        packed_sizes = pc.binary_join(
            to_list_array(sizes, requested_words.offsets), b""
        )
        return requests.drop_columns("words").append_column("sizes", packed_sizes)

    def encode_block(rows: pa.Table, responses: pa.Table) -> pa.Table:
        block = _Block(rows, model, buckets_per_group)
        ids_by_word = model.ids_of(
            block.words, get_bytes_and_offsets(responses.sort_by("bucket")["sizes"])[0]
        )
        tables = []
        for batch, word_ids, counts in zip(
            block.slices, block.spelled(ids_by_word), block.word_counts
        ):
            ids = model.id_lists(word_ids, counts)
            ids = pa.ListArray.from_arrays(
                ids.offsets,
                ids.values,
                mask=combine_chunks(block.docs["text"][batch].is_null()),
            )
            columns = {
                "doc_id": block.docs["doc_id"][batch],
                "count": block.docs["count"][batch],
                "ids": ids,
            }
            tables.append(
                pa.table(
                    columns | ({"decoded": model.texts_of(ids)} if decoded else {})
                )
            )
        return pa.concat_tables(tables)

    with Scratch(spark, "words") as scratch:
        requests = scratch.store(
            docs_by_block.applyInArrow(
                build_requests, "block long, bucket long, words binary"
            )
        )
        words = requests.groupBy("bucket").applyInArrow(
            _distinct_words, "bucket long, word string"
        )
        paths = find_best_paths(
            words.repartition(shuffle_task_count(spark), "word"), model.piece_table()
        )
        cogrouped = requests.groupBy("bucket").cogroup(
            scratch.store(paths).groupBy("bucket")
        )
        responses = Scratch(spark, "pieces").store(
            cogrouped.applyInArrow(
                build_responses, "block long, bucket long, sizes binary"
            )
        )
    schema = "doc_id long, count long, ids array<int>" + (
        ", decoded string" if decoded else ""
    )
    encoded_df = docs_by_block.cogroup(responses.groupBy("block")).applyInArrow(
        encode_block, schema
    )
    return encoded_df.withColumn("count", explode_range(col("count"))).drop("count")


def decode(encoded_df: DataFrame, model_path: str) -> DataFrame:
    """Add a ``decoded`` text column from each row's ``ids``, without a shuffle.

    Null decodes to null and an empty list to an empty string. Control ids are skipped, null or out-of-vocabulary ids
    decode to the unknown marker, and invalid UTF-8 becomes U+FFFD. For a model with byte fallback and no
    normalisation, this inverts :func:`encode`, except that U+2581, the model's space marker, becomes a space.
    """
    model = read_model(model_path)

    @arrow_udf("string")
    def decode_ids(ids: pa.Array) -> pa.Array:
        return model.texts_of(ids)

    return encoded_df.withColumn("decoded", decode_ids(col("ids").cast("array<long>")))
