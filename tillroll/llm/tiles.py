"""Exact verification of near-duplicate candidates in tiles of bounded size.

Candidate pairs are never materialised as rows. Each tile compares its left texts with its right texts using the
actual word shingles rather than their hashes, and returns only the matching pairs.
"""

from collections.abc import Iterator
from itertools import chain, count, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bool_or, ceil, col, least, lit, when, xxhash64

from tillroll.llm.arrays import iter_rows
from tillroll.llm.columns import hash_bucket, explode_range
from tillroll.llm.segments import Similarity
from tillroll.operators.frames import shuffle_task_count
from tillroll.operators.joins import KeyLookup

# Target size in bytes and approximate maximum number of texts for one side of a tile.
TILE_SIDE_BYTES = 2**20
SIDE_TEXTS = 1024

_SHINGLE_BATCH_SIZE = 4096
_LINK_BATCH_SIZE = 50_000


def tile_side_fraction(text_bytes: Column) -> Column:
    """Return the fraction of one tile side's capacity that a text uses."""
    return least(text_bytes / TILE_SIDE_BYTES + 1 / SIDE_TEXTS, lit(1.0))


def assign_tiles(members: DataFrame) -> DataFrame:
    """Split each ``group`` into tiles so that every pair of a left (``is_left``) and a right text is in exactly one."""
    is_left = col("is_left")
    grids = members.groupBy("group").agg(
        ceil(F.sum(when(is_left, col("share")))).alias("rows"),
        ceil(F.sum(when(~is_left, col("share")))).alias("columns"),
        F.count("*").alias("members"),
    )
    num_buckets, num_replicas = (
        when(side, col("rows")).otherwise(col("columns"))
        for side in (is_left, ~is_left)
    )
    replicated = (
        KeyLookup(grids.dropna(), ["group"], weight="members")
        .join_to(members)
        .select(
            "*",
            hash_bucket(num_buckets, "text_id").alias("own"),
            explode_range(num_replicas).alias("other"),
        )
    )
    cell = when(is_left, array("own", "other")).otherwise(array("other", "own"))
    return replicated.select(
        xxhash64("group", cell).alias("tile"), "text_id", "is_left"
    )


def _adjacency_matrix(
    texts: tuple[bytes, ...],
    left: np.ndarray,
    right: np.ndarray,
    similarity: Similarity,
) -> np.ndarray:
    """Return a boolean matrix of which ``left`` texts match which ``right`` texts, excluding self-matches."""
    vocabulary = {}
    id_counter = count()
    shingle_sets = []
    for text in texts:
        words = text.lower().split()
        shingles = zip(
            *(words[offset:] for offset in range(min(similarity.width, len(words))))
        )
        shingle_sets.append(set(map(vocabulary.setdefault, shingles, id_counter)))
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    shingle_ids = np.fromiter(chain.from_iterable(shingle_sets), np.int64)
    rows = np.repeat(np.arange(len(shingle_sets)), sizes)

    is_shared = np.bincount(shingle_ids) > 1
    rows = rows[is_shared[shingle_ids]]
    columns = (np.cumsum(is_shared) - 1)[shingle_ids[is_shared[shingle_ids]]]
    intersection_sizes = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, num_shared := int(is_shared.sum()), _SHINGLE_BATCH_SIZE):
        incidence = np.zeros(
            (len(shingle_sets), min(num_shared - start, _SHINGLE_BATCH_SIZE)),
            np.float32,
        )
        in_batch = (columns >= start) & (columns < start + _SHINGLE_BATCH_SIZE)
        incidence[rows[in_batch], columns[in_batch] - start] = 1
        intersection_sizes += (incidence[left] @ incidence[right].T).astype(np.int64)
    return similarity.links(intersection_sizes, sizes[left, None] + sizes[right]) & (
        left[:, None] != right
    )


def _spanning_edges(
    adjacency: np.ndarray, left: np.ndarray, right: np.ndarray, size: int
) -> np.ndarray:
    """Return fewer than ``size`` (root, member) edges that preserve the connected components of ``adjacency``."""
    roots = np.arange(size)
    for row in np.flatnonzero(adjacency.any(axis=1)):
        merge_mask = np.zeros(size, bool)
        merge_mask[roots[right[adjacency[row]]]] = merge_mask[roots[left[row]]] = True
        roots[merge_mask[roots]] = merge_mask.argmax()
    non_roots = np.flatnonzero(roots != np.arange(size))
    return np.stack([roots[non_roots], non_roots])


def verified_links(
    tiles: DataFrame, texts: DataFrame, similarity: Similarity, *, as_stars: bool
) -> DataFrame:
    """Return the matching pairs (``low``, ``high``) between the two sides of each tile.

    With ``as_stars``, reduce each connected component within a tile to a star graph instead of returning every pair.
    """

    def find_tile_edges(tile_rows: Iterator[tuple]) -> np.ndarray:
        _, text_ids, on_left, on_right, tile_texts = zip(*tile_rows)
        left = np.flatnonzero(on_left)
        right = np.flatnonzero(on_right)
        adjacency = _adjacency_matrix(tile_texts, left, right, similarity)
        if as_stars:
            return np.array(text_ids)[
                _spanning_edges(adjacency, left, right, len(text_ids))
            ]
        rows, columns = np.nonzero(adjacency)
        return np.array(text_ids)[np.sort([left[rows], right[columns]], axis=0)]

    def verify_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edge_buffer, buffer_size = [], 0
        for _, tile_rows in groupby(iter_rows(batches), itemgetter(0)):
            edge_buffer.append(find_tile_edges(tile_rows))
            buffer_size += edge_buffer[-1].shape[1] + 1
            if buffer_size >= _LINK_BATCH_SIZE:
                yield pa.record_batch(list(np.hstack(edge_buffer)), ["low", "high"])
                edge_buffer, buffer_size = [], 0
        if edge_buffer:
            yield pa.record_batch(list(np.hstack(edge_buffer)), ["low", "high"])

    return (
        tiles.groupBy("tile", "text_id")
        .agg(
            bool_or("is_left").alias("on_left"),
            bool_or(~col("is_left")).alias("on_right"),
        )
        .join(texts, "text_id")
        .select("tile", "text_id", "on_left", "on_right", col("text").cast("binary"))
        .repartition(shuffle_task_count(tiles.sparkSession), "tile")
        .sortWithinPartitions("tile", "text_id")
        .mapInArrow(verify_partition, "low long, high long")
    )
