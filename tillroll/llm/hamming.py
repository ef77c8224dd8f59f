"""Exact top-k search over binary codes using multi-index hashing (Norouzi, Punjani and Fleet, CVPR 2012).

Codes are split into ``m`` segments, with one hash table per segment. Search step ``s`` probes table ``s % m`` for
values that differ from the query's segment by exactly ``s // m`` bits. By the pigeonhole principle, steps 0 to ``r``
find every code within Hamming distance ``r``.

Rows are sharded by id rather than by code, so duplicate codes do not cause skew. Every query block is searched
against every shard, and only the top matches from each are shuffled downstream.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, count, row_number

from tillroll.llm.arrays import sizes_to_offsets, to_matrix, concat_ranges
from tillroll.llm.columns import hash_bucket, explode_range
from tillroll.llm.scratch import Scratch
from tillroll.llm.vectors import VectorDataset, select_valid_vectors

SHARD_ROWS = 2**14
QUERIES_PER_BLOCK = 2**12

_WORD_BITS = 64


class SegmentTables:
    """Hash tables for one shard. Segment lengths are chosen so that each table has about one bucket per code."""

    def __init__(self, codes: np.ndarray):
        self._codes = codes
        self.bits = codes.shape[1] * _WORD_BITS
        num_segments = -(-self.bits // int(np.clip(np.log2(len(codes)), 4, 16)))
        self._segments = np.array_split(np.arange(self.bits), num_segments)
        self._tables = [
            self._grouped(values, 2 ** len(segment))
            for segment, values in zip(self._segments, self.split(codes).T)
        ]
        self._flips = [
            self._grouped(np.bitwise_count(np.arange(2 ** len(segment))), self.bits + 1)
            for segment in self._segments
        ]

    @staticmethod
    def _grouped(values: np.ndarray, num_buckets: int) -> tuple[np.ndarray, np.ndarray]:
        return np.argsort(values, kind="stable"), sizes_to_offsets(
            np.bincount(values, minlength=num_buckets)
        )

    def split(self, codes: np.ndarray) -> np.ndarray:
        """Split each code into its integer segment values."""
        bits = np.unpackbits(codes.view(np.uint8), axis=1)
        return np.stack(
            [
                bits[:, segment] @ (1 << np.arange(len(segment)))
                for segment in self._segments
            ],
            axis=1,
        )

    def probe(self, segment_values: np.ndarray, step: int) -> np.ndarray:
        """Return the candidate row indices for one search step."""
        radius, table = divmod(step, len(self._tables))
        (rows, bucket_offsets), (flip_masks, weight_offsets) = (
            self._tables[table],
            self._flips[table],
        )
        keys = (
            segment_values[table]
            ^ flip_masks[weight_offsets[radius] : weight_offsets[radius + 1]]
        )
        return rows[
            concat_ranges(
                bucket_offsets[keys], bucket_offsets[keys + 1] - bucket_offsets[keys]
            )
        ]

    def distances(self, code: np.ndarray, rows: np.ndarray) -> np.ndarray:
        return np.bitwise_count(self._codes[rows] ^ code).sum(axis=1, dtype=np.int64)

    def within(
        self, code: np.ndarray, segment_values: np.ndarray, radius: int
    ) -> np.ndarray:
        """Return the indices of all rows within ``radius`` of ``code``, in ascending order."""
        visited = np.zeros(len(self._codes), bool)
        for step in range(min(radius, self.bits) + 1):
            visited[self.probe(segment_values, step)] = True
        rows = np.flatnonzero(visited)
        return rows[self.distances(code, rows) <= radius]

    def nearest(
        self, code: np.ndarray, segment_values: np.ndarray, k: int, radius: int
    ) -> np.ndarray:
        """Return the indices of the ``k`` nearest rows within ``radius``, breaking ties by lowest index.

        Stops early once the radius searched so far contains ``k`` rows.
        """
        visited = np.zeros(len(self._codes), bool)
        distance_counts = np.zeros(self.bits + 1, np.int64)
        for searched_radius in range(min(radius, self.bits) + 1):
            rows = self.probe(segment_values, searched_radius)
            distance_counts += np.bincount(
                self.distances(code, rows[~visited[rows]]), minlength=self.bits + 1
            )
            visited[rows] = True
            if distance_counts[: searched_radius + 1].sum() >= k:
                break
        rows = np.flatnonzero(visited)
        rows = rows[self.distances(code, rows) <= searched_radius]
        return rows[np.argsort(self.distances(code, rows), kind="stable")[:k]]


def extract_codes(table: pa.Table) -> np.ndarray:
    return to_matrix(table["code"]).view(np.uint64)


def search_shards(
    index: VectorDataset,
    queries: VectorDataset,
    search_fn: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``search_fn`` to every (index shard, query block) pair, with each shard sorted by ``vec_id``."""
    parallelism = index.frame.sparkSession.sparkContext.defaultParallelism
    num_shards = index.count // SHARD_ROWS + 1
    num_blocks = max(
        queries.count // QUERIES_PER_BLOCK + 1, 2 * parallelism // num_shards
    )

    def search_cogroup(shard: pa.Table, block: pa.Table) -> pa.Table:
        return (
            search_fn(shard.sort_by("vec_id"), block)
            if len(shard) and len(block)
            else pa.table({})
        )

    def partition_for_cogroup(
        rows: DataFrame, shard: Column, block: Column
    ) -> DataFrame:
        # Each cogroup is CPU-heavy for its size, so Spark must not coalesce the partitions.
        keyed_rows = rows.select("*", shard.alias("shard"), block.alias("block"))
        return keyed_rows.repartition(
            min(num_shards * num_blocks, 64 * parallelism), "shard", "block"
        )

    left = partition_for_cogroup(
        index.frame, hash_bucket(num_shards, "vec_id"), explode_range(num_blocks)
    ).groupBy("shard", "block")
    right = partition_for_cogroup(
        queries.frame, explode_range(num_shards), hash_bucket(num_blocks, "vec_id")
    ).groupBy("shard", "block")
    return left.cogroup(right).applyInArrow(search_cogroup, schema)


def build_match_table(
    block: pa.Table,
    shard: pa.Table,
    rows: list[np.ndarray],
    **metric_columns: list[np.ndarray]
) -> pa.Table:
    """Build a table with one row per match. ``rows`` holds the matched shard row indices for each query."""
    return pa.table(
        {
            "query_id": np.repeat(
                block["vec_id"].to_numpy(), [len(matches) for matches in rows]
            ),
            "vec_id": shard["vec_id"].to_numpy()[np.concatenate(rows)],
            **{name: np.concatenate(values) for name, values in metric_columns.items()},
        }
    )


def top_k_matches(matches: DataFrame, k: int, order_by: Column) -> DataFrame:
    """Return the top ``k`` matches per query with a 1-based ``rank``, breaking ties by lowest ``vec_id``."""
    rank = row_number().over(Window.partitionBy("query_id").orderBy(order_by, "vec_id"))
    return matches.select("query_id", rank.alias("rank"), *matches.columns[1:]).filter(
        col("rank") <= k
    )


def find_nearest_codes(
    codes: DataFrame, queries: DataFrame, *, k: int = 10
) -> DataFrame:
    """Return the exact ``k`` nearest codes per query: ``query_id``, ``rank``, ``vec_id`` and Hamming ``distance``.

    Both inputs have a ``vec_id`` and a ``code``, an array of 64-bit words. Self-matches are included, and ties are
    broken by lowest ``vec_id``. A first pass searches all shards with a small radius. Only queries with fewer than
    ``k`` matches get a second pass, which expands the radius in each shard until it covers that shard's ``k``-th
    smallest verified distance.

    Rows with a null id are dropped, as are codes that are null, contain a null or have an unexpected length. Rows
    are deduplicated by id, keeping the smallest code. If fewer than ``k`` rows remain, each query returns all of
    them, which may be none.
    """

    def make_search_fn(radius: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
        def search(shard: pa.Table, block: pa.Table) -> pa.Table:
            tables = SegmentTables(extract_codes(shard))
            query_codes = extract_codes(block)
            rows = [
                tables.nearest(code, values, k, radius)
                for code, values in zip(query_codes, tables.split(query_codes))
            ]
            return build_match_table(
                block,
                shard,
                rows,
                distance=list(map(tables.distances, query_codes, rows)),
            )

        return search

    scratch = Scratch(codes.sparkSession, "codes")
    index = select_valid_vectors(codes, "code", scratch)
    valid_queries = select_valid_vectors(queries, "code", scratch, length=index.length)
    bits = index.length * _WORD_BITS
    schema = "query_id long, vec_id long, distance long"

    initial_matches = scratch.store(
        top_k_matches(
            search_shards(index, valid_queries, make_search_fn(bits // 8), schema),
            k,
            col("distance"),
        )
    )
    completed_ids = initial_matches.filter(col("rank") == k).select("query_id")
    remaining_queries, metrics = scratch.store_measured(
        valid_queries.frame.join(
            completed_ids.withColumnRenamed("query_id", "vec_id"), "vec_id", "left_anti"
        ),
        rows=count("*"),
    )
    fallback_matches = search_shards(
        index,
        VectorDataset(remaining_queries, metrics["rows"], index.length),
        make_search_fn(bits),
        schema,
    )
    return initial_matches.join(completed_ids, "query_id", "left_semi").union(
        top_k_matches(fallback_matches, k, col("distance"))
    )
