"""Approximate nearest neighbour search by cosine similarity, using learned binary codes and multi-index hashing.

Iterative quantisation (Gong and Lazebnik, CVPR 2011) learns the rotation that minimises the error of quantising
vectors to their signs. A search retrieves every code within a Hamming radius of the query's code (``hamming``) and
reranks those rows by the cosine similarity of the original vectors. The radius is the only source of approximation
and is calibrated on the data.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, avg, col, count, desc

from tillroll.llm.arrays import to_matrix, matrix_to_list_array
from tillroll.llm.hamming import (
    SegmentTables,
    top_k_matches,
    extract_codes,
    build_match_table,
    search_shards,
)
from tillroll.llm.samples import sample_rows
from tillroll.llm.scratch import Scratch
from tillroll.llm.vectors import VectorDataset, is_finite_nonzero, select_valid_vectors

_ROTATION_STEPS = 30
_MATCH_SCHEMA = "query_id long, vec_id long, score double, distance long"


def _scale_embeddings(
    embeddings: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return float64 vectors and their L2 norms, each scaled by a power of two to avoid overflow when squaring."""
    vectors = to_matrix(embeddings).astype(np.float64)
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True, initial=0))[1]
    )
    return vectors, np.sqrt(np.einsum("ij,ij->i", vectors, vectors))


def learn_rotation(sample: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sample mean and projection matrix. The signs of a centred, projected vector form its code."""
    centre = sample.sum(axis=0) / max(len(sample), 1)
    centred = sample - centre
    principal_axes = np.linalg.eigh(centred.T @ centred)[1][:, -bits:]
    reduced = centred @ principal_axes

    def orthogonalise(matrix: np.ndarray) -> np.ndarray:
        u, _, vt = np.linalg.svd(matrix, full_matrices=False)
        return u @ vt

    rotation = orthogonalise(
        np.random.default_rng(0).standard_normal((principal_axes.shape[1], bits))
    )
    for _ in range(_ROTATION_STEPS):
        rotation = orthogonalise(reduced.T @ np.sign(reduced @ rotation))
    return centre, principal_axes @ rotation


@dataclass(frozen=True)
class CodeIndex:
    """Index of valid vectors, each with its binary ``code``. Create one with :func:`build_index`."""

    rows: VectorDataset
    centre: np.ndarray
    projection: np.ndarray
    scratch: Scratch

    def radius_for(self, recall: float, *, k: int = 5, sample_size: int = 256) -> int:
        """Return the smallest radius that reaches the target recall@k on ``sample_size`` sampled rows."""
        sample = self.scratch.store(
            sample_rows(self.rows.frame, self.rows.count, sample_size, "vec_id")
        )
        ground_truth = self._ranked(
            replace(self.rows, frame=sample, count=sample_size), k, radius=None
        )
        distances = [
            row["distance"] for row in ground_truth.select("distance").collect()
        ]
        return int(np.quantile(distances or [0], recall, method="higher"))

    def search(self, queries: DataFrame, *, radius: int, k: int = 5) -> DataFrame:
        """Return each query's top ``k`` within ``radius``: ``query_id``, ``rank``, ``vec_id`` and cosine ``score``.

        Rows with the query's own id are excluded, and ties are broken by lowest ``vec_id``. Queries with fewer than
        ``k`` matches are retried with the maximum radius, so each returns ``k`` rows or all available rows.
        """
        valid_queries = self._queries(queries)
        matches = self.scratch.store(self._ranked(valid_queries, k, radius))
        completed_ids = matches.filter(col("rank") == k).select("query_id")
        remaining_queries, metrics = self.scratch.store_measured(
            valid_queries.frame.join(
                completed_ids.withColumnRenamed("query_id", "vec_id"),
                "vec_id",
                "left_anti",
            ),
            rows=count("*"),
        )
        if metrics["rows"]:
            fallback_matches = self._ranked(
                replace(valid_queries, frame=remaining_queries, count=metrics["rows"]),
                k,
                self.projection.shape[1],
            )
            matches = matches.join(completed_ids, "query_id", "left_semi").union(
                fallback_matches
            )
        return matches.drop("distance")

    def recall_of(self, matches: DataFrame, queries: DataFrame, *, k: int = 5) -> float:
        """Return the recall@k of ``matches`` against a brute-force search, or 1 if there are no true neighbours."""
        ground_truth = self._ranked(self._queries(queries), k, radius=None).select(
            "query_id", "vec_id"
        )
        recall = ground_truth.join(matches, ["query_id", "vec_id"], "left").agg(
            avg(col("rank").isNotNull().cast("int"))
        )
        return recall.fillna(1.0).first()[0]

    def _queries(self, queries: DataFrame) -> VectorDataset:
        filtered_queries = queries.filter(is_finite_nonzero("embedding"))
        valid_queries = select_valid_vectors(
            filtered_queries, "embedding", self.scratch, length=self.rows.length
        )
        return replace(
            valid_queries,
            frame=_with_codes(valid_queries.frame, self.centre, self.projection),
        )

    def _ranked(self, queries: VectorDataset, k: int, radius: int | None) -> DataFrame:
        """Return each query's top ``k`` rows within ``radius``, or among all rows if ``radius`` is None."""

        def search(shard: pa.Table, block: pa.Table) -> pa.Table:
            tables = SegmentTables(extract_codes(shard))
            query_codes = extract_codes(block)
            ids = shard["vec_id"].to_numpy()
            vectors, norms = _scale_embeddings(shard["embedding"])
            query_rows = zip(
                block["vec_id"].to_numpy(),
                query_codes,
                tables.split(query_codes),
                *_scale_embeddings(block["embedding"]),
            )
            matches, scores = [], []
            for query_id, code, segment_values, vector, norm in query_rows:
                rows = (
                    np.arange(len(ids))
                    if radius is None
                    else tables.within(code, segment_values, radius)
                )
                rows = rows[ids[rows] != query_id]
                # Unlike a matrix product, this sums every row in the same order, so duplicates get identical scores.
                similarities = np.einsum("ij,j->i", vectors[rows], vector) / (
                    norms[rows] * norm
                )
                top_indices = np.argsort(-similarities, kind="stable")[:k]
                matches.append(rows[top_indices])
                scores.append(similarities[top_indices])
            return build_match_table(
                block,
                shard,
                matches,
                score=scores,
                distance=list(map(tables.distances, query_codes, matches)),
            )

        return top_k_matches(
            search_shards(self.rows, queries, search, _MATCH_SCHEMA), k, desc("score")
        )


def _with_codes(
    rows: DataFrame, centre: np.ndarray, projection: np.ndarray
) -> DataFrame:
    @arrow_udf("array<long>")
    def encode(embeddings: pa.Array) -> pa.Array:
        vectors, norms = _scale_embeddings(embeddings)
        return matrix_to_list_array(
            np.packbits(
                (vectors / norms[:, None] - centre) @ projection > 0, axis=1
            ).view(np.int64)
        )

    return rows.withColumn("code", encode("embedding"))


def build_index(
    vectors: DataFrame, *, bits: int = 64, max_sample: int = 10_000
) -> CodeIndex:
    """Index all rows (``vec_id``, ``embedding``), learning the rotation from at most ``max_sample`` of them.

    Rows with a null id are dropped, as are vectors that are null or zero, contain a null or non-finite component, or
    have an unexpected dimension. Rows are deduplicated by id, keeping the smallest vector. The same rules apply to
    queries. Empty input produces an index that returns no matches.
    """
    if bits < 1 or bits % 64:
        raise ValueError("bits must be a positive multiple of 64")
    scratch = Scratch(vectors.sparkSession, "index")
    with Scratch(vectors.sparkSession, "vectors") as temp_scratch:
        rows = select_valid_vectors(
            vectors.filter(is_finite_nonzero("embedding")), "embedding", temp_scratch
        )
        sample, norms = _scale_embeddings(
            sample_rows(rows.frame, rows.count, max_sample, "vec_id").toArrow()[
                "embedding"
            ]
        )
        centre, projection = learn_rotation(
            (sample / norms[:, None]).reshape(-1, rows.length), bits
        )
        encoded = scratch.store(_with_codes(rows.frame, centre, projection))
    return CodeIndex(replace(rows, frame=encoded), centre, projection, scratch)


def find_nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, *, k: int = 5, recall: float = 0.98
) -> DataFrame:
    """Build an index and search it with a radius calibrated to the target ``recall``. See :meth:`CodeIndex.search`."""
    index = build_index(vectors)
    return index.search(queries, radius=index.radius_for(recall, k=k), k=k)
