"""Shard a table by contiguous ranges of a Hilbert curve over several metadata columns.

The curve preserves locality in every dimension, so each shard has a small bounding box and a filter on any of the
columns can prune most shards. Each column is binned by its exact global ranks, so skewed values spread evenly along
the curve. No shard has to be sorted in a single task.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_
from typing import Any, Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    broadcast,
    col,
    count,
    expr,
    floor,
    from_json,
    get,
    greatest,
    lit,
    monotonically_increasing_id,
    posexplode,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from tillroll.functions.text import named
from tillroll.llm.arrays import to_matrix
from tillroll.llm.columns import unwrap_row, wrap_row
from tillroll.llm.scratch import Scratch
from tillroll.operators.ordering import RangeSlices, slice_by_range
from tillroll.workspace import checkpoint

_INDEX_BITS = 63
_MAX_BITS = 16
# Keep this small because a row may contain an entire document.
_SLICE_ROWS = 50


def hilbert_index(points: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of ``points`` (Skilling, 2004). Coordinates must be below ``2**bits``."""
    axes = points.T.astype(np.int64)
    for level in range(bits - 1, 0, -1):
        low_bits_mask = (1 << level) - 1
        for axis in axes:
            in_upper_half = axis >> level & 1 == 1
            swap_mask = np.where(in_upper_half, 0, (axes[0] ^ axis) & low_bits_mask)
            axes[0] ^= np.where(in_upper_half, low_bits_mask, swap_mask)
            axis ^= swap_mask

    index = np.zeros(len(points), np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            index = index << 1 | (index ^ axis >> level) & 1
    return index


def _quantile_bins(
    df: DataFrame, row_count: int, dimensions: Sequence[str], bits: int
) -> list[Column]:
    """Return one column per dimension that maps each value to one of ``2**bits`` quantile bins by its mid-rank."""
    values = [col("row")[name] for name in dimensions]
    # To fit values of different types in one column, wrap each in a struct with only its dimension's field set.
    keys = [
        struct(
            *(
                when(lit(i == dimension), value).alias(f"value{i}")
                for i, value in enumerate(values)
            )
        )
        for dimension in range(len(values))
    ]
    counts = (
        df.select(posexplode(array(*keys)).alias("dimension", "key"))
        .groupBy("dimension", "key")
        .count()
    )
    slices = slice_by_range(counts, order_by=["key"], group_by=["dimension"])
    quantile_bin = floor(
        (col("through") - col("count") / 2) / max(row_count, 1) * 2**bits
    )
    bin_min_keys = (
        slices.with_running_totals({"through": col("count")})
        .groupBy("dimension", quantile_bin.alias("level"))
        .agg(to_json(F.min("key")).alias("key"))
        .collect()
    )

    def binary_search_bin(dimension: int) -> Column:
        json_bounds = []
        for _, bin_index, key in sorted(
            row for row in bin_min_keys if row["dimension"] == dimension
        ):
            json_bounds += [key] * (bin_index + 1 - len(json_bounds))
        bounds = from_json(
            lit(f"[{','.join(json_bounds)}]"),
            ArrayType(counts.schema["key"].dataType.toNullable()),
        )
        steps = lit([2**bit for bit in reversed(range(bits))])
        return aggregate(
            steps,
            lit(0),
            lambda i, step: when(
                get(bounds, i + step) <= keys[dimension], i + step
            ).otherwise(i),
        )

    return [binary_search_bin(dimension) for dimension in range(len(values))]


def assign_shards(
    df: DataFrame,
    dimensions: Sequence[str],
    *,
    shards: int = 16,
    balance: Literal["rows", "bytes"] = "rows",
    size: str | None = None,
    bits: int = 8,
) -> DataFrame:
    """Add each row's Hilbert index (``curve``), ``shard`` and consecutive zero-based ``slot`` within the shard.

    With ``balance="rows"``, shard row counts differ by at most one. With ``"bytes"``, each shard's sum of the ``size``
    column is within one row's size of the mean; null sizes and sizes below 1 count as 1.

    Nulls sort first in each dimension. Rows with the same Hilbert index, including duplicates, are ordered by content
    hash and may be split across shards, so a hot cell causes no skew. With fewer rows than shards, some shards are
    empty. Empty input returns an empty result.
    """
    if (
        shards < 1
        or not 0 < bits <= _MAX_BITS
        or not 0 < bits * len(dimensions) <= _INDEX_BITS
    ):
        raise ValueError(
            f"need a shard, and 1 to {_MAX_BITS} bits for each dimension, at most {_INDEX_BITS} in all"
        )
    if balance not in ("rows", "bytes") or (balance == "bytes") != (size is not None):
        raise ValueError("balance by rows, or by bytes with the name of a size column")

    @arrow_udf("long")
    def hilbert_udf(bins: pa.Array) -> pa.Array:
        return pa.array(hilbert_index(to_matrix(bins), bits))

    weight = greatest(named(size).cast("long"), lit(1)) if size else lit(1)
    rows = wrap_row(df, weight=weight, contents=xxhash64(struct("*").cast("string")))
    with Scratch(df.sparkSession, "metadata") as metadata_scratch:
        rows, stats = metadata_scratch.store_measured(
            rows.withColumn("serial", monotonically_increasing_id()),
            rows=count("*"),
            weight=F.sum("weight"),
        )
        indexed = rows.withColumn(
            "curve",
            hilbert_udf(array(*_quantile_bins(rows, stats["rows"], dimensions, bits))),
        )
        indexed = Scratch(df.sparkSession, "curve").store(indexed)

    slices = RangeSlices(
        indexed,
        stats["rows"],
        order_by=["curve", "contents", "serial"],
        rows_worth_a_slice=_SLICE_ROWS,
    )
    doubled_midpoint = "CAST(2 * through - weight AS DECIMAL(20, 0))"
    sharded = slices.with_running_totals(
        {"position": lit(1), "through": col("weight")}
    ).withColumn(
        "shard",
        expr(f"INT({doubled_midpoint} * {shards} DIV {2 * (stats['weight'] or 1)})"),
    )
    shard_starts = checkpoint(
        sharded.groupBy("shard").agg(F.min("position").alias("first"))
    )
    with_slots = sharded.join(broadcast(shard_starts), "shard").withColumn(
        "slot", col("position") - col("first")
    )
    return unwrap_row(with_slots, ["curve", "shard", "slot"])


def write_shards(sharded: DataFrame, dimensions: Sequence[str], path: str) -> DataFrame:
    """Write the result of :func:`assign_shards` to a new directory, in slot order, and return its manifest.

    The manifest lists each ``shard``, its row count (``rows``) and each dimension's min and max (``least`` and
    ``greatest``).
    """
    spark = sharded.sparkSession
    sharded.orderBy("shard", "slot").write.partitionBy("shard").parquet(f"{path}/rows")
    sharded.groupBy("shard").agg(
        count("*").alias("rows"),
        struct(*(F.min(named(name)).alias(name) for name in dimensions)).alias("least"),
        struct(*(F.max(named(name)).alias(name) for name in dimensions)).alias(
            "greatest"
        ),
    ).write.parquet(f"{path}/manifest")
    sharded.limit(0).write.parquet(f"{path}/schema")
    return spark.read.parquet(f"{path}/manifest")


def find_overlapping_shards(
    spark: SparkSession, path: str, ranges: Mapping[str, tuple[Any, Any]]
) -> list[int]:
    """Return the ids of shards whose min/max statistics overlap all the inclusive column ``ranges``."""
    overlaps = [
        (col("greatest")[name] >= low) & (col("least")[name] <= high)
        for name, (low, high) in ranges.items()
    ]
    manifest = spark.read.parquet(f"{path}/manifest").filter(
        reduce(and_, overlaps, lit(True))
    )
    return sorted(row["shard"] for row in manifest.select("shard").collect())


def read_shards(
    spark: SparkSession, path: str, ranges: Mapping[str, tuple[Any, Any]]
) -> DataFrame:
    """Read the rows within the inclusive column ``ranges``, pruning shards that do not overlap them."""
    df = spark.read.schema(spark.read.parquet(f"{path}/schema").schema).parquet(
        f"{path}/rows"
    )
    predicates = (
        named(name).between(low, high) for name, (low, high) in ranges.items()
    )
    return df.filter(
        reduce(
            and_,
            predicates,
            col("shard").isin(find_overlapping_shards(spark, path, ranges)),
        )
    )
