"""Validation and deduplication of vectors and binary codes for similarity search."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    exists,
    forall,
    lit,
    mode,
    sequence,
    shiftleft,
    size,
    transform,
    when,
)

from tillroll.llm.scratch import Scratch


@dataclass(frozen=True)
class VectorDataset:
    """A materialized ``frame`` of ``count`` rows, each with a unique ``vec_id`` and an array of size ``length``."""

    frame: DataFrame
    count: int
    length: int


def is_finite_nonzero(column: str) -> Column:
    """Return whether all of the vector's components are finite and at least one is nonzero."""
    return forall(column, lambda x: F.abs(x) < float("inf")) & exists(
        column, lambda x: x != 0
    )


def binary_quantize(column: str) -> Column:
    """Quantize a vector to a binary code packed into 64-bit words, setting a bit for each positive component."""

    def pack_word(start: Column) -> Column:
        components = F.slice(column, start, 64)
        zero = lit(0).cast("long")
        return aggregate(
            components,
            zero,
            lambda acc, x: shiftleft(acc, 1).bitwiseOR((x > 0).cast("long")),
        )

    return when(
        is_finite_nonzero(column),
        transform(sequence(lit(1), size(column), lit(64)), pack_word),
    )


def select_valid_vectors(
    df: DataFrame, column: str, scratch: Scratch, *, length: int | None = None
) -> VectorDataset:
    """Select non-empty, null-free arrays of the given ``length``, which defaults to the most common one.

    Rows are deduplicated by ``vec_id``, keeping the minimum array.
    """
    is_complete = forall(column, lambda x: x.isNotNull()) & (size(column) > 0)
    valid_df = df.select(col("vec_id").cast("long"), column).filter(
        col("vec_id").isNotNull() & is_complete
    )
    if length is None:
        length = valid_df.agg(mode(size(column), deterministic=True)).first()[0] or 1
    deduplicated_df = (
        valid_df.filter(size(column) == length)
        .groupBy("vec_id")
        .agg(F.min(column).alias(column))
    )
    stored_df, metrics = scratch.store_measured(deduplicated_df, rows=F.count("*"))
    return VectorDataset(stored_df, metrics["rows"], length)
