"""Top-N rows per group.

Each filter directly follows its ranking window, which lets Spark apply the limit within every input partition
before the shuffle. A heavily skewed group is therefore never sent to a single task in full.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, pmod, struct, xxhash64

from tillroll.operators.frames import shuffle_task_count
from tillroll.operators.joins import KeyLookup
from tillroll.workspace import checkpoint_counted

# Up to this many candidates are ranked in a single partition, regardless of ties.
_FEW_CANDIDATES = 10_000


def top_ranks_per_group(
    frame: DataFrame,
    rank: str,
    *,
    group_by: Sequence[str],
    member: str,
    greatest: Column,
    ranks: int,
) -> DataFrame:
    """Return rows whose descending dense rank by ``greatest``, added as ``rank``, is at most ``ranks``.

    Nulls rank last. All ties are kept and their number is unbounded, so each group is first salted with a hash of
    ``member`` and filtered per bucket. Only the remaining distinct values are then ranked together.
    """

    def filter_top_ranks(df: DataFrame, *salt_cols: Column) -> DataFrame:
        dense_rank = F.dense_rank().over(
            Window.partitionBy(*group_by, *salt_cols).orderBy(desc("_value"))
        )
        return df.withColumn(rank, dense_rank).filter(col(rank) <= ranks)

    salt = pmod(xxhash64(member), lit(4 * shuffle_task_count(frame.sparkSession)))
    candidates_df, candidate_count = checkpoint_counted(
        filter_top_ranks(frame.withColumn("_value", greatest), salt).drop(rank)
    )
    if candidate_count <= _FEW_CANDIDATES:
        return filter_top_ranks(candidates_df.coalesce(1)).select(
            *frame.columns, col(rank).cast("bigint")
        )
    ranked_values_df = filter_top_ranks(
        candidates_df.groupBy(*group_by, "_value").agg(count("*").alias("_tied"))
    )

    # A struct join key makes the join null-safe.
    join_key = struct(*group_by, "_value").alias("_level")
    rank_lookup = KeyLookup(
        ranked_values_df.select(join_key, rank, "_tied"), ["_level"], weight="_tied"
    )
    return rank_lookup.join_to(candidates_df.select("*", join_key)).select(
        *frame.columns, col(rank).cast("bigint")
    )


def first_per_group(
    frame: DataFrame, *, group_by: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group. ``order_by`` must break all ties for a deterministic result."""
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return (
        frame.withColumn("_row_number", row_number)
        .filter(col("_row_number") == 1)
        .drop("_row_number")
    )
