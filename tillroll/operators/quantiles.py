"""Exact quantiles and n-tiles that never sort a whole group in one task.

Both reduce to finding a few rows at given positions in the sort order, which
:meth:`~tillroll.operators.ordering.RangeSlices.rows_at` does by sorting only the slices that contain them.
"""

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    collect_list,
    explode,
    expr,
    floor,
    get,
    greatest,
    least,
    lit,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import DecimalType

from tillroll.operators.ordering import RangeSlices, slice_by_range, sort_key
from tillroll.workspace import checkpoint_counted, checkpoint_with_metrics

# Up to this many top rows are ranked by counting; above it, computing the tile boundaries is cheaper.
_SMALL_TOP_N_THRESHOLD = 64


def exact_quantiles(
    histogram_df: DataFrame,
    probabilities: Mapping[str, float],
    *,
    value: str,
    weight: str,
    group_by: Sequence[str],
    beside: Sequence[Column] = (),
) -> DataFrame:
    """Return one row per group with each named quantile, linearly interpolated, plus any aggregates in ``beside``.

    ``histogram_df`` has one row per group and non-null ``value``, with its frequency in ``weight``.
    """
    decimal_probs = [Decimal(str(float(prob))) for prob in probabilities.values()]

    def get_bounding_positions(group_size: Column) -> list[Column]:
        lower_positions = [
            floor((group_size - 1) * lit(prob)).cast("bigint") + 1
            for prob in decimal_probs
        ]
        return [
            least(pos + offset, group_size)
            for pos in lower_positions
            for offset in (0, 1)
        ]

    def interpolate(index: int, prob: Decimal) -> Column:
        lower, upper = (
            F.max(when(col("which_position") == 2 * index + offset, col(value)))
            for offset in (0, 1)
        )
        scale = -prob.as_tuple().exponent
        fraction = ((F.max("group_size") - 1) * lit(prob) % 1).cast(
            DecimalType(scale, scale)
        )
        return lower + (upper - lower) * fraction

    slices = slice_by_range(histogram_df, order_by=[value], group_by=group_by)
    quantiles = [
        interpolate(index, decimal_probs[index]).alias(name)
        for index, name in enumerate(probabilities)
    ]
    quantiles_df = (
        slices.rows_at(get_bounding_positions, col(weight))
        .groupBy(*group_by)
        .agg(*quantiles)
    )
    if not beside:
        return quantiles_df
    # A struct join key makes the join null-safe.
    join_key = sort_key(*group_by).alias("_group")
    aggregates_df = slices.stored.groupBy(*group_by).agg(*beside).select("*", join_key)
    return aggregates_df.join(
        quantiles_df.select(join_key, *probabilities), "_group"
    ).drop("_group")


def _tile_ends(row_count: Column, tiles: int) -> list[Column]:
    """Return the position of each tile's last row. Sizes differ by at most one, with larger tiles first."""
    if tiles < 1:
        raise ValueError(f"the number of tiles must be at least 1, not {tiles}")
    base_size = call_function("div", row_count, lit(tiles))
    remainder = row_count % tiles
    return [
        base_size * tile + least(remainder, lit(tile)) for tile in range(1, tiles + 1)
    ]


def _tile_for_key(key: Column, upper_bounds: Sequence[Column]) -> Column:
    """Return the 1-based tile number for ``key``, given each tile's inclusive upper bound."""
    candidate_tiles = (
        when(bound < key, tile + 1) for tile, bound in enumerate(upper_bounds, start=1)
    )
    return greatest(lit(1), *candidate_tiles).cast("bigint")


def weighted_ntile(
    histogram_df: DataFrame,
    tile_col: str,
    *,
    weight: str,
    order_by: Sequence[Column | str],
    tiles: int,
) -> DataFrame:
    """Compute ``ntile(tiles)`` for rows with frequency ``weight``, splitting rows that span a tile boundary."""
    checkpointed_df, metrics = checkpoint_with_metrics(
        histogram_df, rows=F.count("*"), size=F.sum(weight)
    )
    bounds = _tile_ends(lit(metrics["size"] or 0), tiles)
    cumulative_df = RangeSlices(
        checkpointed_df, metrics["rows"], order_by=order_by
    ).with_running_totals({"_through": col(weight)})

    row_start = col("_through") - col(weight)
    row_end = col("_through")
    tile_start, tile_end = (
        get(array(*bounds), col(tile_col).cast("int") - offset) for offset in (2, 1)
    )
    return (
        cumulative_df.withColumn(
            tile_col,
            explode(
                sequence(
                    _tile_for_key(row_start + 1, bounds), _tile_for_key(row_end, bounds)
                )
            ),
        )
        .withColumn(weight, least(row_end, tile_end) - greatest(row_start, tile_start))
        .drop("_through")
    )


def with_ntiles(df: DataFrame, keys: Mapping[str, Column], tiles: int) -> DataFrame:
    """Add a global ``ntile(tiles)`` column for each named ``sort_key``, which must be unique.

    Only the tile boundary keys are computed, for all orderings at once; each row is then compared with them
    without a shuffle. A row whose entire key is null is excluded from the ranking and gets null.
    """
    checkpointed_df, row_count = checkpoint_counted(df)
    names = list(keys)
    stacked_df = (
        checkpointed_df.withColumn("ordering", explode(lit(list(range(len(names))))))
        .select(
            "ordering",
            *(
                when(col("ordering") == i, keys[name]).alias(name)
                for i, name in enumerate(names)
            ),
        )
        .dropna(how="all", subset=names)
    )
    slices = RangeSlices(
        stacked_df, row_count * len(names), order_by=names, group_by=["ordering"]
    )
    boundaries_df = slices.rows_at(
        lambda group_size: _tile_ends(group_size, tiles), lit(1)
    )
    # One key per tile and ordering.
    boundary_keys = boundaries_df.agg(
        struct(*(sort_array(collect_list(name)).alias(name) for name in names))
    ).scalar()

    def assign_tile(name: str) -> Column:
        bounds = [get(f"_last_keys.{name}", i) for i in range(tiles)]
        return when(keys[name].isNotNull(), _tile_for_key(keys[name], bounds)).alias(
            name
        )

    return checkpointed_df.withColumn("_last_keys", boundary_keys).select(
        *df.columns, *map(assign_tile, names)
    )


def top_n_with_ntiles(
    df: DataFrame,
    keys: Mapping[str, Column],
    tiles: int,
    *,
    order_by: Sequence[Column | str],
    count: int,
) -> DataFrame:
    """Return the first ``count`` rows of :func:`with_ntiles` in the given order. Keys must be non-null.

    A row's tile depends on how many rows precede it. For a small ``count``, a single pass counts those without
    a full sort or shuffle.
    """
    if count > _SMALL_TOP_N_THRESHOLD:
        return with_ntiles(df, keys, tiles).orderBy(*order_by).limit(count)
    checkpointed_df, row_count = checkpoint_counted(df)
    keyed_df = checkpointed_df.withColumns(dict(keys))
    top_rows = (
        keyed_df.orderBy(*order_by)
        .limit(count)
        .agg(sort_array(collect_list(struct("*"))))
        .scalar()
    )
    positions_df = (
        keyed_df.withColumn("_leaders", top_rows)
        .select(*keys, posexplode("_leaders").alias("_at", "_leader"))
        .groupBy("_at")
        .agg(*(expr(f"count_if({name} <= _leader.{name}) AS {name}") for name in keys))
        .withColumn("_leader", get(top_rows, "_at"))
    )
    bounds = _tile_ends(lit(row_count), tiles)
    scored_df = positions_df.select(
        *(f"_leader.{name}" for name in df.columns),
        *(_tile_for_key(col(name), bounds).alias(name) for name in keys),
    )
    return scored_df.orderBy(*order_by).limit(count)
