"""Exact running totals, lead values and positional lookups within groups too large for one task.

A plain window processes each group, or the whole table if ungrouped, in a single task. This module splits the
sort order into range slices at sampled boundaries, runs windows within each slice, and propagates results across
slices through a summary of at most two rows per slice. The sample only affects load balancing: any boundaries give
the same result. A row's slice depends only on its values, so task retries are deterministic.

All orderings are ascending with nulls first. Rows with equal keys share a slice, so callers either append a
unique identifier to the key or pre-aggregate equal rows into counts.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    exists,
    from_json,
    get,
    lead,
    lit,
    posexplode,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import ArrayType

from tillroll.functions.money import zero_if_null
from tillroll.operators.frames import with_columns_computed_once, shuffle_task_count
from tillroll.workspace import checkpoint_counted

# Caps the size of the sample and the broadcast summaries, regardless of data volume.
MAX_SLICES = 32_768
_MIN_SLICES = 32
_SLICES_PER_TASK = 4
_MIN_ROWS_PER_SLICE = 50_000
_SAMPLES_PER_SLICE = 16

_GROUP, _KEY, _SLICE = "_group", "_key", "_slice"


def sort_key(*parts: Column | str) -> Column:
    """Build a composite sort key: a struct that orders by each part in turn."""
    columns = [col(part) if isinstance(part, str) else part for part in parts] or [
        lit(0)
    ]
    return struct(
        *(column.alias(f"part{index}") for index, column in enumerate(columns))
    )


def descending(column: Column) -> tuple[Column, Column]:
    """Return sort key parts that order a numeric column descending with nulls last."""
    return column.isNull(), -column


def _bisection_depth(max_useful_slices: int, num_tasks: int) -> int:
    """Return the number of bisections that gives each task a few slices without making them too small."""
    num_slices = min(num_tasks * _SLICES_PER_TASK, max_useful_slices, MAX_SLICES)
    return (max(num_slices, _MIN_SLICES) - 1).bit_length()


def _sample_boundaries(
    keys_df: DataFrame, row_count: int, num_slices: int
) -> list[str]:
    """Sample the keys and return the lower bound of each slice as JSON."""
    fraction = min(1.0, num_slices * _SAMPLES_PER_SLICE / max(row_count, 1))
    sorted_keys = sort_array(collect_list(_KEY))
    sample = (
        keys_df.sample(fraction, seed=0)
        .agg(transform(sorted_keys, lambda key: to_json(key)))
        .first()[0]
    )
    return [
        sample[i * len(sample) // num_slices] if sample else "null"
        for i in range(num_slices)
    ]


def _slice_window() -> WindowSpec:
    return Window.partitionBy(_GROUP).orderBy(_SLICE)


def _sum_of_earlier_slices(name: str) -> Column:
    return zero_if_null(
        F.sum(name).over(_slice_window().rowsBetween(Window.unboundedPreceding, -1))
    )


class RangeSlices:
    """Splits ``df``, which has about ``row_count`` rows, into slices by sort key range. See :func:`slice_by_range`.

    ``rows_worth_a_slice`` is the target minimum slice size; lower it for wide rows.
    """

    def __init__(
        self,
        df: DataFrame,
        row_count: int,
        *,
        order_by: Sequence[Column | str],
        group_by: Sequence[str] = (),
        rows_worth_a_slice: int = _MIN_ROWS_PER_SLICE,
    ):
        self.stored = df
        self._within = Window.partitionBy(*group_by, _SLICE).orderBy(*order_by)
        self._so_far = self._within.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )

        depth = _bisection_depth(
            row_count // rows_worth_a_slice, shuffle_task_count(df.sparkSession)
        )
        keyed_df = with_columns_computed_once(
            df, **{_GROUP: sort_key(*group_by)}
        ).withColumn(_KEY, sort_key(_GROUP, *order_by))
        boundaries = _sample_boundaries(keyed_df.select(_KEY), row_count, 2**depth)
        key_type = keyed_df.schema[_KEY].dataType.toNullable()

        def lookup_boundary(keys: Sequence[str]) -> Column:
            return get(
                from_json(lit(f"[{','.join(keys)}]"), ArrayType(key_type)), _SLICE
            )

        # Binary search with one projection per level: projections use codegen, whereas lambdas are interpreted.
        keyed_df = keyed_df.withColumns(
            {_KEY: col(_KEY).cast(key_type), _SLICE: lit(0)}
        )
        for stride in (2**level for level in range(depth, 0, -1)):
            in_upper_half = lookup_boundary(boundaries[stride // 2 :: stride]) <= col(
                _KEY
            )
            keyed_df = keyed_df.withColumn(
                _SLICE, col(_SLICE) * 2 + when(in_upper_half, 1).otherwise(0)
            )

        lower_group, upper_group = (
            lookup_boundary(keys)["part0"] for keys in (boundaries, boundaries[1:])
        )
        self._rows = with_columns_computed_once(
            keyed_df.drop(_KEY), _is_cut=col(_GROUP).isin(lower_group, upper_group)
        )

    def with_running_totals(self, totals: Mapping[str, Column]) -> DataFrame:
        """Add a cumulative sum within the group for each named expression; ``lit(1)`` gives row numbers."""
        joined_df = self._with_carried(
            [F.sum(value).alias(f"_sum_{name}") for name, value in totals.items()],
            {
                f"_earlier_{name}": _sum_of_earlier_slices(f"_sum_{name}")
                for name in totals
            },
        )
        running_totals = [
            (
                zero_if_null(f"_earlier_{name}")
                + zero_if_null(F.sum(value).over(self._so_far))
            ).alias(name)
            for name, value in totals.items()
        ]
        return joined_df.select(*self.stored.columns, *running_totals)

    def with_next_value(self, name: str, value_col: str) -> DataFrame:
        """Add the group's next ``value_col`` (null for the last row). It must be the sort key, unique and non-null."""
        joined_df = self._with_carried(
            [F.min(value_col).alias("_least")],
            {"_next": lead("_least").over(_slice_window())},
        )
        return joined_df.select(
            *self.stored.columns,
            coalesce(lead(value_col).over(self._within), "_next").alias(name),
        )

    def rows_at(
        self, positions: Callable[[Column], Sequence[Column]], weight: Column
    ) -> DataFrame:
        """Return the rows at each group's 1-based ``positions(group_size)``, indexed by ``which_position``.

        Each row represents ``weight`` rows. Slices of a large group that contain none of the positions are pruned
        before the shuffle and sort.
        """

        def covers_position(position: Column, end: Column, length: Column) -> Column:
            return (position > end - length) & (position <= end)

        offset = _sum_of_earlier_slices("_weight")
        slice_weight = col("_weight")
        group_size = F.sum(slice_weight).over(Window.partitionBy(_GROUP))
        has_position = exists(
            array(*positions(group_size)),
            lambda pos: covers_position(pos, offset + slice_weight, slice_weight),
        )
        joined_df = self._with_carried(
            [F.sum(weight).alias("_weight")],
            {"_earlier": offset, "group_size": group_size, "_wanted": has_position},
        )

        full_slice_window = self._within.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        cumulative_df = joined_df.filter(coalesce("_wanted", lit(True))).withColumns(
            {
                "_through": zero_if_null("_earlier") + F.sum(weight).over(self._so_far),
                "group_size": coalesce(
                    "group_size", F.sum(weight).over(full_slice_window)
                ),
            }
        )
        return (
            cumulative_df.select(
                "*",
                posexplode(array(*positions(col("group_size")))).alias(
                    "which_position", "_at"
                ),
            )
            .filter(covers_position(col("_at"), col("_through"), weight))
            .select(*self.stored.columns, "which_position", "group_size")
        )

    def _with_carried(
        self, aggregates: Sequence[Column], cross_slice_cols: Mapping[str, Column]
    ) -> DataFrame:
        """Join values computed across a group's slices to its rows; null for groups not on a slice boundary."""
        # Only the groups at a slice's two boundaries can span slices, so this has at most 2 * MAX_SLICES rows.
        summary_df = (
            self._rows.filter("_is_cut").groupBy(_GROUP, _SLICE).agg(*aggregates)
        )
        summary_df = summary_df.withColumns(dict(cross_slice_cols)).select(
            _GROUP, _SLICE, *cross_slice_cols
        )
        return self._rows.join(broadcast(summary_df), [_GROUP, _SLICE], "left")


def slice_by_range(
    df: DataFrame, *, order_by: Sequence[Column | str], group_by: Sequence[str] = ()
) -> RangeSlices:
    """Checkpoint ``df``, since it is read several times, and split it into range slices."""
    return RangeSlices(*checkpoint_counted(df), order_by=order_by, group_by=group_by)
