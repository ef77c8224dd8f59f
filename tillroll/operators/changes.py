"""Change data capture (CDC): validate and deduplicate change messages, and derive incremental totals.

Each message is a ``new``, ``amend`` or ``cancel`` event and carries the full order line after the change.
Messages can be late, duplicated or out of order, so they are ordered only by ``changed_at``, then ``message_id``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    coalesce,
    col,
    desc,
    lit,
    shiftright,
    when,
)

from tillroll.operators.cleaning import with_amounts
from tillroll.operators.joins import (
    KeyLookup,
    fits_broadcast,
    estimate_fixed_width_bytes,
)
from tillroll.operators.ordering import slice_by_range
from tillroll.operators.ranking import first_per_group

CHANGE_KINDS = ("new", "amend", "cancel")
CHANGE_ORDER = ("changed_at", "message_id")
DELIVERY_COLUMNS = ("message_id", "received_at")
MESSAGE_COLUMNS = (*DELIVERY_COLUMNS, "changed_at", "change_kind")

# A large batch is summarised as id range buckets, using the narrowest width that leaves few enough to broadcast.
_RUN_BITS = range(2, 50, 4)
_MAX_RUNS = 500_000


def is_valid_change() -> Column:
    """Return whether a message has a line id, a change timestamp and a known change kind. Never null."""
    is_known_kind = coalesce(col("change_kind").isin(*CHANGE_KINDS), lit(False))
    return col("line_id").isNotNull() & col("changed_at").isNotNull() & is_known_kind


def is_upsert() -> Column:
    """Return whether a valid change inserts or updates its line."""
    return col("change_kind") != "cancel"


def latest_per_line(changes: DataFrame, *extra_keys: str) -> DataFrame:
    """Return the latest change for each combination of ``line_id`` and any ``extra_keys``."""
    return first_per_group(
        changes,
        group_by=["line_id", *extra_keys],
        order_by=[desc(name) for name in CHANGE_ORDER],
    )


def get_latest_valid_changes(feed: DataFrame) -> DataFrame:
    """Return the latest valid message for each line."""
    return latest_per_line(feed.filter(is_valid_change()))


class LineKeyFilter:
    """Filter a large table by the line ids of a much smaller materialised batch, whose ids must be unique.

    The id range is pushed down to the table scan, which skips the files of older lines. If the batch is small
    enough to broadcast, the table is not shuffled. Otherwise, only rows that share a range bucket with a batch id
    are shuffled, so outlier ids add no cost, and rows with hot keys stay in their partitions.
    """

    def __init__(self, batch: DataFrame):
        row_count, min_id, max_id = batch.agg(
            F.count("*"), F.min("line_id"), F.max("line_id")
        ).first()
        self._ids = batch.select("line_id")
        self._in_range = col("line_id").between(lit(min_id), lit(max_id))
        self._is_small = fits_broadcast(
            estimate_fixed_width_bytes(row_count, columns=1)
        )
        shift = 0
        if not self._is_small:
            buckets = batch.agg(
                *(
                    approx_count_distinct(shiftright("line_id", bits))
                    for bits in _RUN_BITS
                )
            ).first()
            shift = next(
                bits for bits, count in zip(_RUN_BITS, buckets) if count <= _MAX_RUNS
            )
        self._run = shiftright("line_id", shift)
        buckets = batch.select(self._run.alias("_run"))
        self._runs = broadcast(buckets if self._is_small else buckets.distinct())

    def among(self, target: DataFrame) -> DataFrame:
        """Return the target rows whose line id is in the batch (a semi join)."""
        candidates = self._near(target)
        return (
            candidates
            if self._is_small
            else self._marked(candidates).filter("_named").select(target.columns)
        )

    def apart_from(self, target: DataFrame) -> DataFrame:
        """Return the target rows whose line id is null or not in the batch (an anti join)."""
        unmatched = target.join(
            self._runs, self._in_range & (self._run == col("_run")), "left_anti"
        )
        if self._is_small:
            return unmatched
        return unmatched.unionByName(
            self._marked(self._near(target)).filter("NOT _named").select(target.columns)
        )

    def _near(self, target: DataFrame) -> DataFrame:
        return target.filter(self._in_range).join(
            self._runs, self._run == col("_run"), "left_semi"
        )

    def _marked(self, candidates: DataFrame) -> DataFrame:
        """Add a ``_named`` flag indicating whether each row's line id is in the batch."""
        id_counts = candidates.groupBy("line_id").agg(F.count("*").alias("_copies"))
        id_flags = id_counts.join(
            self._ids.withColumn("_named", lit(True)), "line_id", "left"
        ).fillna(False)
        return KeyLookup(id_flags, ["line_id"], weight="_copies").join_to(candidates)


def build_version_history(feed: DataFrame) -> DataFrame:
    """Build each line's SCD Type 2 history, with an exclusive ``valid_to``. A cancellation leaves a gap."""
    detail_columns = [
        "message_id",
        "order_date",
        "product_id",
        "discount",
        "sale_price",
        "profit",
    ]
    changes = with_amounts(feed.filter(is_valid_change())).select(
        "line_id", col("changed_at").alias("valid_from"), "change_kind", *detail_columns
    )
    versions = first_per_group(
        changes, group_by=["line_id", "valid_from"], order_by=[desc("message_id")]
    )
    ordered_versions = slice_by_range(
        versions, group_by=["line_id"], order_by=["valid_from"]
    )
    periods = ordered_versions.with_next_value("valid_to", "valid_from")
    return periods.filter(is_upsert()).select(
        "line_id", "valid_from", "valid_to", *detail_columns
    )


def to_total_deltas(
    lines: DataFrame, keys: Sequence[Column | str], sign: int = 1
) -> DataFrame:
    """Return each line's delta to the totals grouped by ``keys``, or its retraction if ``sign`` is -1.

    Non-null sale prices and profits are also counted. Without these counts, a sum whose values have all been
    retracted would be indistinguishable from a sum of zero.
    """
    return lines.select(
        *keys,
        lit(sign).cast("bigint").alias("lines"),
        (col("sale_price").isNotNull().cast("bigint") * sign).alias("priced_lines"),
        (col("profit").isNotNull().cast("bigint") * sign).alias("costed_lines"),
        (col("sale_price") * sign).cast("decimal(38,6)").alias("sales"),
        (col("profit") * sign).cast("decimal(38,6)").alias("profit"),
    )


def sum_totals(
    totals: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Sum totals by ``keys``. Groups without lines are dropped, and sums without values become null."""
    aggregated = totals.groupBy(*keys).agg(
        *(
            F.sum(name).alias(name)
            for name in ("lines", "priced_lines", "costed_lines")
        ),
        when(F.sum("priced_lines") > 0, F.sum("sales")).alias("sales"),
        when(F.sum("costed_lines") > 0, F.sum("profit")).alias("profit"),
        *extra_aggs,
    )
    return aggregated.filter(col("lines") > 0)
