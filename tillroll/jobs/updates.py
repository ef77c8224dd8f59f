"""Incrementally update stored tables from the change feed, avoiding a full reload."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    count_if,
    date_from_unix_date,
    lit,
    sort_array,
    struct,
    unix_date,
    when,
)

from tillroll.analyses.measures import amounts_as_doubles, filter_not_null
from tillroll.functions.dates import month_label, month_number
from tillroll.functions.money import as_double, line_sum_or_zero
from tillroll.jobs.ledger import (
    REPLACED,
    append_newer_changes,
    compute_total_deltas,
    ledger_table,
)
from tillroll.operators.changes import (
    CHANGE_ORDER,
    LineKeyFilter,
    sum_totals,
    to_total_deltas,
    is_valid_change,
    is_upsert,
    get_latest_valid_changes,
)
from tillroll.operators.cleaning import with_amounts
from tillroll.operators.ranking import first_per_group
from tillroll.sources.store import Batch, Table
from tillroll.workspace import checkpoint

log = logging.getLogger(__name__)

MONTH = "year_month"


@dataclass(frozen=True)
class AppendResult:
    appended_lines: int
    skipped_messages: int


@dataclass(frozen=True)
class MergeResult:
    """Distinct line id counts and affected month partitions. ``None`` is the partition for rows without a date."""

    inserted_lines: int
    replaced_lines: int
    removed_lines: int
    touched_months: tuple[str | None, ...]
    ignored_messages: int = 0


def _with_month(lines: DataFrame) -> DataFrame:
    return lines.withColumn(MONTH, month_label(month_number("order_date")))


def monthly_table(spark: SparkSession, path: str) -> Table:
    """Return a table of order lines partitioned by order month, as the merge functions require."""
    return Table(spark, path, partition_by=[MONTH])


def write_monthly_table(lines: DataFrame, path: str) -> Table:
    """Overwrite the :func:`monthly_table` at ``path`` with ``lines``."""
    table = monthly_table(lines.sparkSession, path)
    table.replace(_with_month(lines))
    return table


def append_new_lines(table: Table, feed: DataFrame) -> AppendResult:
    """Append the earliest ``new`` message for each line that is not in the table yet. Idempotent."""
    existing = table.read()
    inserts = filter_not_null(feed, "line_id").filter(col("change_kind") == "new")
    first_inserts = first_per_group(
        inserts, group_by=["line_id"], order_by=["received_at", "message_id"]
    )
    candidates = checkpoint(_with_month(first_inserts).select(*existing.columns))
    existing_ids = (
        LineKeyFilter(candidates).among(existing).select("line_id").distinct()
    )
    appended_count = table.append(candidates.join(existing_ids, "line_id", "left_anti"))
    result = AppendResult(appended_count, feed.count() - appended_count)
    log.info("%s: %s", table.path, result)
    return result


def _summarize_merge(old_rows: DataFrame, new_rows: DataFrame) -> MergeResult:
    """Count inserted, replaced and removed lines and collect the affected months in a single pass."""
    is_old = col("leaves")
    has_old = col("left")
    has_new = col("arrived")
    lines_and_months = (
        old_rows.withColumn("leaves", lit(True))
        .unionByName(new_rows.withColumn("leaves", lit(False)))
        .groupingSets([["line_id"], [MONTH]], "line_id", MONTH)
        .agg(bool_or(is_old).alias("left"), bool_or(~is_old).alias("arrived"))
    )
    is_line = col("line_id").isNotNull()
    inserted, replaced, removed, months = lines_and_months.agg(
        count_if(is_line & ~has_old),
        count_if(is_line & has_old & has_new),
        count_if(is_line & ~has_new),
        # Wrap the month in a struct so that collect_list keeps the null month of rows without a date.
        sort_array(collect_list(when(~is_line, struct(MONTH))))[MONTH],
    ).first()
    return MergeResult(inserted, replaced, removed, tuple(months))


def apply_changes(
    table: Table, changes: DataFrame, batch: Batch | None = None
) -> MergeResult:
    """Apply materialized changes, one per line, to a :func:`monthly_table`, rewriting only affected partitions."""
    key_filter = LineKeyFilter(changes)
    existing = table.read()
    upserts = _with_month(changes.filter(is_upsert())).select(*existing.columns)
    result = _summarize_merge(key_filter.among(existing), upserts)
    if months := result.touched_months:
        table.replace_partitions(
            months,
            upserts,
            batch,
            staying=key_filter.apart_from(table.read_partitions(months)),
        )
    return result


def merge_changes(table: Table, feed: DataFrame) -> MergeResult:
    """Apply each line's latest valid change as an upsert or delete covering all of its stored rows. Idempotent."""
    result = apply_changes(table, checkpoint(get_latest_valid_changes(feed)))
    result = replace(result, ignored_messages=feed.filter(~is_valid_change()).count())
    log.info("%s: %s", table.path, result)
    return result


def restate_months(table: Table, feed: DataFrame) -> DataFrame:
    """Merge the feed and return each affected month's line count and sales before and after the merge."""
    version_before = table.version()
    months = merge_changes(table, feed).touched_months
    before = table.read_partitions(months, version_before).withColumn(
        "state", lit("before")
    )
    after = table.read_partitions(months).withColumn("state", lit("after"))
    state_conditions = {state: col("state") == state for state in ("before", "after")}
    return (
        with_amounts(before.unionByName(after))
        .groupBy(MONTH)
        .agg(
            *(
                count_if(condition).alias(f"lines_{state}")
                for state, condition in state_conditions.items()
            ),
            *(
                as_double(line_sum_or_zero(when(condition, col("sale_price")))).alias(
                    f"sales_{state}"
                )
                for state, condition in state_conditions.items()
            ),
        )
    )


def split_by_arrival_day(feed: DataFrame, count: int) -> list[DataFrame]:
    """Split the feed into at most ``count`` batches, each covering a contiguous range of arrival dates."""
    received_at = col("received_at")
    arrival_day = unix_date(received_at.cast("date"))
    min_day, max_day = feed.agg(F.min(arrival_day), F.max(arrival_day)).first()
    if min_day is None:
        return []
    boundaries = sorted(
        {min_day + (max_day + 1 - min_day) * i // count for i in range(count + 1)}
    )

    def arrived_before(epoch_day: int) -> Column:
        return received_at < date_from_unix_date(lit(epoch_day)).cast("timestamp_ntz")

    return [
        feed.filter(arrived_before(end) & ~arrived_before(start))
        for start, end in pairwise(boundaries)
    ]


class IncrementalTotals:
    """Totals grouped by ``keys``, initialized from ``base_lines`` and updated incrementally from the feed.

    Each change retracts its line's prior contribution: the previous change in the ledger or, if there is none,
    the line's rows in ``base_lines``.
    """

    def __init__(
        self,
        base_lines: DataFrame,
        state_dir: str,
        keys: Sequence[str] = ("product_id",),
    ):
        self._base = with_amounts(base_lines)
        self._keys = list(keys)
        self.table = Table(base_lines.sparkSession, f"{state_dir}/totals")
        self._ledger = ledger_table(base_lines.sparkSession, f"{state_dir}/ledger")
        if not self.table.exists():
            self.table.replace(sum_totals(to_total_deltas(self._base, keys), keys))

    def apply(self, messages: DataFrame) -> None:
        """Apply one batch. Each change is counted once, even if batches overlap, repeat or arrive out of order."""
        # A previous run may have been interrupted between writing the ledger and writing the totals.
        self._follow_ledger()
        tracked_cols = [*self._keys, "sale_price", "profit"]
        projected = with_amounts(messages).select(
            "line_id", *CHANGE_ORDER, "change_kind", *tracked_cols
        )
        append_newer_changes(self._ledger, projected, remember=tracked_cols)
        self._follow_ledger()

    def _follow_ledger(self) -> None:
        """Apply the ledger's latest write to the totals, unless it has already been applied."""
        batch = Batch("ledger", self._ledger.version())
        if not self._ledger.exists() or self.table.has(batch):
            return
        changes = self._ledger.read_last_write()
        superseded = LineKeyFilter(changes.filter(col(REPLACED).isNull())).among(
            self._base
        )
        deltas = compute_total_deltas(changes, self._keys).unionByName(
            to_total_deltas(superseded, self._keys, sign=-1)
        )
        self.table.replace(
            sum_totals(self.table.read().unionByName(deltas), self._keys), batch
        )

    def read(self) -> DataFrame:
        totals = self.table.read().select(
            *self._keys,
            col("lines").alias("total_orders"),
            col("sales").alias("total_revenue"),
            col("profit").alias("total_profit"),
        )
        return amounts_as_doubles(totals)
