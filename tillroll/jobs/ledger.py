"""State that change feed consumers persist between batches.

Messages can arrive arbitrarily late, so no watermark could safely evict streaming state. State is stored in
append-only tables instead, and each batch reads only the relevant partitions.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    lit,
    pmod,
    shiftright,
    struct,
    when,
    xxhash64,
)

from tillroll.functions.dates import month_label, month_number
from tillroll.operators.changes import (
    CHANGE_ORDER,
    DELIVERY_COLUMNS,
    LineKeyFilter,
    to_total_deltas,
    latest_per_line,
    is_upsert,
    get_latest_valid_changes,
)
from tillroll.operators.joins import fits_broadcast, estimate_fixed_width_bytes
from tillroll.sources.store import Batch, Table
from tillroll.workspace import checkpoint_with_metrics

REPLACED = "replaced"
CHANGE_MONTH = "change_month"

_ID_RANGE = "id_range"
# Ranges of 2**26 line ids are assigned to partitions round-robin, which caps the partition count for sparse ids.
_RANGE_BITS, _RANGE_FOLDERS = 26, 1024


def ledger_table(spark: SparkSession, path: str) -> Table:
    """Return the table for :func:`append_newer_changes`, partitioned by line id range."""
    return Table(spark, path, partition_by=[_ID_RANGE])


def append_newer_changes(
    ledger: Table,
    messages: DataFrame,
    batch: Batch | None = None,
    *,
    remember: Sequence[str] = (),
) -> DataFrame:
    """Append and return each line's latest valid change in the batch, if it is newer than the ledger's.

    The ``replaced`` struct holds the kind and ``remember`` columns of the superseded change, or null for a line's
    first change. Replaying a committed batch, e.g. after a restart, returns the same rows.
    """
    if not ledger.has(batch):
        id_range = pmod(shiftright("line_id", _RANGE_BITS), lit(_RANGE_FOLDERS))
        latest = get_latest_valid_changes(messages).withColumn(_ID_RANGE, id_range)
        change_summary = struct(*CHANGE_ORDER, "change_kind", *remember)
        if ledger.exists():
            latest, metrics = checkpoint_with_metrics(
                latest, ranges=collect_set(_ID_RANGE)
            )
            history = LineKeyFilter(latest).among(
                ledger.read_partitions(metrics["ranges"])
            )
            previous = latest_per_line(history).select(
                "line_id", change_summary.alias(REPLACED)
            )
            is_newer = struct(*CHANGE_ORDER) > struct(
                *(f"{REPLACED}.{name}" for name in CHANGE_ORDER)
            )
            new_changes = latest.join(previous, "line_id", "left").filter(
                col(REPLACED).isNull() | is_newer
            )
        else:
            new_changes = latest.withColumn(REPLACED, when(lit(False), change_summary))
        ledger.append(new_changes, batch)
    return ledger.read_last_write().drop(_ID_RANGE)


def compute_total_deltas(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute signed deltas from ledger changes, adding each new line version and retracting the one it replaces."""
    replaced = changes.select(f"{REPLACED}.*").filter(is_upsert())
    return to_total_deltas(changes.filter(is_upsert()), keys).unionByName(
        to_total_deltas(replaced, keys, sign=-1)
    )


def change_log(spark: SparkSession, path: str) -> Table:
    """Return the table for :func:`append_unseen_changes`, partitioned by change month."""
    return Table(spark, path, partition_by=[CHANGE_MONTH])


def append_unseen_changes(
    change_log: Table, messages: DataFrame, batch: Batch
) -> DataFrame:
    """Deduplicate the batch, then append and return the changes that are not in the log yet.

    Messages are duplicates if they differ only in their delivery columns, so duplicates share ``line_id`` and
    ``changed_at``. Only the log partitions for the batch's months are read and, unless the batch is too large to
    broadcast, only log rows that match it on those two columns are shuffled.
    """
    if not change_log.has(batch):
        changes = messages.drop(*DELIVERY_COLUMNS).distinct()
        dedup_key = struct(*changes.columns)
        changes = changes.withColumn(
            CHANGE_MONTH, coalesce(month_label(month_number("changed_at")), lit("none"))
        )
        if change_log.exists():
            changes, metrics = checkpoint_with_metrics(
                changes, rows=count("*"), months=collect_set(CHANGE_MONTH)
            )
            logged = change_log.read_partitions(metrics["months"])
            if fits_broadcast(estimate_fixed_width_bytes(metrics["rows"], columns=1)):
                key_hash = xxhash64("line_id", "changed_at")
                logged = logged.join(
                    broadcast(changes.select(key_hash.alias("at"))),
                    key_hash == col("at"),
                    "semi",
                )
            changes = changes.join(
                logged.select(dedup_key.alias("logged")),
                dedup_key == col("logged"),
                "anti",
            )
        change_log.append(changes, batch)
    return change_log.read_last_write()
