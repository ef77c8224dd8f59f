"""Join utilities that check size before broadcasting and avoid data skew from hot keys."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    lit,
    map_entries,
    octet_length,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from tillroll.functions.money import zero_if_null, sum_or_zero
from tillroll.workspace import checkpoint_with_metrics

# Maximum size of the broadcast side of a join.
BROADCAST_BYTES = 32 * 2**20
# A key is hot if it accounts for more than 1 / HOT_KEYS of the rows, so there are always fewer hot keys than this.
HOT_KEYS = 20_000
_FIELD_BYTES = 16


def estimate_fixed_width_bytes(rows: int, columns: int) -> int:
    """Estimate the size in bytes of rows that have only fixed-width columns."""
    return rows * (columns + 1) * _FIELD_BYTES


def _estimate_value_bytes(value: Column, kind: DataType) -> Column | int:
    """Recursively estimate a value's size in bytes. Return a plain ``int`` for fixed-width types."""
    if isinstance(kind, StringType | BinaryType):
        return zero_if_null(octet_length(value).cast("long")) + _FIELD_BYTES
    if isinstance(kind, StructType):
        return sum(
            (
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in kind
            ),
            _FIELD_BYTES,
        )
    if isinstance(kind, MapType):
        entry_type = StructType().add("key", kind.keyType).add("value", kind.valueType)
        return _estimate_value_bytes(map_entries(value), ArrayType(entry_type))
    if isinstance(kind, ArrayType):
        zero = lit(0).cast("long")
        element_bytes = aggregate(
            value, zero, lambda acc, x: acc + _estimate_value_bytes(x, kind.elementType)
        )
        return zero_if_null(element_bytes) + _FIELD_BYTES
    return _FIELD_BYTES


def estimate_size_bytes(frame: DataFrame) -> Column:
    """Return an aggregate expression estimating the in-memory bytes of ``frame``; 0 only if it is empty."""
    field_sizes = (
        _estimate_value_bytes(frame[field.name], field.dataType)
        for field in frame.schema
    )
    return sum_or_zero(lit(sum(field_sizes, _FIELD_BYTES)))


def checkpoint_with_size(frame: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint ``frame`` and compute :func:`estimate_size_bytes` in the same pass."""
    checkpointed, metrics = checkpoint_with_metrics(
        frame, size=estimate_size_bytes(frame)
    )
    return checkpointed, metrics["size"]


def fits_broadcast(size: int) -> bool:
    """Return whether ``size`` bytes is within the broadcast threshold."""
    return size <= BROADCAST_BYTES


def broadcast_if_small(frame: DataFrame, size: int) -> DataFrame:
    """Broadcast ``frame`` if ``size``, an upper bound in bytes, fits the threshold; else leave it to a shuffle join."""
    return broadcast(frame) if fits_broadcast(size) else frame


class KeyLookup:
    """A lookup table with one row per key for skew-aware joins. ``weight`` counts each key's rows on the large side.

    A small lookup table is broadcast in full. Otherwise only the hot keys are broadcast, so their rows are not
    shuffled, and the remaining keys use a shuffle join that no key can skew. Any ``extra_metrics`` are computed
    while the lookup table is checkpointed, and are available in ``measured``.
    """

    def __init__(
        self,
        lookup: DataFrame,
        keys: Sequence[str],
        *,
        weight: str,
        **extra_metrics: Column,
    ):
        self._keys = list(keys)
        self._weight = weight
        self.rows, self.measured = checkpoint_with_metrics(
            lookup,
            size=estimate_size_bytes(lookup),
            weight=F.sum(weight),
            **extra_metrics,
        )

    def join_to(self, rows: DataFrame, *, keep_unmatched: bool = False) -> DataFrame:
        """Join ``rows`` to the lookup table: a left join if ``keep_unmatched`` is set, otherwise an inner join."""
        how = "left" if keep_unmatched else "inner"
        if fits_broadcast(self.measured["size"]):
            return rows.join(broadcast(self.rows), self._keys, how)
        hot_keys = broadcast(
            self.rows.filter(col(self._weight) > self.measured["weight"] // HOT_KEYS)
        )
        # Null keys never match, but can skew a shuffle as much as a hot key.
        has_null_key = reduce(or_, (col(name).isNull() for name in self._keys))
        broadcast_joined = rows.join(hot_keys, self._keys, how).filter(
            has_null_key | col(self._weight).isNotNull()
        )
        shuffle_joined = (
            rows.filter(~has_null_key)
            .join(hot_keys, self._keys, "left_anti")
            .join(self.rows, self._keys, how)
        )
        return shuffle_joined.unionByName(broadcast_joined)
