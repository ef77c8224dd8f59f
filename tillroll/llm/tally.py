"""Find the hashed keys in each block of texts that occur more than once in the corpus.

Texts have about one key per word, and nearly all keys are unique. One row per key would be several times the size of
the corpus. Instead, each block pre-aggregates its keys and sends them to their buckets as arrays, without positions.
Each bucket sums the counts and replies with the shared keys, and the block recovers their positions by rehashing its
texts. A block emits each key only once, however frequent it is.

The numbers of blocks and buckets both grow with the corpus. In an all-to-all shuffle, the arrays would shrink to
single keys, and a hot key would send one bucket a row from every block. Each sender is therefore limited to
``FAN_OUT`` destinations. If there are more buckets than that, intermediate relays form an aggregation tree: each sums
one key range for one group of senders, forwards the partial sums as a block would, and routes the replies back.
"""

import math
from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillroll.llm.arrays import (
    to_list_array,
    sizes_to_offsets,
    find_run_offsets,
    flatten_lists,
    segment_sums,
)
from tillroll.llm.scratch import Scratch

BUCKET_KEYS = 2**20
FAN_OUT = 2**14

_MESSAGE_SCHEMA = "sender long, bucket long, keys array<long>, counts array<short>, marked array<short>"
# Counts only need to distinguish rare keys from frequent ones, so they can be capped at the int16 maximum.
_MAX_COUNT = 2**15 - 1

KeyExtractor = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


class SharedKeyCounts:
    """Lookup of corpus-wide counts for one sender's shared keys."""

    def __init__(self, answers: pa.Table):
        keys, first_indices = np.unique(
            flatten_lists(answers["keys"]).view(np.uint64), return_index=True
        )
        self._keys = pd.Index(keys)
        self._counts, self._marked = (
            np.append(flatten_lists(answers[name])[first_indices], 0)
            for name in ("counts", "marked")
        )

    def counts(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each key's total and marked occurrence counts. Both are 0 if the key is not shared."""
        indices = self._keys.get_indexer(keys)
        return self._counts[indices], self._marked[indices]


def _build_messages(
    senders: np.ndarray,
    buckets: np.ndarray,
    offsets: np.ndarray,
    keys: np.ndarray,
    *counts: np.ndarray,
) -> pa.RecordBatch:
    flat_arrays = [
        keys.view(np.int64),
        *(np.minimum(column, _MAX_COUNT).astype(np.int16) for column in counts),
    ]
    columns = [
        senders,
        buckets,
        *(to_list_array(values, offsets) for values in flat_arrays),
    ]
    return pa.record_batch(columns, ["sender", "bucket", "keys", "counts", "marked"])


def _partition_keys(
    sender: int, buckets: int, keys: np.ndarray, *counts: np.ndarray
) -> pa.RecordBatch:
    """Partition sorted keys into ``buckets`` equal ranges of the key space, with one message per non-empty bucket."""
    bucket_ids = ((keys >> 32) * buckets >> 32).view(np.int64)
    offsets = find_run_offsets(bucket_ids)
    return _build_messages(
        np.full(len(offsets) - 1, sender),
        bucket_ids[offsets[:-1]],
        offsets,
        keys,
        *counts,
    )


def _count_block(
    block: int, marked: np.ndarray, unmarked: np.ndarray, buckets: int
) -> pa.RecordBatch:
    occurrences = np.sort(np.concatenate([marked, unmarked]))
    run_offsets = find_run_offsets(occurrences)
    keys = occurrences[run_offsets[:-1]]
    counts = np.diff(run_offsets)
    marked_counts = counts - np.bincount(
        np.searchsorted(keys, np.sort(unmarked)), minlength=len(keys)
    )
    return _partition_keys(block, buckets, keys, counts, marked_counts)


def _sum_counts(parcels: pa.Table, key_codes: np.ndarray) -> list[np.ndarray]:
    """Sum the total and marked counts per distinct key, given the factorised code of every key in the messages."""
    return [
        np.bincount(key_codes, flatten_lists(parcels[name]))
        for name in ("counts", "marked")
    ]


def _build_replies(
    parcels: pa.Table, keys: np.ndarray, counts: np.ndarray, marked: np.ndarray
) -> pa.Table:
    """Filter each message to its shared keys and attach their corpus-wide counts."""
    is_shared = (counts > 1) & (marked > 0)
    sizes = segment_sums(
        is_shared, sizes_to_offsets(pc.list_value_length(parcels["keys"]).to_numpy())
    )
    routing_columns = (
        parcels[name].to_numpy()[sizes > 0] for name in ("sender", "bucket")
    )
    return pa.table(
        _build_messages(
            *routing_columns,
            sizes_to_offsets(sizes[sizes > 0]),
            keys[is_shared],
            counts[is_shared],
            marked[is_shared],
        )
    )


def _answer(parcels: pa.Table) -> pa.Table:
    keys = flatten_lists(parcels["keys"])
    key_codes, _ = pd.factorize(keys)
    return _build_replies(
        parcels, keys, *(sums[key_codes] for sums in _sum_counts(parcels, key_codes))
    )


def _relay_replies(parcels: pa.Table, answers: pa.Table) -> pa.Table:
    keys = flatten_lists(parcels["keys"]).view(np.uint64)
    return _build_replies(parcels, keys, *SharedKeyCounts(answers).counts(keys))


def _plan_bucket_counts(expected_keys: float) -> list[int]:
    """Return the bucket count per tree level. Each level evenly splits the previous one; the last fits all keys."""
    num_buckets = int(expected_keys // BUCKET_KEYS) + 1
    depth = next(depth for depth in count(1) if FAN_OUT**depth >= num_buckets)
    fan_out = min(math.ceil(num_buckets ** (1 / depth)), FAN_OUT)
    return [fan_out**level for level in range(1, depth + 1)]


def _exchange_counts(
    parcels: DataFrame, bucket_counts: list[int], scratch: Scratch
) -> DataFrame:
    """Aggregate messages bucketed for the first level of ``bucket_counts`` and return the materialised replies."""
    if len(bucket_counts) == 1:
        return scratch.store(
            parcels.groupBy("bucket").applyInArrow(_answer, _MESSAGE_SCHEMA)
        )

    def aggregate_and_forward(messages: pa.Table) -> pa.Table:
        keys, key_codes = np.unique(
            flatten_lists(messages["keys"]).view(np.uint64), return_inverse=True
        )
        return pa.table(
            _partition_keys(
                messages["relay"][0].as_py(),
                bucket_counts[1],
                keys,
                *_sum_counts(messages, key_codes),
            )
        )

    relays_per_bucket = bucket_counts[-1] // bucket_counts[0]
    with Scratch(parcels.sparkSession, "relays") as relay_scratch:
        relay_id = col("bucket") * relays_per_bucket + col("sender") % relays_per_bucket
        by_relay = relay_scratch.store(parcels.withColumn("relay", relay_id)).groupBy(
            "relay"
        )
        replies = _exchange_counts(
            by_relay.applyInArrow(aggregate_and_forward, _MESSAGE_SCHEMA),
            bucket_counts[1:],
            relay_scratch,
        )
        return scratch.store(
            by_relay.cogroup(replies.groupBy("sender")).applyInArrow(
                _relay_replies, _MESSAGE_SCHEMA
            )
        )


def map_blocks_with_shared_keys(
    texts: DataFrame,
    extract_keys: KeyExtractor,
    map_block: Callable[[pa.Table, SharedKeyCounts], pa.Table],
    schema: str,
    *,
    expected_keys: float,
    scratch: Scratch,
) -> DataFrame:
    """Apply ``map_block`` to each block of the materialised ``texts`` and the counts of that block's shared keys.

    ``extract_keys`` returns the marked and unmarked keys for a batch of texts. A key is shared if it occurs at least
    twice and is marked at least once. ``expected_keys`` only affects the number of buckets and relays, not the counts.
    """
    bucket_counts = _plan_bucket_counts(expected_keys)

    def count_block_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block_ids = batch["block"].to_numpy()
            run_offsets = find_run_offsets(block_ids)
            for start, end in zip(run_offsets, run_offsets[1:]):
                yield _count_block(
                    block_ids[start],
                    *extract_keys(batch["text"][start:end]),
                    bucket_counts[0],
                )

    def map_with_counts(block: pa.Table, answers: pa.Table) -> pa.Table:
        return map_block(block, SharedKeyCounts(answers))

    replies = _exchange_counts(
        texts.select("block", "text").mapInArrow(count_block_keys, _MESSAGE_SCHEMA),
        bucket_counts,
        scratch,
    )
    return (
        texts.groupBy("block")
        .cogroup(replies.groupBy("sender"))
        .applyInArrow(map_with_counts, schema)
    )
