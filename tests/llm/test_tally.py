"""Tests for corpus-wide counts of hashed keys, shuffled to their buckets directly or through relay stages."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tillroll.llm import tally
from tillroll.llm.scratch import Scratch

NUM_BLOCKS = 54
NUM_BUCKETS = 27


def _generate_blocks() -> list[list[int]]:
    """Generate each block's keys: a hot key, keys shared by a few blocks, and unique keys. The last block is empty."""
    rng = random.Random(5)
    hot_key, *shared_keys = (rng.getrandbits(64) for _ in range(400))
    blocks = [
        [hot_key, *rng.choices(shared_keys, k=12), rng.getrandbits(64)]
        for _ in range(NUM_BLOCKS - 2)
    ]
    return [
        *(rng.sample(keys, len(keys)) for keys in blocks),
        [0, 2**64 - 1, 2**64 - 1],
        [],
    ]


def _compute_counts(spark, blocks: list[list[int]]) -> set[tuple]:
    """Return the total and marked counts each block receives for its keys. Every second key in a block is marked."""

    def extract_keys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        keys = np.array([int(key) for key in texts[0].as_py().split()], np.uint64)
        return keys[::2], keys[1::2]

    def look_up_counts(
        block: pa.Table, shared_counts: tally.SharedKeyCounts
    ) -> pa.Table:
        keys = np.concatenate(extract_keys(block["text"]))
        total_counts, marked_counts = shared_counts.counts(keys)
        block_ids = np.full(len(keys), block["block"][0].as_py())
        return pa.table(
            {
                "block": block_ids,
                "key": keys.view(np.int64),
                "all": total_counts,
                "marked": marked_counts,
            }
        )

    texts_df = spark.createDataFrame(
        enumerate(" ".join(map(str, keys)) for keys in blocks),
        "block long, text string",
    )
    schema = "block long, key long, all long, marked long"
    expected_keys = (NUM_BUCKETS - 1) * tally.BUCKET_KEYS
    with Scratch(spark, "tally") as scratch:
        counts_df = tally.map_blocks_with_shared_keys(
            texts_df,
            extract_keys,
            look_up_counts,
            schema,
            expected_keys=expected_keys,
            scratch=scratch,
        )
        return {
            (block_id, key % 2**64, count, marked_count)
            for block_id, key, count, marked_count in counts_df.collect()
        }


def _expected_counts(blocks: list[list[int]]) -> set[tuple]:
    total_counts = Counter(key for keys in blocks for key in keys)
    marked_counts = Counter(key for keys in blocks for key in keys[::2])
    shared_counts = {
        key: (total_counts[key], marked_counts[key])
        for key in marked_counts
        if total_counts[key] > 1
    }
    return {
        (block_id, key, *shared_counts.get(key, (0, 0)))
        for block_id, keys in enumerate(blocks)
        for key in keys
    }


@pytest.mark.parametrize(
    ("fan_out", "most_parcels"), [(27, NUM_BLOCKS), (6, 6), (3, 3)]
)
def test_relay_stages_preserve_counts_and_limit_hot_key_skew(
    spark, monkeypatch, fan_out, most_parcels
):
    original_answer = tally._answer

    def answer_with_size_check(messages: pa.Table) -> pa.Table:
        assert len(messages) <= most_parcels
        return original_answer(messages)

    monkeypatch.setattr(tally, "FAN_OUT", fan_out)
    monkeypatch.setattr(tally, "_answer", answer_with_size_check)
    assert _compute_counts(spark, _generate_blocks()) == _expected_counts(
        _generate_blocks()
    )


@pytest.mark.parametrize("blocks", [[], [[1], [2**63]]])
def test_relay_stages_handle_input_without_shared_keys(spark, monkeypatch, blocks):
    monkeypatch.setattr(tally, "FAN_OUT", 6)
    assert _compute_counts(spark, blocks) == _expected_counts(blocks)


@pytest.mark.parametrize(
    ("keys", "hops"), [(0, 1), (1e10, 1), (1e11, 2), (3e13, 2), (1e15, 3)]
)
def test_plans_enough_buckets_with_bounded_fan_out(keys, hops):
    bucket_counts = tally._plan_bucket_counts(keys)
    assert len(bucket_counts) == hops and bucket_counts[-1] * tally.BUCKET_KEYS > keys
    assert all(
        after % before == 0 and after // before <= tally.FAN_OUT
        for before, after in zip([1, *bucket_counts], bucket_counts)
    )
