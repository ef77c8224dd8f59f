"""Hilbert curve sharding produces balanced shards and enables data skipping."""

import random
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest

from tests.llm import corpus
from tillroll.llm import sharding


def validate_and_group_shards(sharded_df) -> dict[int, list]:
    """Group rows by shard, asserting that slots are contiguous and in Hilbert curve order."""
    rows = sorted(sharded_df.collect(), key=lambda row: (row["shard"], row["slot"]))
    shards = defaultdict(list)
    assert [row["curve"] for row in rows] == sorted(row["curve"] for row in rows)
    for row in rows:
        assert row["slot"] == len(shards[row["shard"]])
        shards[row["shard"]].append(row)
    return shards


@pytest.mark.parametrize("dimensions, bits", [(1, 4), (2, 1), (2, 5), (3, 3), (4, 2)])
def test_hilbert_index_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    index = sharding.hilbert_index(cells, bits)
    assert sorted(index) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(index)], axis=0)).sum(axis=1) == 1).all()


def test_filter_on_any_skewed_dimension_prunes_most_shards(spark, tmp_path):
    rng = random.Random(0)
    rows = [
        (rng.paretovariate(0.5), f"site{rng.randrange(1000):03d}") for _ in range(4003)
    ]
    df = spark.createDataFrame(rows, "size double, site string")
    sharded_df = sharding.assign_shards(df, ["size", "site"], shards=64)
    assert {
        len(shard_rows) for shard_rows in validate_and_group_shards(sharded_df).values()
    } == {62, 63}

    output_dir = str(tmp_path / "shards")
    assert sharding.write_shards(sharded_df, ["size", "site"], output_dir).count() == 64
    size_filter = {"size": (1.0, 1.2)}
    site_filter = {"site": ("site000", "site099")}
    assert all(
        len(sharding.find_overlapping_shards(spark, output_dir, bounds)) <= 16
        for bounds in (size_filter, site_filter)
    )
    filtered_df = sharding.read_shards(
        spark, output_dir, size_filter | site_filter
    ).select("size", "site")
    assert sorted(map(tuple, filtered_df.collect())) == sorted(
        row for row in rows if row[0] <= 1.2 and row[1] <= "site099"
    )


def test_shards_are_balanced_by_bytes_when_a_third_of_rows_are_identical(spark):
    rows = [(i % 7, i % 90 + 1) if i % 3 else (0, 50) for i in range(3000)]
    df = spark.createDataFrame(rows, "kind int, size int")
    shards = validate_and_group_shards(
        sharding.assign_shards(df, ["kind", "size"], balance="bytes", size="size")
    )
    mean_bytes = sum(size for _, size in rows) / 16
    assert len(shards) == 16 and all(
        abs(sum(row["size"] for row in shard_rows) - mean_bytes) <= 90
        for shard_rows in shards.values()
    )


def test_handles_edge_case_rows(spark):
    docs_df = corpus.with_conflicting_columns(
        corpus.create_documents_df(spark, corpus.edge_case_rows())
    )
    sharded_df = sharding.assign_shards(
        docs_df, ["lang", "source", "n_chars", "a.b"], shards=20
    )
    shards = validate_and_group_shards(sharded_df).values()
    assert {len(shard_rows) for shard_rows in shards} == {1}
    assert Counter((row["doc_id"], row["text"]) for (row,) in shards) == Counter(
        corpus.edge_case_rows()
    )
    corpus.assert_input_columns_preserved(sharded_df, ["shard"])


def test_rejects_too_many_index_bits(spark):
    with pytest.raises(ValueError, match="bits"):
        sharding.assign_shards(spark.range(1), ["id"] * 8)
