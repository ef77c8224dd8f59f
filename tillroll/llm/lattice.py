"""Find the best subword segmentation of each word using only DataFrame operations.

Each path through a word's lattice has a ``cost`` and the sorted ``merges`` of its pieces. The best path minimises
``(cost, merges)``. Unigram models rank paths by cost, a negative log probability. BPE models have no costs and always
apply the earliest available merge, which gives exactly the path whose sorted merges are lexicographically smallest.
A single Viterbi pass therefore handles both. Single characters have zero cost and need no edge.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_remove,
    array_repeat,
    array_union,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    element_at,
    explode,
    get,
    least,
    left,
    length,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
)

from tillroll.llm.piece_model import PLACES

# Terminates every merge list, so that when one list is a prefix of another, the longer one sorts first.
_NO_MERGE_SENTINEL = 2**62


def _build_edges(words: DataFrame, piece_table: pa.Table) -> DataFrame:
    """Return a lattice edge for each substring ``[start, end)`` of a word that matches a vocabulary piece.

    At each position, only length 2 and the lengths of pieces with the same three-character prefix are checked.
    """
    pieces = words.sparkSession.createDataFrame(piece_table)
    lengths_by_prefix = pieces.groupBy(left("piece", lit(3)).alias("beginning")).agg(
        array_union(lit([2]), collect_set(length("piece"))).alias("lengths")
    )
    return (
        words.withColumn("size", length("word"))
        .filter("size > 1")
        .withColumn("start", explode(sequence(lit(0), col("size") - 2)))
        .withColumn("beginning", substring("word", col("start") + 1, 3))
        .join(broadcast(lengths_by_prefix), "beginning", "left")
        .withColumn("length", explode(coalesce("lengths", lit([2]))))
        .filter("start + length <= size")
        .withColumn("piece", substring("word", col("start") + 1, "length"))
        .join(broadcast(pieces), "piece")
        .select(
            *words.columns,
            (col("start") + col("length")).alias("end"),
            "start",
            "cost",
            "merges"
        )
    )


def _relax_edge(best: Column, edge: Column) -> Column:
    """Update ``best``, the best known path to each position, with ``edge``. Edges must be sorted by ``end``.

    Spark evaluates this in interpreted mode for every edge, and appending is much faster than concatenating.
    """
    prefix_path = get(best, least(edge["start"], size(best) - 1))
    current_path = get(best, size(best) - 1)
    merges = aggregate(
        edge["merges"],
        prefix_path["merges"],
        lambda acc, merge: array_append(acc, merge + edge["start"]),
    )
    candidate_path = struct(
        (prefix_path["cost"] + edge["cost"]).alias("cost"),
        sort_array(merges).alias("merges"),
    )
    preceding_paths = (
        when(edge["end"] == size(best), best)
        .when(edge["end"] < size(best), F.slice(best, 1, edge["end"]))
        .otherwise(concat(best, array_repeat(current_path, edge["end"] - size(best))))
    )
    return array_append(preceding_paths, least(current_path, candidate_path))


def find_best_paths(words: DataFrame, pieces: pa.Table) -> DataFrame:
    """Add ``inside``, the positions interior to the best path's pieces, to each distinct ``word`` containing a piece.

    The piece table is bounded by the vocabulary size and is broadcast. No shuffle is needed if the input is already
    partitioned by word.
    """
    edges_by_word = _build_edges(words, pieces).groupBy(*words.columns)
    lattices = edges_by_word.agg(
        sort_array(collect_list(struct("end", "start", "cost", "merges"))).alias(
            "edges"
        )
    )
    initial_paths = array(
        struct(lit(0.0).alias("cost"), array(lit(_NO_MERGE_SENTINEL)).alias("merges"))
    )
    initial_paths = initial_paths.cast(
        "array<struct<cost: double, merges: array<long>>>"
    )
    merges = aggregate(
        "edges", initial_paths, _relax_edge, lambda best: element_at(best, -1)["merges"]
    )
    merge_positions = transform(
        array_remove(merges, _NO_MERGE_SENTINEL),
        lambda merge: (merge % PLACES).cast("short"),
    )
    return lattices.select(*words.columns, merge_positions.alias("inside"))
