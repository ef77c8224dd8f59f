"""Pack document pieces into training sequences with little padding.

Spark computes a histogram of piece lengths, which ``packing_plan`` uses to choose the lengths to pack together. Each
piece's sequence and offset are then derived from its row number among pieces of the same length. A document that
fits in one sequence is never split.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    rpad,
    sort_array,
    struct,
)

from tillroll.llm.columns import unwrap_row, wrap_row
from tillroll.llm.packing_plan import Pattern, plan_sequences
from tillroll.llm.scratch import Scratch
from tillroll.llm.tokens import ID_TYPE, tokenize_into_chunks
from tillroll.operators.ordering import RangeSlices

# Kept small because a single piece can hold a full window of token ids.
_SLICE_ROWS = 50
_RUN_COLUMNS = (
    "length",
    "first_number",
    "end_number",
    "per_sequence",
    "first_sequence",
    "first_offset",
)


def _runs(patterns: list[Pattern]) -> pa.Table:
    """Return one row per pattern and length, with its range of piece numbers and its first sequence and offset."""
    runs, assigned_counts, first_sequence = [], {}, 0
    for pattern in patterns:
        offset = 0
        for length, count in pattern.pieces.items():
            first_number = assigned_counts.get(length, 0)
            assigned_counts[length] = first_number + count * pattern.repeats
            runs.append(
                dict(
                    zip(
                        _RUN_COLUMNS,
                        (
                            length,
                            first_number,
                            assigned_counts[length],
                            count,
                            first_sequence,
                            offset,
                        ),
                    )
                )
            )
            offset += length * count
        first_sequence += pattern.repeats
    return pa.Table.from_pylist(
        runs, pa.schema((name, pa.int64()) for name in _RUN_COLUMNS)
    )


def assign_pieces_to_sequences(
    pieces: DataFrame, *, window: int = 2048, depth: int = 3
) -> DataFrame:
    """Add a ``sequence_id`` and an ``offset``, both without gaps, to each piece (``doc_id``, ``start``, ``length``).

    A least-squares solver combines up to ``depth`` lengths per sequence. Pieces left over after rounding are packed
    greedily with no depth limit. Pieces of equal length are assigned in document order, and duplicate rows and rows
    with a null id are assigned normally. Lengths that are null, non-positive or greater than ``window`` raise an
    error. Empty input returns no rows.
    """
    rows = wrap_row(
        pieces,
        length=col("length").cast("long"),
        doc_id=col("doc_id"),
        start=col("start"),
    )
    rows = Scratch(pieces.sparkSession, "pieces").store(
        rows.withColumn("serial", monotonically_increasing_id())
    )
    histogram = dict(rows.groupBy("length").count().collect())
    # Small enough to broadcast: a few rows per length up to the window size, regardless of the number of pieces.
    runs = pieces.sparkSession.createDataFrame(
        _runs(plan_sequences(histogram, window, depth))
    )

    sort_keys = ["doc_id", "start", "serial"]
    num_pieces = sum(histogram.values())
    slices = RangeSlices(
        rows,
        num_pieces,
        order_by=sort_keys,
        group_by=["length"],
        rows_worth_a_slice=_SLICE_ROWS,
    )
    assigned_pieces = (
        slices.with_running_totals({"through": lit(1)})
        .join(broadcast(runs), "length")
        .filter("through > first_number AND through <= end_number")
        .withColumn("earlier", expr("through - first_number - 1"))
        .withColumn("sequence_id", expr("first_sequence + earlier DIV per_sequence"))
        .withColumn("offset", expr("first_offset + earlier % per_sequence * length"))
    )
    return unwrap_row(assigned_pieces, ["sequence_id", "offset"])


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    *,
    end_id: int,
    pad_id: int = 0,
    window: int = 2048
) -> DataFrame:
    """Pack documents into training sequences, using each token once. See ``tokenize_into_chunks`` for edge cases.

    Each sequence has a ``sequence_id``, ``n_tokens`` before padding, and ``ids``, which holds ``window`` token ids as
    little-endian uint32. ``doc_ids``, ``starts`` and ``lengths`` describe its pieces in order, for attention masks.
    """
    pieces = assign_pieces_to_sequences(
        tokenize_into_chunks(docs, tokenizer_path, end_id=end_id, window=window),
        window=window,
    )
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "start", "length", "ids"))
    )
    token_ids = aggregate("pieces.ids", lit(b""), lambda acc, piece: concat(acc, piece))
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .withColumn("ids", token_ids)
        .select(
            "sequence_id",
            (octet_length("ids") / ID_TYPE.itemsize).cast("long").alias("n_tokens"),
            rpad(
                "ids",
                window * ID_TYPE.itemsize,
                lit(pad_id.to_bytes(ID_TYPE.itemsize, "little")),
            ).alias("ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.start").alias("starts"),
            col("pieces.length").alias("lengths"),
        )
    )
