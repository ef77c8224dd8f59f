"""Exact substring deduplication using a compacted De Bruijn graph of the corpus.

Each n-gram of ``window`` words is an edge from the node for its first ``window - 1`` words to the node for its last
``window - 1`` words.

1. Drop edges that occur once, and record the position (text, word offset) of each remaining occurrence.
2. Anti-join the edges with themselves to find where paths branch, start and end, then compact each non-branching
   path.
3. Merge consecutive paths in a text into one span while their sources are also consecutive. A passage then needs one
   row per occurrence, regardless of its length or how many other texts branch off it.
4. Re-read the words in each span and compare them with those at its source.
   Edges are only hashes, so this check prevents a collision from removing text.
"""

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    asc_nulls_last,
    bit_xor,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    inline,
    lag,
    lead,
    least,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from tillroll.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    find_run_offsets,
    concat_ranges,
    segment_sums,
    iter_text_slices,
)
from tillroll.llm.columns import unwrap_row, with_struct_fields, wrap_row
from tillroll.llm.copies import DistinctTexts, deduplicate_texts, text_digest
from tillroll.llm.scratch import Scratch
from tillroll.llm.tally import SharedKeyCounts, map_blocks_with_shared_keys
from tillroll.llm.words import hash_sequences, split_words
from tillroll.operators.joins import KeyLookup

_BYTES_PER_WORD = 6
_MAX_TEXT_LENGTH = 2**31 - 1


def _hash_edges(texts: pa.Array, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the edge hashes of all texts in order, and the number of edges per text."""
    words = split_words(texts)
    edge_counts = np.maximum(words.counts - window + 1, 0)
    return (
        hash_sequences(
            words.hashes(), concat_ranges(words.bounds[:-1], edge_counts), window
        ),
        edge_counts,
    )


def _contiguous_run_bounds(
    rows: np.ndarray, starts: np.ndarray, lags: np.ndarray
) -> np.ndarray:
    return np.unique(
        np.concatenate(
            [
                find_run_offsets(key)
                for key in (rows, starts - np.arange(len(starts)), lags)
            ]
        )
    )


def _loop_lags(
    texts: pa.Array,
    edges: np.ndarray,
    rows: np.ndarray,
    starts: np.ndarray,
    window: int,
) -> np.ndarray:
    """Return each occurrence's distance in words from the previous byte-identical one in its text, or 0 if none.

    Without this, a text that follows a cycle in the graph would start a new span on every iteration.
    """
    order = np.argsort(edges, kind="stable")
    lags = np.zeros(len(edges), np.int32)
    is_repeat = (np.diff(edges[order]) == 0) & (np.diff(rows[order]) == 0)
    lags[order[1:][is_repeat]] = np.diff(starts[order])[is_repeat]

    words = split_words(texts)
    run_offsets = _contiguous_run_bounds(rows, starts, lags)
    is_loop = lags[run_offsets[:-1]] > 0
    for begin, end in zip(run_offsets[:-1][is_loop], run_offsets[1:][is_loop]):
        word_idx, last_offset = (
            words.bounds[rows[begin]] + starts[begin],
            end - begin + window - 2,
        )
        current, previous = (
            words.data[words.starts[i] : words.ends[i + last_offset]]
            for i in (word_idx, word_idx - lags[begin])
        )
        if not np.array_equal(current, previous):
            lags[begin:end] = 0
    return lags


def _find_repeated_edges(
    corpus: DistinctTexts, window: int, scratch: Scratch
) -> DataFrame:
    """Return the occurrences (``edge``, ``text_id``, ``start``) of edges that appear more than once.

    These form contiguous runs within a text. Each row includes the previous edge in its run (``before``) and the
    ``run_end``. For a run that repeats its own text from ``lag`` words earlier, only the first occurrence is returned.
    """

    def extract_keys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return _hash_edges(texts, window)[0], np.zeros(0, np.uint64)

    def find_occurrences(block: pa.Table, shared_keys: SharedKeyCounts) -> pa.Table:
        edges, sizes = _hash_edges(block["text"], window)
        is_repeated = shared_keys.counts(edges)[0] > 0
        rows = np.repeat(np.arange(len(block)), sizes)[is_repeated]
        starts = concat_ranges(0, sizes)[is_repeated].astype(np.int32)
        edges = edges[is_repeated].view(np.int64)
        lags = _loop_lags(block["text"], edges, rows, starts, window)

        run_offsets = _contiguous_run_bounds(rows, starts, lags)
        is_run_start = concat_ranges(0, np.diff(run_offsets)) == 0
        columns = {
            "edge": edges,
            "text_id": block["text_id"].to_numpy()[rows],
            "start": starts,
            "before": pa.array(np.roll(edges, 1), mask=is_run_start),
            "run_end": np.repeat(starts[run_offsets[1:] - 1] + 1, np.diff(run_offsets)),
            "lag": lags,
        }
        return pa.table(columns).filter(is_run_start | (lags == 0))

    schema = "edge long, text_id long, start int, before long, run_end int, lag int"
    expected_keys = corpus.size / _BYTES_PER_WORD
    return map_blocks_with_shared_keys(
        corpus.texts,
        extract_keys,
        find_occurrences,
        schema,
        expected_keys=expected_keys,
        scratch=scratch,
    )


def _compact_paths(occurrences: DataFrame, scratch: Scratch) -> DataFrame:
    """Return each maximal non-branching path's first ``edge``, count of ``occurrences`` and earliest one (``source``).

    If another path's source ends immediately before this one's, ``continues`` holds that path's last edge.

    An edge's two node ids are hashes of the positions at which it touches each node. One edge's ``to_node`` therefore
    equals another's ``from_node`` only if the two always occur together. Wherever a text merges, branches, starts or
    ends, the ids differ and the path ends, so a path never occurs partially.
    """
    edges = scratch.store(
        occurrences.groupBy("edge")
        .agg(
            bit_xor(xxhash64("text_id", "start")).alias("from_node"),
            bit_xor(xxhash64("text_id", col("start") + 1)).alias("to_node"),
            # Pack the position into one number, since a struct would force a sort-based aggregation.
            F.min(col("text_id").cast("decimal(20,0)") * 2**31 + col("start")).alias(
                "source"
            ),
            count("*").alias("occurrences"),
        )
        .selectExpr(
            "* EXCEPT (source)",
            f"source DIV {2**31} AS text_id",
            f"INT(source % {2**31}) AS start",
        )
    )
    first_edges = edges.join(
        edges.select(col("to_node").alias("from_node")), "from_node", "left_anti"
    )
    last_edges = edges.join(
        edges.select(col("from_node").alias("to_node")), "to_node", "left_anti"
    )

    # The first occurrences of different paths cannot overlap, so first and last edges alternate within a text.
    endpoints = first_edges.select(
        "text_id", "start", "edge", "occurrences"
    ).unionByName(
        last_edges.select("text_id", "start", "edge"), allowMissingColumns=True
    )
    text_window = Window.partitionBy("text_id").orderBy(
        "start", asc_nulls_last("occurrences")
    )
    prev_edge = when(
        lag("start").over(text_window) == col("start") - 1,
        lag("edge").over(text_window),
    )
    source = struct("text_id", "start").alias("source")
    return endpoints.select(
        "edge", "occurrences", source, prev_edge.alias("continues")
    ).filter("occurrences IS NOT NULL")


def _build_spans(
    path_occurrences: DataFrame, loops: DataFrame, window: int
) -> DataFrame:
    """Return (``text_id``, ``start``, ``length``) for each span that repeats a single source, and for that source."""
    next_start = lead("start").over(Window.partitionBy("text_id").orderBy("start"))
    position = struct("text_id", "start")
    return (
        path_occurrences.filter("NOT coalesce(before = continues, false)")
        .withColumn(
            "length", least(next_start, "run_end") - col("start") + (window - 1)
        )
        .filter(position != col("source"))
        .select(inline(array(position, "source")), "length")
        .union(
            loops.selectExpr(
                "text_id",
                "explode(array(start, start - lag))",
                f"run_end - start + {window - 1}",
            )
        )
        .distinct()
    )


def _hash_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield batches with one row per span, including a cryptographic digest of the span's words."""
    for batch in batches:
        starts, lengths = pc.list_flatten(batch["spans"]).flatten()
        offsets = sizes_to_offsets(pc.list_value_length(batch["spans"]).to_numpy())
        spans = list(zip(starts.to_numpy().tolist(), lengths.to_numpy().tolist()))
        digests = []
        for text, begin, end in zip(
            batch["text"].cast(pa.binary()), offsets, offsets[1:]
        ):
            words = text.as_py().split()
            digests += (
                hashlib.sha256(b" ".join(words[start : start + length])).digest()[:16]
                for start, length in spans[begin:end]
            )
        text_ids = np.repeat(batch["text_id"].to_numpy(), np.diff(offsets))
        columns = [text_ids, starts, lengths, pa.array(digests, pa.binary())]
        yield pa.record_batch(columns, ["text_id", "start", "length", "passage"])


def _verify_repeats(
    spans: DataFrame, corpus: DistinctTexts, scratch: Scratch
) -> DataFrame:
    """Return, for each ``text_id``, the ``spans`` whose words exactly match an earlier source."""
    hashed_spans = scratch.store(
        spans.groupBy("text_id")
        .agg(collect_list(struct("start", "length")).alias("spans"))
        .join(corpus.texts.select("text_id", "text"), "text_id")
        .mapInArrow(_hash_spans, "text_id long, start int, length int, passage binary")
        .join(corpus.catalogue.select("text_id", "first_id"), "text_id")
    )
    position = struct("text_id", "start", "first_id")
    sources = hashed_spans.groupBy("passage").agg(
        F.min(position).alias("source"), count("*").alias("occurrences")
    )
    repeats = (
        KeyLookup(sources, ["passage"], weight="occurrences")
        .join_to(hashed_spans)
        .filter(position != col("source"))
    )
    span = expr(
        "struct(start, length, source.first_id AS source_id, source.start AS source_start)"
    )
    return repeats.groupBy("text_id").agg(sort_array(collect_list(span)).alias("spans"))


def _remove_spans(texts: pa.Array, spans: pa.ListArray, window: int) -> pa.StructArray:
    words = split_words(texts)
    text_indices = np.repeat(
        np.arange(len(texts)), pc.list_value_length(spans).to_numpy()
    )
    starts, lengths = (
        pc.list_flatten(spans).field(name).to_numpy() for name in ("start", "length")
    )
    span_starts = words.bounds[text_indices] + starts
    span_ends = np.minimum(span_starts + lengths, words.bounds[text_indices + 1])
    is_long_enough = span_ends - span_starts >= window
    start_counts, end_counts = (
        np.bincount(idx[is_long_enough], minlength=len(words.starts) + 1)
        for idx in (span_starts, span_ends)
    )
    is_removed = np.cumsum(start_counts - end_counts)[:-1] > 0

    # Remove each word together with its trailing whitespace.
    offsets = np.sort(np.concatenate([words.starts, words.byte_bounds]))
    keep_segment = np.ones(len(offsets) - 1, bool)
    keep_segment[
        np.searchsorted(offsets, words.starts[is_removed], side="right") - 1
    ] = False
    keep_byte = np.repeat(keep_segment, np.diff(offsets))
    keep_byte[words.byte_bounds[1:] - 1] = False
    sizes = np.add.reduceat(keep_byte, words.byte_bounds[:-1], dtype=np.int64)
    kept_texts = pc.if_else(
        texts.is_valid(),
        to_binary_array(words.data[keep_byte], sizes_to_offsets(sizes)).view(
            pa.string()
        ),
        None,
    )
    columns = [
        kept_texts,
        pa.array(words.counts),
        pa.array(segment_sums(is_removed, words.bounds)),
    ]
    return pa.StructArray.from_arrays(columns, ["kept_text", "n_words", "n_removed"])


def remove_repeats(docs: DataFrame, *, window: int = 50) -> DataFrame:
    """Remove every word covered by an n-gram of ``window`` words that also starts earlier in the corpus.

    Earlier means in a document with a smaller ``doc_id``, or earlier in the same one. Words are compared without
    normalisation, and n-grams are matched against the original input. Each row of ``docs`` is returned with:

    - ``kept_text``: the text without the removed words and their trailing whitespace
    - ``n_words`` and ``n_removed``
    - ``removed_spans``: ``start`` and ``length`` in words, with the ``source_id`` and ``source_start`` of the
      passage's first occurrence. Spans may overlap.

    A null text has no words and stays null. A text shorter than the window is kept, even if it is a duplicate.
    Duplicate rows count as one document and get the same result. Null ids sort last; different texts with the same id
    are ordered by digest. Empty input returns an empty result.
    """
    if window < 1:
        raise ValueError("window must be at least one word")
    with Scratch(docs.sparkSession, "repeats") as scratch:
        corpus = deduplicate_texts(docs, scratch)
        with Scratch(docs.sparkSession, "tally") as tally_scratch:
            repeated_edges = scratch.store(
                _find_repeated_edges(corpus, window, tally_scratch)
            )
        occurrences = repeated_edges.filter("lag = 0")
        loops = repeated_edges.filter("lag > 0")
        path_lookup = KeyLookup(
            _compact_paths(occurrences, scratch), ["edge"], weight="occurrences"
        )
        spans = _build_spans(path_lookup.join_to(occurrences), loops, window)
        repeats = corpus.catalogue.join(
            _verify_repeats(spans, corpus, scratch), "text_id", "left"
        )
        affected = repeats.filter("copies > 1 OR spans IS NOT NULL").select(
            "digest", "first_id", "copies", "spans"
        )
        span_lookup = KeyLookup(affected, ["digest"], weight="copies")

    @arrow_udf("kept_text string, n_words long, n_removed long")
    def remove_spans_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _remove_spans(texts[rows], spans[rows], window)
                for rows in iter_text_slices(texts)
            ]
        )

    full_span = expr(
        f"struct(0 AS start, {_MAX_TEXT_LENGTH} AS length, first_id AS source_id, 0 AS source_start)"
    )
    is_duplicate = (col("copies") > 1) & ~col("first_id").eqNullSafe(col("row.doc_id"))
    rows = span_lookup.join_to(
        wrap_row(docs, digest=text_digest()), keep_unmatched=True
    ).withColumn(
        "spans",
        when(is_duplicate, array(full_span)).otherwise(coalesce("spans", array())),
    )
    clipped_spans = transform(
        "spans", lambda span: span.withField("length", least(span["length"], "n_words"))
    )
    # Mark the UDF nondeterministic so that a filter on the counts does not evaluate it twice per text.
    rows = with_struct_fields(
        rows, remove_spans_udf.asNondeterministic()("row.text", "spans")
    ).withColumn(
        "removed_spans", F.filter(clipped_spans, lambda span: span["length"] >= window)
    )
    return unwrap_row(rows, ["kept_text", "n_words", "n_removed", "removed_spans"])
