"""Exact similarity self-join of documents, using the Jaccard similarity of their word shingles.

A document's shingles are its distinct sequences of ``width`` consecutive words, with ASCII letters lowercased. A
shorter text has a single shingle of all its words. A text that is null or has no words has no shingles or matches.

1. Remove exact duplicates.
2. Count segment subsets across the corpus. Most texts have enough unique subsets to be pruned here.
3. Index the subsets and one-deletion neighbourhoods of the remaining texts, and probe the cheapest (``segments``).
4. Group posting lists by the first text that probes them, so that a text is shuffled to a few groups instead of
   hundreds of lists, and verify each group in tiles (``tiles``).
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    lit,
    max_by,
    min_by,
    octet_length,
    struct,
    when,
)

from tillroll.llm.columns import hash_bucket, unwrap_row, wrap_row
from tillroll.llm.copies import DistinctTexts, deduplicate_texts, text_digest
from tillroll.llm.scratch import Scratch
from tillroll.llm.segments import Signatures, Similarity
from tillroll.llm.tally import SharedKeyCounts, map_blocks_with_shared_keys
from tillroll.llm.tiles import assign_tiles, tile_side_fraction, verified_links
from tillroll.operators.components import find_component_roots
from tillroll.operators.joins import KeyLookup

# Target number of pivot texts per group. All other texts are compared with these first.
PIVOTS = 32

_BYTES_PER_SUBSET = 12
_BYTES_PER_DELETION = 3


@dataclass(frozen=True)
class _Candidates:
    """Candidate groups for the similarity join.

    ``texts`` has every ``text_id`` with its ``n_shingles``, and its ``text`` unless it was pruned. For every similar
    pair, ``members`` has both texts under some ``leader``, one with ``probes`` true and the other with it false.
    """

    texts: DataFrame
    members: DataFrame


def _generate_candidates(
    corpus: DistinctTexts, similarity: Similarity, scratch: Scratch
) -> _Candidates:
    def extract_subsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return Signatures(texts, similarity).subsets, np.zeros(0, np.uint64)

    def prune_texts(block: pa.Table, shared_counts: SharedKeyCounts) -> pa.Table:
        signatures = Signatures(block["text"], similarity)
        text = pc.if_else(
            signatures.may_have_partners(shared_counts), block["text"], None
        )
        return (
            block.drop_columns("text")
            .append_column("text", text)
            .append_column("n_shingles", [signatures.sizes])
        )

    def extract_subsets_and_deletions(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        signatures = Signatures(texts, similarity)
        return signatures.subsets, signatures.deletions()

    def build_postings(block: pa.Table, shared_counts: SharedKeyCounts) -> pa.Table:
        list_keys, rows, is_probe = Signatures(block["text"], similarity).entries(
            shared_counts
        )
        source_rows = block.select(["text_id", "share"]).take(rows)
        return source_rows.append_column(
            "list", [list_keys.view(np.int64)]
        ).append_column("probes", [is_probe])

    pruned = map_blocks_with_shared_keys(
        corpus.texts,
        extract_subsets,
        prune_texts,
        "block long, text_id long, text string, n_shingles long",
        expected_keys=corpus.size / _BYTES_PER_SUBSET,
        scratch=scratch,
    )
    texts, metrics = scratch.store_measured(pruned, size=F.sum(octet_length("text")))
    postings = map_blocks_with_shared_keys(
        texts.filter("text IS NOT NULL").withColumn(
            "share", tile_side_fraction(octet_length("text"))
        ),
        extract_subsets_and_deletions,
        build_postings,
        "text_id long, share double, list long, probes boolean",
        expected_keys=(metrics["size"] or 0) / _BYTES_PER_DELETION,
        scratch=scratch,
    )
    stored_postings = scratch.store(postings)

    leaders = stored_postings.groupBy("list").agg(
        F.min(when(col("probes"), col("text_id"))).alias("leader"),
        count("*").alias("entries"),
    )
    members = (
        KeyLookup(leaders.filter("leader IS NOT NULL"), ["list"], weight="entries")
        .join_to(stored_postings)
        .groupBy("leader", "text_id", "share", "probes")
        .agg(count("*").alias("lists"))
    )
    return _Candidates(texts, scratch.store(members))


def _pair_with_pivots(members: DataFrame) -> DataFrame:
    """Assign each text to the group it shares the most posting lists with, and pair it with that group's pivots."""
    best_groups = (
        members.filter("leader != text_id")
        .groupBy("text_id", "share")
        .agg(min_by("leader", struct(-col("lists"), "leader")).alias("group"))
    )
    leaders = members.filter("leader = text_id AND probes").select(
        "text_id", "share", col("leader").alias("group")
    )
    assignments = best_groups.unionByName(leaders)
    group_stats = assignments.groupBy("group").agg(
        count("*").alias("size"), F.sum("share").alias("sides")
    )
    rows = KeyLookup(group_stats.filter("size > 1"), ["group"], weight="size").join_to(
        assignments
    )

    num_buckets = ceil(greatest(col("size") / PIVOTS, 2 * col("sides")))
    is_pivot = (hash_bucket(num_buckets, "group", "text_id") == 0) | (
        col("group") == col("text_id")
    )
    join_sides = when(is_pivot, lit([False, True])).otherwise(lit([False]))
    return rows.select(
        "group", "text_id", "share", explode(join_sides).alias("is_left")
    )


def _pair_across_components(
    members: DataFrame, components: DataFrame, scratch: Scratch
) -> DataFrame:
    """Pair each group's probing texts with its indexed texts, skipping pairs within its largest component.

    Groups with the same largest component are merged, so that the component is not shuffled again for each group.
    """
    members_with_roots = scratch.store(
        members.join(
            components.withColumnRenamed("node", "text_id"), "text_id", "left"
        ).withColumn("root", coalesce("root", "text_id"))
    )
    multi_component_groups = (
        members_with_roots.groupBy("leader", "root")
        .count()
        .groupBy("leader")
        .agg(
            max_by("root", struct("count", -col("root"))).alias("largest"),
            F.sum("count").alias("size"),
            count("*").alias("classes"),
        )
        .filter("classes > 1")
    )
    rows = KeyLookup(multi_component_groups, ["leader"], weight="size").join_to(
        members_with_roots
    )
    in_largest = col("root") == col("largest")
    probed_from_largest = (
        when(col("probes"), array(in_largest))
        .when(in_largest, lit([False]))
        .otherwise(lit([False, True]))
    )
    assignments = rows.withColumn(
        "from_inside", explode(probed_from_largest)
    ).selectExpr(
        "2 * largest + INT(from_inside) AS group",
        "text_id",
        "share",
        "probes AS is_left",
    )
    return scratch.store(assignments.distinct())


def _find_components(
    candidates: _Candidates, similarity: Similarity, scratch: Scratch
) -> DataFrame:
    """Map each text (``node``) to the minimum id in its connected component (``root``), omitting the roots.

    The first pass compares texts with pivots, which connects a group of near-duplicates at linear cost. The second
    verifies every candidate pair that could still merge two components.
    """

    def find_star_edges(members: DataFrame) -> DataFrame:
        return scratch.store(
            verified_links(
                assign_tiles(members), candidates.texts, similarity, as_stars=True
            )
        )

    initial_components = find_component_roots(
        find_star_edges(scratch.store(_pair_with_pivots(candidates.members))),
        "low",
        "high",
    )
    new_edges = find_star_edges(
        _pair_across_components(candidates.members, initial_components, scratch)
    )
    return find_component_roots(
        new_edges.union(initial_components.select("root", "node")), "low", "high"
    )


def _make_similarity(width: int, threshold: float) -> Similarity:
    return Similarity(width, Fraction(threshold).limit_denominator(10**6))


def with_similarity_components(
    docs: DataFrame, *, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Add each document's ``n_shingles`` and ``component_id``, the minimum id in its connected component.

    The threshold is inclusive. All input rows are returned, including duplicates. Distinct texts with the same id
    are treated as separate documents. Rows with a null id are matched normally; ``component_id`` is null only if
    every id in the component is null. Empty input returns no rows.
    """
    similarity = _make_similarity(width, threshold)
    with Scratch(docs.sparkSession, "jaccard") as scratch:
        corpus = deduplicate_texts(docs, scratch)
        candidates = _generate_candidates(corpus, similarity, scratch)
        components = _find_components(
            candidates, similarity, scratch
        ).withColumnRenamed("node", "text_id")
        root_ids = corpus.catalogue.selectExpr("text_id AS root", "first_id AS root_id")
        labelled_components = KeyLookup(
            components.groupBy("root").count().join(root_ids, "root"),
            ["root"],
            weight="count",
        ).join_to(components)
        results = (
            corpus.catalogue.join(
                candidates.texts.select("text_id", "n_shingles"), "text_id"
            )
            .join(labelled_components, "text_id", "left")
            .select(
                "digest",
                "copies",
                "n_shingles",
                coalesce("root_id", "first_id").alias("least_id"),
            )
        )
        digest_lookup = KeyLookup(results, ["digest"], weight="copies")

    component_id = when(col("n_shingles") > 0, col("least_id")).otherwise(
        col("row.doc_id")
    )
    rows = digest_lookup.join_to(wrap_row(docs, digest=text_digest())).withColumn(
        "component_id", component_id
    )
    return unwrap_row(rows, ["n_shingles", "component_id"])


def find_similar_pairs(
    docs: DataFrame, *, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return each similar pair of distinct texts once, as their minimum document ids: ``doc_id`` and ``other_id``.

    The output is quadratic in the size of a near-duplicate group, so prefer :func:`with_similarity_components` for
    deduplication.
    """
    similarity = _make_similarity(width, threshold)
    with Scratch(docs.sparkSession, "jaccard") as scratch:
        corpus = deduplicate_texts(docs, scratch)
        candidates = _generate_candidates(corpus, similarity, scratch)
        tiles = assign_tiles(
            candidates.members.withColumnsRenamed(
                {"leader": "group", "probes": "is_left"}
            )
        )
        pairs = (
            verified_links(tiles, candidates.texts, similarity, as_stars=False)
            .distinct()
            .join(
                corpus.catalogue.selectExpr("text_id AS low", "first_id AS doc_id"),
                "low",
            )
            .join(
                corpus.catalogue.selectExpr("text_id AS high", "first_id AS other_id"),
                "high",
            )
        )
        return Scratch(docs.sparkSession, "pairs").store(
            pairs.select("doc_id", "other_id")
        )


def drop_near_duplicates(
    docs: DataFrame, *, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the document with the minimum id in each connected component, and drop duplicate rows."""
    docs_with_components = with_similarity_components(
        wrap_row(docs, doc_id=col("doc_id"), text=col("text")),
        width=width,
        threshold=threshold,
    )
    canonical_docs = docs_with_components.filter(
        col("doc_id").eqNullSafe(col("component_id"))
    )
    return unwrap_row(
        canonical_docs.withColumn("digest", text_digest()).dropDuplicates(
            ["doc_id", "digest"]
        ),
        [],
    )
