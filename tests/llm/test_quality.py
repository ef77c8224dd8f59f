"""Tests that co-training learns from few labels and from both feature views. The low-quality texts are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from tests.llm import corpus
from tillroll.llm import quality
from tillroll.llm.text_signals import compute_text_signals
from tillroll.sources.tables import read_table

LABELS_SCHEMA = "doc_id long, quality int"
EDGE_CASE_LABELS = [
    (8, 1),
    (10, 1),
    (10, 0),
    (9, 0),
    (1, 1),
    (5, None),
    (None, 0),
    (6, 2),
    (77, 0),
]


def test_text_signals_are_independent_of_batching():
    texts = [text for _, text in corpus.edge_case_rows()] + [
        "again again",
        "again\nagain.\nagain",
    ]
    batched = np.hstack(compute_text_signals(pa.array(texts)))
    per_row = np.vstack(
        [
            np.hstack(compute_text_signals(pa.array([text], pa.string())))
            for text in texts
        ]
    )
    assert np.isfinite(batched).all() and (batched == per_row).all()


def test_held_out_scores_are_accurate_and_calibrated(spark, large):
    docs = read_table(spark, large, "documents")
    labels_df = read_table(spark, large, "labels")
    model = quality.co_train(docs, labels_df.filter("doc_id % 2 = 0"), max_labelled=400)
    held_out_df = labels_df.filter("doc_id % 2 = 1").select(
        "doc_id", col("quality").alias("truth")
    )
    scores, true_labels = np.array(
        model.score(docs)
        .join(held_out_df, "doc_id")
        .select("quality", "truth")
        .collect()
    ).T
    assert min(model.exchanged) > 500
    assert (
        np.mean(scores[true_labels == 1] >= 0.5) > 0.99
        and np.mean(scores[true_labels == 0] < 0.5) > 0.93
    )
    assert scores.mean() == pytest.approx(true_labels.mean(), abs=0.02)


def test_content_view_learns_new_low_quality_pattern_from_metadata_pseudo_labels(spark):
    rng, rows = random.Random(0), []
    for doc_id in range(1500):
        text = corpus.generate_text(rng, 8)
        is_low_quality = doc_id % 3 == 0
        if is_low_quality:
            text = text.replace(" ", " ## ") if doc_id < 150 else text.upper()
        rows.append(
            (
                doc_id,
                text,
                "mixed" if doc_id >= 1440 else "farm" if is_low_quality else "press",
            )
        )
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    labels_df = spark.createDataFrame(
        [(doc_id, int(doc_id % 3 > 0)) for doc_id in range(150)], LABELS_SCHEMA
    )
    uppercase_features, clean_features = (
        compute_text_signals(pa.array([row[1] for row in rows[start::3]]))[0]
        for start in (1440, 1441)
    )

    source_metadata = quality.Metadata(amounts=(), categories=["source"])
    baseline, co_trained = (
        quality.co_train(
            docs, labels_df, metadata=source_metadata, exchanges=n_rounds
        ).classifiers[0]
        for n_rounds in (0, 3)
    )
    assert np.mean(baseline.logits(uppercase_features) < 0) < 0.2
    assert (co_trained.logits(uppercase_features) < 0).all() and (
        co_trained.logits(clean_features) > 0
    ).all()


@pytest.mark.parametrize("labels", [[], EDGE_CASE_LABELS])
def test_handles_edge_case_rows(spark, labels):
    docs = corpus.with_conflicting_columns(
        corpus.create_documents_df(spark, corpus.edge_case_rows())
    )
    scored_df = quality.co_train(
        docs, spark.createDataFrame(labels, LABELS_SCHEMA), exchanges=1
    ).score(docs)
    rows = scored_df.collect()
    assert len(rows) == len(corpus.edge_case_rows())
    assert all(
        0 < row["quality"] < 1 if corpus.split(row["text"]) else row["quality"] == 0
        for row in rows
    )
    assert len({row["quality"] for row in rows if row["doc_id"] == 10}) == 1
    assert labels or {row["quality"] for row in rows} == {0, 0.5}
    corpus.assert_input_columns_preserved(scored_df, ["quality"])
