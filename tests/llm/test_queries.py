"""Tests for the built-in queries and the pipeline on standard, synthetic and empty tables."""

import random
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql.functions import arrow_udf

import corpus_pipeline
from tests.compare import assert_rows
from tests.llm import corpus
from tillroll.llm import queries, sql
from tillroll.llm.scratch import SMALL_ARROW_BATCH_CONF, Scratch
from tillroll.sources.tables import read_table, table_path
from tillroll.workspace import get_shared_folder

TABLES = ("documents", "labels", "embeddings")
QUERIES = [
    queries.quality_scores,
    queries.nearest_embeddings,
    queries.similar_documents,
    queries.document_shards,
    queries.repeated_passages,
    queries.packed_pieces,
    queries.toxicity_scores,
    queries.encoded_documents,
    queries.nearest_sign_codes,
    corpus_pipeline.run,
]


@pytest.mark.parametrize(
    "query",
    [queries.similar_documents, queries.repeated_passages, queries.nearest_sign_codes],
)
def test_query_matches_reference_sql(spark, delivered, query):
    connection = duckdb.connect()
    for name in TABLES:
        connection.read_parquet(table_path(delivered, name)).create_view(name)
    expected = connection.execute(sql.load_statement(query.__name__))
    result_df = query(spark, delivered)
    assert result_df.columns == [column[0] for column in expected.description]
    assert_rows(result_df, expected.fetchall())


def test_toxicity_precision_and_recall_on_held_out_documents(spark, large):
    scored_df = (
        queries.toxicity_scores(spark, large)
        .filter("held_out")
        .join(read_table(spark, large, "labels"), "doc_id")
    )
    true_positives, predicted_positives, actual_positives = scored_df.selectExpr(
        "sum(predicted * toxic)", "sum(predicted)", "sum(toxic)"
    ).first()
    assert (
        true_positives / predicted_positives > 0.85
        and true_positives / actual_positives > 0.85
    )


@pytest.fixture(scope="module")
def on_empty_tables(spark, delivered, tmp_path_factory):
    """Run each query on empty tables and return the futures. Queries run concurrently, as one leaves most cores idle."""
    data_dir = str(tmp_path_factory.mktemp("no_corpus"))
    for name in TABLES:
        read_table(spark, delivered, name).limit(0).write.parquet(
            table_path(data_dir, name)
        )
    with ThreadPoolExecutor() as pool:
        return {
            query: pool.submit(
                lambda query_fn: query_fn(spark, data_dir).collect(), query
            )
            for query in QUERIES
        }


@pytest.mark.parametrize("query", QUERIES)
def test_returns_no_rows_for_empty_tables(on_empty_tables, query):
    assert on_empty_tables[query].result() == []


def test_each_stage_removes_injected_defects_and_keeps_clean_documents(
    spark, delivered
):
    # All injected texts, including the abusive one, are synthetic test data.
    rng = random.Random(3)
    clean_text, passage, prefix, suffix = (
        corpus.generate_text(rng, n_sentences) for n_sentences in (30, 9, 20, 20)
    )
    injected_texts = {
        10_001: f"{clean_text}\n{passage}",
        10_002: "BUY!! NOW!! " * 60,
        10_003: f"{corpus.generate_text(rng, 20)} You worthless idiot.",
        10_004: f"{clean_text}\n{passage} Extra.",
        10_005: f"{prefix}\n{passage}\n{suffix}",
    }
    edge_cases = [
        (doc_id and doc_id % 97 + 20_000, text)
        for doc_id, text in corpus.edge_case_rows()
    ]
    input_df = read_table(spark, delivered, "documents").union(
        corpus.create_documents_df(spark, [*injected_texts.items(), *edge_cases])
    )
    docs = corpus.with_conflicting_columns(input_df)

    with Scratch(spark, "planted") as scratch:
        rows_by_stage = {}
        for name, stage in corpus_pipeline.STAGES[:-1]:
            output_df = scratch.store(stage(spark, docs, delivered))
            assert output_df.dtypes == docs.dtypes
            rows_by_stage[name] = {
                row["doc_id"]: row
                for row in output_df.filter("doc_id BETWEEN 10001 AND 10005").collect()
            }
            docs = output_df
        packed_ids_df = corpus_pipeline.pack_sequences(
            spark, docs, delivered
        ).selectExpr("explode(doc_ids)")
        assert set(packed_ids_df.collect()) == set(docs.select("doc_id").collect())

    assert rows_by_stage["quality"].keys() == {10_001, 10_003, 10_004, 10_005}
    assert rows_by_stage["toxicity"].keys() == {10_001, 10_004, 10_005}
    assert rows_by_stage["near_duplicates"].keys() == {10_001, 10_005}
    actual = {
        doc_id: (row["text"], row["n_chars"])
        for doc_id, row in rows_by_stage["substring_dedup"].items()
    }
    expected = {10_001: injected_texts[10_001], 10_005: f"{prefix}\n{suffix}"}
    assert actual == {doc_id: (text, len(text)) for doc_id, text in expected.items()}


def test_scratch_writes_to_shared_directory_and_cleans_up_only_its_own_tables(spark):
    shared_dir = Path(get_shared_folder(spark))
    retained_df = Scratch(spark, "lasting").store(spark.range(3))
    existing_paths = set(shared_dir.iterdir())
    with Scratch(spark, "passing") as scratch:
        scratch.store(spark.range(3))
        assert len(set(shared_dir.iterdir()) - existing_paths) == 1
    assert set(shared_dir.iterdir()) == existing_paths and retained_df.count() == 3


def test_scratch_store_uses_small_arrow_batches_for_long_texts(spark, settings):
    settings({SMALL_ARROW_BATCH_CONF[0]: "64m"})
    texts_df = spark.range(400, numPartitions=1).selectExpr(
        "repeat(string(id % 10), 100000) AS text"
    )
    batch_size_udf = arrow_udf(
        lambda column: pa.repeat(len(column), len(column)), "long"
    )
    batch_sizes_df = texts_df.mapInArrow(
        lambda batches: (pa.record_batch({"n": [len(batch)]}) for batch in batches),
        "n long",
    )
    with Scratch(spark, "batches") as scratch:
        assert (
            max(
                scratch.store(
                    batch_sizes_df.union(texts_df.select(batch_size_udf("text")))
                ).collect()
            )[0]
            < 100
        )
    assert spark.conf.get(SMALL_ARROW_BATCH_CONF[0]) == "64m"
