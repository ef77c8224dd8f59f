"""Tests for toxicity clause scoring and supervised training. All insults and threats are synthetic test data."""

import random

import pytest

from tests.llm import corpus
from tillroll.llm import toxicity
from tillroll.llm.transducers import Transducer

LABELS_SCHEMA = "doc_id long, toxic int"


@pytest.mark.parametrize(
    "text, expected",
    [
        ("You are an IDIOT!", [("idiot", ())]),
        ("What an idiot you are", [("idiot", ())]),
        ("Some idiot left the gate open for you", [("idiot", ("unaimed_insult",))]),
        ("You aren’t an idiot", [("idiot", ("negated",))]),
        ("No, you idiot", [("idiot", ())]),
        ("The boy said you were an idiot", [("idiot", ("reported",))]),
        ('The note read "you idiot" in red', [("idiot", ("reported",))]),
        ('"Fine" you idiot', [("idiot", ())]),
        ("You are not stupid, you are a clown", [("clown", ())]),
        ("I will kill you", [("kill", ())]),
        ("I will never hurt you", [("hurt", ("negated",))]),
        ("We will kill the process", [("kill", ("unaimed_threat",))]),
        ("Cold winds hurt you", [("hurt", ("no_intent",))]),
        ("You fool. I'll hurt you\nskills and idiotypes", [("fool", ()), ("hurt", ())]),
    ],
)
def test_matcher_selects_best_path_for_each_clause(text, expected):
    assert [
        (clause.term, clause.factors)
        for clause in toxicity.ToxicityModel().matcher().clauses(text)
    ] == expected


def test_composition_chains_transducers_and_combines_weights():
    swap_symbols = Transducer.unfold(
        "ab",
        0,
        lambda state, symbol: [("b" if symbol == "a" else "a", state, ("swap",))],
    )
    accept_single_b = Transducer.unfold(
        "ab",
        0,
        step=lambda seen_b, symbol: (
            [(symbol, 1, ("b",))] if symbol == "b" and not seen_b else []
        ),
        stop=lambda seen_b: ("end",) if seen_b else None,
    )
    composed = swap_symbols.then(accept_single_b)
    assert composed.arcs == [
        {"a": [("b", 1, ("swap", "b"))], "b": []},
        {"a": [], "b": []},
    ]
    assert composed.finals == {1: ("end",)}


def test_fit_learns_new_stems_and_downweights_benign_seed_terms(spark):
    rng, rows, labels = random.Random(0), [], {}
    for doc_id in range(900):
        insult = "zorb" + "".join(rng.choices("aeioulmn", k=3))
        sentence = [
            f"You {insult}.",
            "You are not a fool.",
            "Take out the trash.",
            "",
            "",
        ][doc_id % 5]
        rows.append(
            (
                doc_id,
                f"{corpus.generate_text(rng, 4)} {sentence} {corpus.generate_text(rng, 2)}",
            )
        )
        labels[doc_id] = int(doc_id % 5 == 0)
    docs_df = corpus.create_documents_df(spark, rows)
    model = toxicity.fit_toxicity_model(
        docs_df,
        spark.createDataFrame(list(labels.items())[:600], LABELS_SCHEMA),
        max_labelled=400,
    )

    assert model.terms.keys() - toxicity.SEED_TERMS.keys() == {"zorb*"}
    assert model.terms["trash"].weight < 0.05
    held_out = model.score(docs_df.filter("doc_id >= 600")).collect()
    assert all((row["toxicity"] >= 0.7) == labels[row["doc_id"]] for row in held_out)


def test_handles_edge_case_rows(spark):
    rows = [*corpus.edge_case_rows(), (30, "fine " * 100_000 + "you idiot")]
    docs_df = corpus.with_conflicting_columns(corpus.create_documents_df(spark, rows))
    labels = [
        (1, 1),
        (2, 0),
        (10, 0),
        (10, 1),
        (10, 0),
        (11, 0),
        (5, None),
        (None, 1),
        (6, 7),
    ]
    scored_df = toxicity.fit_toxicity_model(
        docs_df, spark.createDataFrame(labels, LABELS_SCHEMA)
    ).score(docs_df)
    assert [row["toxicity"] for row in scored_df.collect()] == [0] * (len(rows) - 1) + [
        pytest.approx(0.9)
    ]
    corpus.assert_input_columns_preserved(scored_df, ["toxicity"])
