"""Document toxicity scoring based on clauses matched by a weighted grammar (``abuse_grammar``).

Clause scores are combined as independent probabilities (noisy-OR). Training on labels learns insult terms (words or
stems in any language), their weights, and the factors applied for a missing target, negation or reported speech.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    arrow_udf,
    col,
    concat,
    desc,
    explode,
    inline,
    left,
    lit,
    sequence,
    transform,
)
from pyspark.sql.pandas.types import from_arrow_type

from tillroll.llm.abuse_grammar import (
    FACTORS,
    HARM,
    INSULT,
    STEM_WILDCARD,
    WORD_PATTERN,
    ClauseMatcher,
    Term,
    clause_grammar,
)
from tillroll.llm.arrays import iter_text_slices
from tillroll.llm.columns import with_struct_fields
from tillroll.llm.samples import sample_labels
from tillroll.llm.scratch import Scratch
from tillroll.llm.transducers import Transducer

# Common English insults, context-dependent insults and violent verbs, with their initial weights.
SEED_TERMS = {
    word: Term(kind, weight)
    for kind, weight, words in (
        (
            INSULT,
            0.9,
            "asshole bastard bitch cretin dumbass idiot idiots imbecile jerk loser losers moron morons scum",
        ),
        (
            INSULT,
            0.75,
            "clown coward disgusting dumb filth fool freak garbage pathetic stupid trash ugly worthless",
        ),
        (HARM, 0.9, "beat burn destroy hurt kill murder punch shoot stab strangle"),
    )
    for word in words.split()
}

_STEM_LENGTHS = (4, 12)
# A term is learned only if it covers at least this many more toxic documents than clean ones.
_MIN_GAIN = 2
# Target number of terms covering each toxic document, so that terms that always co-occur with others are learned too.
_COVERAGE_TARGET = 2
# Strength of the priors on the initial weights, in pseudo-documents.
_TERM_PRIOR_WEIGHT = 1
_FACTOR_PRIOR_WEIGHT = 3
_BACKGROUND_PROBABILITY = 0.005
_FACTOR_GRID = np.linspace(0.01, 0.99, 50)
_FACTOR_SWEEPS = 3

_CLAUSE_TYPE = pa.struct(
    {
        "score": pa.float64(),
        "term": pa.string(),
        "factors": pa.list_(pa.string()),
        "text": pa.string(),
    }
)
_RESULT_TYPE = pa.struct(
    {"toxicity": pa.float64(), "toxic_clauses": pa.list_(_CLAUSE_TYPE)}
)


@dataclass(frozen=True)
class ToxicityModel:
    """A clause grammar with its ``terms`` and ``factors``. The defaults need no training and cover only English."""

    terms: Mapping[str, Term] = field(default_factory=SEED_TERMS.copy)
    factors: Mapping[str, float] = field(default_factory=FACTORS.copy)
    grammar: Transducer = field(default_factory=clause_grammar, repr=False)

    def matcher(self) -> ClauseMatcher:
        return ClauseMatcher(self.grammar, self.terms, self.factors)

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a ``toxicity`` score from 0 to 1 and the matched ``toxic_clauses``, without a shuffle.

        The score depends only on the full, lowercased ``text``, so identical texts get the same score. Null texts,
        empty texts and texts with no matched clause score 0.
        """

        @arrow_udf(from_arrow_type(_RESULT_TYPE))
        def score_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            matcher = self.matcher()
            for texts in batches:
                matches = (list(matcher.clauses(text.as_py() or "")) for text in texts)
                yield pa.array(
                    [
                        (1 - math.prod(1 - c.score for c in clauses), clauses)
                        for clauses in matches
                    ],
                    _RESULT_TYPE,
                )

        # Mark the UDF as nondeterministic so that a filter on the score does not evaluate it twice.
        return with_struct_fields(
            docs, score_texts.asNondeterministic()(col("text").cast("string"))
        )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in iter_text_slices(batch["text"]):
            doc_counts, toxic_counts = Counter(), Counter()
            for label, text in zip(
                batch["label"][row_slice].to_pylist(),
                batch["text"][row_slice].to_pylist(),
            ):
                words = set(WORD_PATTERN.findall(text.lower()))
                doc_counts.update(words)
                toxic_counts.update(words if label else ())
            columns = [
                list(doc_counts),
                [toxic_counts.get(word, 0) for word in doc_counts],
                list(doc_counts.values()),
            ]
            yield pa.record_batch(
                columns,
                pa.schema(
                    {"word": pa.string(), "toxic": pa.int64(), "all": pa.int64()}
                ),
            )


def _find_candidate_terms(examples: DataFrame, limit: int) -> list[str]:
    """Return the top ``limit`` words and stems by gain: occurrences in toxic examples minus those in clean ones."""
    min_length, max_length = _STEM_LENGTHS
    lengths = F.filter(
        sequence(lit(min_length), lit(max_length)),
        lambda length: length < F.length("word"),
    )
    stems = transform(
        lengths, lambda length: concat(left("word", length), lit(STEM_WILDCARD))
    )
    gains = (
        examples.mapInArrow(_count_words, "word string, toxic long, all long")
        .groupBy("word")
        .agg(F.sum(2 * col("toxic") - col("all")).alias("gain"))
        .select(explode(array_append(stems, col("word"))).alias("term"), "gain")
        .groupBy("term")
        .agg(F.sum("gain").alias("gain"))
    )
    top_terms = (
        gains.where(col("gain") >= _MIN_GAIN).orderBy(desc("gain"), "term").limit(limit)
    )
    return [row["term"] for row in top_terms.collect()]


def _index_examples_by_term(
    examples: DataFrame, model: ToxicityModel
) -> tuple[dict[str, set[int]], Counter[str]]:
    """Return, for each model term, the IDs of the toxic examples and the count of clean examples that contain it."""

    @arrow_udf("array<string>")
    def extract_terms(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = model.matcher()
        for texts in batches:
            term_sets = (
                {term for _, term in matcher.terms_in(text.as_py().lower())}
                for text in texts
            )
            yield pa.array(list(map(list, term_sets)), pa.list_(pa.string()))

    toxic_ids = defaultdict(set)
    clean_counts = Counter()
    for doc_id, label, terms in examples.select(
        "doc_id", "label", extract_terms("text")
    ).collect():
        clean_counts.update(() if label else terms)
        for term in terms if label else ():
            toxic_ids[term].add(doc_id)
    return toxic_ids, clean_counts


def _select_covering_terms(
    toxic_ids: dict[str, set[int]],
    clean_counts: Counter[str],
    seeds: Mapping[str, Term],
) -> list[str]:
    """Select terms by greedy set cover over the toxic examples.

    This skips rare words that happen to occur in a few already covered toxic documents, or in duplicates of one.
    """

    def terms_overlap(first: str, second: str) -> bool:
        shorter, longer = sorted(
            (first, second),
            key=lambda term: (len(term.removesuffix(STEM_WILDCARD)), -len(term)),
        )
        return (
            shorter == longer
            or shorter.endswith(STEM_WILDCARD)
            and longer.startswith(shorter.removesuffix(STEM_WILDCARD))
        )

    coverage = Counter(
        doc_id
        for seed in seeds
        if len(toxic_ids[seed]) > clean_counts[seed]
        for doc_id in toxic_ids[seed]
    )
    # Break ties in gain by preferring the longest term, which is the most specific.
    candidates, selected = (
        sorted(
            toxic_ids.keys() - seeds.keys(),
            key=lambda term: (-len(term.rstrip(STEM_WILDCARD)), term),
        ),
        [],
    )
    for target in range(1, _COVERAGE_TARGET + 1):
        uncovered = {
            doc_id
            for term in candidates
            for doc_id in toxic_ids[term]
            if coverage[doc_id] < target
        }
        eligible = candidates
        while gains := {
            term: gain
            for term in eligible
            if (gain := len(toxic_ids[term] & uncovered) - clean_counts[term])
            >= _MIN_GAIN * target
        }:
            selected.append(best_term := max(gains, key=gains.get))
            coverage.update(toxic_ids[best_term])
            uncovered -= {
                doc_id for doc_id in toxic_ids[best_term] if coverage[doc_id] >= target
            }
            eligible = [term for term in gains if not terms_overlap(term, best_term)]
        candidates = [
            term
            for term in candidates
            if not any(terms_overlap(term, other) for other in selected)
        ]
    return selected


def _fit_factors(examples: DataFrame, model: ToxicityModel) -> dict[str, float]:
    """Fit maximum a posteriori factor values to the examples' labels by coordinate ascent over a grid."""
    clauses = (
        model.score(examples)
        .select("doc_id", "label", inline("toxic_clauses"))
        .groupBy("doc_id", "label", "term", "factors")
        .count()
        .collect()
    )
    if not clauses:
        return dict(model.factors)
    doc_ids, labels, terms, clause_factors, counts = zip(*sorted(clauses))
    _, first_indices, doc_indices = np.unique(
        doc_ids, return_index=True, return_inverse=True
    )
    is_toxic, counts = np.array(labels)[first_indices] == 1, np.array(counts)
    weights = np.array([model.terms[term].weight for term in terms])
    factor_mask = np.array(
        [[name in factors for name in model.factors] for factors in clause_factors],
        float,
    )
    priors = np.array(list(model.factors.values()))

    def log_posterior(values: np.ndarray) -> float:
        log_prob_clean = np.bincount(
            doc_indices,
            counts * np.log1p(-weights * np.exp(factor_mask @ np.log(values))),
        )
        log_prob_clean += np.log1p(-_BACKGROUND_PROBABILITY)
        log_prior = _FACTOR_PRIOR_WEIGHT * (
            priors @ np.log(values) + (1 - priors) @ np.log1p(-values)
        )
        return (
            np.where(is_toxic, np.log(-np.expm1(log_prob_clean)), log_prob_clean).sum()
            + log_prior
        )

    values = priors
    for factor_index in list(range(len(priors))) * _FACTOR_SWEEPS:
        trials = (
            np.where(np.arange(len(priors)) == factor_index, grid_value, values)
            for grid_value in _FACTOR_GRID
        )
        values = max(trials, key=log_posterior)
    return dict(zip(model.factors, values.tolist()))


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    seeds: Mapping[str, Term] = SEED_TERMS,
    max_labelled: int = 20_000,
    max_candidates: int = 20_000,
) -> ToxicityModel:
    """Fit the model on at most ``max_labelled`` documents sampled from ``labels`` (``doc_id``, ``toxic``).

    New insult terms are selected from the ``max_candidates`` words and stems most associated with toxic documents.
    Labels other than 0 and 1 are ignored, and multiple labels for a document are resolved by vote. Null texts are
    dropped and rows are deduplicated by ``doc_id``, keeping the minimum text. With no training examples (e.g. an
    empty table), the model contains only the seed terms.
    """
    with Scratch(docs.sparkSession, "examples") as scratch:
        examples = scratch.store(
            docs.select("doc_id", col("text").cast("string"))
            .where("text IS NOT NULL")
            .join(sample_labels(labels, "toxic", max_labelled), "doc_id")
            .groupBy("doc_id", "label")
            .agg(F.min("text").alias("text"))
        )
        grammar = clause_grammar()
        candidates = dict.fromkeys(
            _find_candidate_terms(examples, max_candidates), Term(INSULT, 0.25)
        ) | dict(seeds)
        toxic_ids, clean_counts = _index_examples_by_term(
            examples, ToxicityModel(candidates, grammar=grammar)
        )

        def reweight_term(term: str) -> Term:
            kind, prior = candidates[term]
            toxic_count = len(toxic_ids[term])
            return Term(
                kind,
                (toxic_count + _TERM_PRIOR_WEIGHT * prior)
                / (toxic_count + clean_counts[term] + _TERM_PRIOR_WEIGHT),
            )

        terms = {
            term: reweight_term(term)
            for term in [
                *seeds,
                *_select_covering_terms(toxic_ids, clean_counts, seeds),
            ]
        }
        return ToxicityModel(
            terms,
            _fit_factors(examples, ToxicityModel(terms, grammar=grammar)),
            grammar,
        )
