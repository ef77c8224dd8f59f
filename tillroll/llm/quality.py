"""A document quality classifier fitted by co-training (Blum and Mitchell, COLT 1998).

One classifier uses content features: characters, words and repetition. The other uses page metadata: the configured
columns and the line layout. In each round, both score every unlabelled document in the corpus, and each is refitted
with the other's high-confidence pseudo-labels. Finally, each view is calibrated on out-of-fold predictions for the
labelled documents, and the score is computed from a weighted sum of the two calibrated logits.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    get,
    greatest,
    lit,
    log1p,
    posexplode,
    spark_partition_id,
    struct,
    when,
)

from tillroll.functions.text import named
from tillroll.llm.arrays import to_matrix, matrix_to_list_array, iter_text_slices
from tillroll.llm.columns import hash_bucket
from tillroll.llm.logistic import AdditiveModel, fit_logistic, sigmoid
from tillroll.llm.samples import sample_labels, hash_fraction
from tillroll.llm.scratch import Scratch
from tillroll.llm.text_signals import compute_text_signals

VIEWS = ("content", "metadata")

_CATEGORIES = 64
_NUM_FOLDS = 4
_PSEUDO_LABEL_WEIGHT = 0.25
_GATHERERS = 1024


@dataclass(frozen=True)
class Metadata:
    """Page metadata columns: numeric ``amounts`` such as length, and ``categories`` such as source."""

    amounts: Sequence[str] = ("n_chars",)
    categories: Sequence[str] = ("lang", "source")

    def as_numbers(self) -> Column:
        """Build an array of log-scaled amounts (-1 if null, negative or non-finite) followed by hashed categories."""
        numeric_cols = (named(name).try_cast("double") for name in self.amounts)
        return array(
            *(
                when((col >= 0) & (col < float("inf")), log1p(col)).otherwise(-1.0)
                for col in numeric_cols
            ),
            *(
                hash_bucket(_CATEGORIES, lit(name), named(name).cast("string"))
                for name in self.categories
            ),
        ).cast("array<double>")


def _extract_view_features(
    texts: pa.Array, metadata_features: pa.Array
) -> list[np.ndarray]:
    content, layout = map(
        np.vstack,
        zip(*(compute_text_signals(texts[batch]) for batch in iter_text_slices(texts))),
    )
    return [content, np.hstack([layout, to_matrix(metadata_features)])]


@dataclass(frozen=True)
class QualityModel:
    """Two ``classifiers``, a calibration intercept and slope for each, and the weights that combine their logits.

    ``exchanged`` counts each view's pseudo-labels in the last round. A model without classifiers is untrained.
    """

    metadata: Metadata
    classifiers: Sequence[AdditiveModel] = ()
    calibrations: Sequence[np.ndarray] = ()
    combination: Sequence[float] = (0.0,)
    exchanged: Sequence[int] = (0, 0)

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a ``quality`` column with the probability that each document is high quality, without a shuffle.

        Texts that are null or have no words score 0. Long texts are not truncated, null metadata is treated as a
        distinct value, and identical rows get identical scores.
        """
        bias, *weights = self.combination
        ensemble = list(zip(self.classifiers, self.calibrations, weights))

        @arrow_udf("double")
        def predict_quality(texts: pa.Array, metadata_features: pa.Array) -> pa.Array:
            views = _extract_view_features(texts, metadata_features)
            logits = np.full(len(texts), bias)
            for features, (classifier, (intercept, slope), weight) in zip(
                views, ensemble
            ):
                logits += weight * (intercept + slope * classifier.logits(features))
            return pa.array(np.where(views[0][:, 0] > 0, sigmoid(logits), 0))

        # Mark the UDF as nondeterministic so that a filter on the score does not evaluate it twice.
        return docs.withColumn(
            "quality",
            predict_quality.asNondeterministic()("text", self.metadata.as_numbers()),
        )


def _sample_pseudo_labels(
    unlabelled_df: DataFrame,
    classifiers: Sequence[AdditiveModel],
    quotas: Sequence[int],
    confidence: float,
) -> pa.Table:
    """Sample high-confidence documents for each ``teacher`` view and ``label``, up to that label's quota.

    Sampling is pseudo-random because the highest-confidence documents are similar and the least informative.
    """

    @arrow_udf("array<double>")
    def predict_proba(content: pa.Array, metadata: pa.Array) -> pa.Array:
        logits = [
            model.logits(to_matrix(features))
            for model, features in zip(classifiers, (content, metadata))
        ]
        return matrix_to_list_array(sigmoid(np.stack(logits, axis=1)))

    def take_top_k(df: DataFrame, *extra_keys: str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy("teacher", "label", *extra_keys).orderBy("lot")
        )
        return df.withColumn("place", row_number).filter(F.col("place") <= max(quotas))

    confident_df = (
        unlabelled_df.select(
            *VIEWS, "lot", posexplode(predict_proba(*VIEWS)).alias("teacher", "chance")
        )
        .filter(greatest("chance", 1 - F.col("chance")) >= confidence)
        .withColumns(
            {
                "label": (F.col("chance") > 0.5).cast("int"),
                "gatherer": spark_partition_id() % _GATHERERS,
            }
        )
    )
    sampled_df = take_top_k(take_top_k(confident_df, "gatherer")).filter(
        F.col("place") <= get(lit(quotas), "label")
    )
    return sampled_df.select(*VIEWS, "label", "lot", "teacher").toArrow().sort_by("lot")


def _fit_view(
    model: AdditiveModel, view: int, labelled: pa.Table, pseudo_labelled: pa.Table
) -> AdditiveModel:
    """Fit one view's classifier on the labelled documents and the other view's pseudo-labels."""
    from_other_view = pseudo_labelled.filter(pc.field("teacher") != view)
    features, labels = (
        pa.chunked_array(
            labelled[name].chunks + from_other_view[name].chunks, labelled[name].type
        )
        for name in (VIEWS[view], "label")
    )
    weights = np.repeat(
        [1, _PSEUDO_LABEL_WEIGHT], [len(labelled), len(from_other_view)]
    )
    return model.fitted(to_matrix(features), labels.to_numpy(), weights)


def _out_of_fold_logits(
    model: AdditiveModel, view: int, labelled: pa.Table, pseudo_labelled: pa.Table
) -> np.ndarray:
    features = to_matrix(labelled[VIEWS[view]])
    folds = np.arange(len(labelled)) % _NUM_FOLDS
    logits = np.zeros(len(labelled))
    for fold in range(_NUM_FOLDS):
        fold_model = _fit_view(
            model, view, labelled.filter(folds != fold), pseudo_labelled
        )
        logits[folds == fold] = fold_model.logits(features[folds == fold])
    return logits


def _fit_logit_weights(logits: Sequence[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """Fit an intercept and one weight per logit to predict the labels, regularised towards a simple average."""
    features = np.stack([np.ones(len(labels)), *logits], axis=1)
    prior = np.array([0] + [1 / len(logits)] * len(logits))
    return fit_logistic(features, labels, np.ones(len(labels)), prior, stiffness=1.0)


def co_train(
    docs: DataFrame,
    labels: DataFrame,
    *,
    metadata: Metadata = Metadata(),
    max_labelled: int = 10_000,
    exchanges: int = 3,
    per_exchange: int = 300,
    confidence: float = 0.9,
) -> QualityModel:
    """Fit a model on up to ``max_labelled`` ``labels`` (``doc_id``, ``quality``), using other ``docs`` as unlabelled.

    Training runs for ``exchanges`` rounds. Each view's pseudo-label quota grows by ``per_exchange`` per round and
    follows the class balance of the true labels. Pseudo-labels are resampled every round so errors do not persist.

    Labels other than 0 and 1 are ignored, conflicting labels are resolved by majority vote, and duplicate documents
    count once. If either class is missing, as with an empty table, the model scores every text with words 0.5.
    """

    @arrow_udf("content array<double>, metadata array<double>")
    def extract_features(texts: pa.Array, metadata_features: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(
            [
                matrix_to_list_array(view)
                for view in _extract_view_features(texts, metadata_features)
            ],
            VIEWS,
        )

    with Scratch(docs.sparkSession, "signals") as scratch:
        features_df = scratch.store(
            docs.select(
                "doc_id", extract_features("text", metadata.as_numbers()).alias("views")
            )
            .join(sample_labels(labels, "quality", max_labelled), "doc_id", "left")
            .select(
                "doc_id",
                "views.*",
                "label",
                hash_fraction("doc_id", "views").alias("lot"),
            )
        ).filter(F.col("content")[0] > 0)
        examples = features_df.filter("label IS NOT NULL").groupBy("doc_id")
        examples = examples.agg(
            F.min(struct("lot", *VIEWS, "label")).alias("first")
        ).select("first.*")
        labelled = examples.toArrow().sort_by("lot")
        y_true = labelled["label"].to_numpy()
        if len(set(y_true)) < 2:
            return QualityModel(metadata)

        x_content, x_meta = (to_matrix(labelled[view]) for view in VIEWS)
        base_models = [
            AdditiveModel.shaped_for(x_content, y_true),
            AdditiveModel.shaped_for(
                x_meta[:, : x_meta.shape[1] - len(metadata.categories)],
                y_true,
                _CATEGORIES,
            ),
        ]
        pseudo_labelled = labelled[:0].append_column(
            "teacher", pa.array([], pa.int32())
        )
        classifiers = [
            _fit_view(model, view, labelled, pseudo_labelled)
            for view, model in enumerate(base_models)
        ]
        for round_num in range(1, exchanges + 1):
            quotas = [
                int(np.ceil(round_num * per_exchange * np.mean(y_true == label)))
                for label in (0, 1)
            ]
            pseudo_labelled = _sample_pseudo_labels(
                features_df.filter("label IS NULL"), classifiers, quotas, confidence
            )
            classifiers = [
                _fit_view(model, view, labelled, pseudo_labelled)
                for view, model in enumerate(base_models)
            ]

    oof_logits = [
        _out_of_fold_logits(model, view, labelled, pseudo_labelled)
        for view, model in enumerate(base_models)
    ]
    calibrations = [_fit_logit_weights([logits], y_true) for logits in oof_logits]
    calibrated = [
        intercept + slope * logits
        for (intercept, slope), logits in zip(calibrations, oof_logits)
    ]
    pseudo_counts = np.bincount(
        pseudo_labelled["teacher"].to_numpy(), minlength=len(VIEWS)
    ).tolist()
    return QualityModel(
        metadata,
        classifiers,
        calibrations,
        _fit_logit_weights(calibrated, y_true),
        pseudo_counts,
    )
