"""A semi-supervised document quality classifier based on co-training (Blum and Mitchell, 1998).

One logistic regression model uses only text features and the other only page metadata. In each round, each model's
high-confidence predictions become pseudo-labels for the other. Their calibrated log odds are then combined to score
every document.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunemill.llm.fitting import as_matrix, bounded_sample, minimise, sigmoid
from tunemill.llm.quality_views import MetadataView, TextView, View
from tunemill.llm.tables import read_corpus_table
from tunemill.sources.workspace import Workspace


@dataclass(frozen=True)
class CoTrainingConfig:
    """Co-training hyperparameters.

    The models are fitted on at most ``max_labelled`` labelled documents. In each of the ``rounds``, all unlabelled
    documents are scored, and each view pseudo-labels at most ``pseudo_labels`` of those whose predicted class has a
    probability of at least ``confidence``. Pseudo-labels have sample weight ``pseudo_weight``; true labels have 1.
    """

    metadata: tuple[str, ...] = ("lang", "source", "n_chars")
    rounds: int = 3
    max_labelled: int = 20_000
    pseudo_labels: int = 2_000
    confidence: float = 0.95
    pseudo_weight: float = 0.3
    folds: int = 3
    threshold: float = 0.5

    @property
    def views(self) -> tuple[View, View]:
        """The text view and the metadata view."""
        return TextView(), MetadataView(self.metadata)


@dataclass(frozen=True)
class ViewModel:
    """A calibrated model for one view, with its held-out loss and the pseudo-labels it was trained on (``taught``)."""

    view: View
    weights: np.ndarray
    bias: float
    held_out_loss: float
    taught: pa.Table

    def log_odds(self) -> Column:
        """Return the calibrated log odds that a document is high quality."""
        return self.view.column_scores(self.weights) + self.bias


@dataclass(frozen=True)
class QualityModel:
    """The text and metadata models, with the ``prior`` log odds that a document is high quality."""

    text: ViewModel
    metadata: ViewModel
    prior: float
    threshold: float

    def verdicts(self) -> dict[str, Column]:
        """Build the prediction columns from both views' feature columns. Summing log odds assumes independent views."""
        text = self.text.log_odds()
        metadata = self.metadata.log_odds()
        has_words = F.col(TextView.name)[0] > 0
        quality = F.when(
            has_words, _probability(text + metadata - self.prior)
        ).otherwise(0.0)
        return {
            "quality": quality,
            "kept": quality >= self.threshold,
            "text_quality": _probability(text),
            "metadata_quality": _probability(metadata),
        }

    def keep(self, documents: DataFrame) -> DataFrame:
        """Filter ``documents`` to rows that meet the quality threshold, preserving all columns. Does not shuffle."""
        feature_cols = _view_columns(documents, (self.text.view, self.metadata.view))
        return (
            documents.select(F.struct("*").alias("row"), *feature_cols)
            .filter(self.verdicts()["kept"])
            .select("row.*")
        )


def co_train(
    documents: DataFrame,
    labels: DataFrame,
    config: CoTrainingConfig = CoTrainingConfig(),
) -> tuple[QualityModel, DataFrame]:
    """Train on ``labels`` (``doc_id``, ``quality`` 0 or 1), and return the model and its scores for ``documents``.

    The scores are ``doc_id, quality, kept, text_quality, metadata_quality`` for every row, labelled or not.

    A text that is null or has no words gets quality 0. Null metadata is treated as its own category. Duplicate rows
    are each scored, and a row with a null ``doc_id`` is unlabelled. Null, non-binary and conflicting labels are
    ignored. If either class has fewer labels than folds, training is skipped and every text with words scores 0.5.
    The threshold is inclusive. Other columns are ignored, and empty input produces empty output.
    """
    workspace = Workspace(documents.sparkSession, "quality")
    consensus_labels = (
        labels.filter("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(
            F.when(
                F.min("quality") == F.max("quality"), F.min("quality").cast("double")
            ).alias("label")
        )
    )
    features = documents.select("doc_id", *_view_columns(documents, config.views))
    corpus = workspace.materialize(features.join(consensus_labels, "doc_id", "left"))
    model = _fit_quality_model(corpus.filter(F.col(TextView.name)[0] > 0), config)
    return model, corpus.select(
        "doc_id", *(column.alias(name) for name, column in model.verdicts().items())
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality, and whether it is kept."""
    documents, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return co_train(documents, labels)[1]


def _view_columns(documents: DataFrame, views: tuple[View, View]) -> list[Column]:
    return [view.features(documents).alias(view.name) for view in views]


def _probability(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def _fit_quality_model(corpus: DataFrame, config: CoTrainingConfig) -> QualityModel:
    labelled = bounded_sample(
        corpus.filter("label IS NOT NULL"), config.max_labelled
    ).toArrow()
    empty_table = labelled.slice(0, 0)
    num_positive = int(labelled["label"].to_numpy().sum())
    if min(num_positive, len(labelled) - num_positive) < config.folds:
        untrained = (
            ViewModel(view, np.zeros(view.parameters), 0.0, log(2), empty_table)
            for view in config.views
        )
        return QualityModel(*untrained, 0.0, config.threshold)

    prior = log(num_positive / (len(labelled) - num_positive))
    labelled = labelled.sort_by("label")
    unlabelled = corpus.filter("label IS NULL")

    def retrain(teacher: ViewModel, student: ViewModel, round_number: int) -> ViewModel:
        """Refit ``student`` with pseudo-labels from ``teacher``, keeping the update only if held-out loss improves."""
        confident = _select_pseudo_labels(unlabelled, teacher, prior, config.confidence)
        sample = bounded_sample(confident, config.pseudo_labels, round_number).toArrow()
        already_seen = np.isin(
            sample["doc_id"].to_numpy(), student.taught["doc_id"].to_numpy()
        )
        if already_seen.all():
            return student
        pseudo_labelled = pa.concat_tables(
            [student.taught, sample.filter(~already_seen).cast(labelled.schema)]
        )
        return min(
            student,
            _fit_view(student.view, labelled, pseudo_labelled, config),
            key=lambda model: model.held_out_loss,
        )

    text, metadata = (
        _fit_view(view, labelled, empty_table, config) for view in config.views
    )
    for round_number in range(config.rounds):
        text, metadata = retrain(metadata, text, round_number), retrain(
            text, metadata, round_number
        )
    return QualityModel(text, metadata, prior, config.threshold)


def _select_pseudo_labels(
    unlabelled: DataFrame, teacher: ViewModel, prior: float, confidence: float
) -> DataFrame:
    """Return the documents that ``teacher`` classifies with high confidence, with the predicted ``label``.

    The log odds must also be at least 1 beyond the prior, so that class imbalance alone cannot produce a label.
    """
    logit_threshold = log(confidence / (1 - confidence))
    logits = teacher.log_odds()
    label = F.when(logits >= max(logit_threshold, prior + 1), 1.0).when(
        logits <= min(-logit_threshold, prior - 1), 0.0
    )
    return unlabelled.withColumn("label", label).filter("label IS NOT NULL")


def _fit_view(
    view: View, labelled: pa.Table, pseudo_labelled: pa.Table, config: CoTrainingConfig
) -> ViewModel:
    """Fit a model for one view and calibrate it on out-of-fold scores for the rows with true labels."""
    rows = pa.concat_tables([labelled, pseudo_labelled])
    features = as_matrix(rows[view.name], view.width)
    labels = rows["label"].to_numpy()
    has_true_label = np.arange(len(rows)) < len(labelled)
    sample_weights = np.where(has_true_label, 1.0, config.pseudo_weight)

    oof_scores = np.zeros(len(rows))
    for fold in range(config.folds):
        held_out = has_true_label & (np.arange(len(rows)) % config.folds == fold)
        weights, bias = _fit_logistic_regression(
            view, features[~held_out], labels[~held_out], sample_weights[~held_out]
        )
        oof_scores[held_out] = view.scores(features[held_out], weights) + bias
    slope, intercept, loss = _calibrate(
        oof_scores[has_true_label], labels[has_true_label]
    )

    weights, bias = _fit_logistic_regression(view, features, labels, sample_weights)
    return ViewModel(
        view, slope * weights, float(slope * bias + intercept), loss, pseudo_labelled
    )


def _fit_logistic_regression(
    view: View, features: np.ndarray, labels: np.ndarray, sample_weights: np.ndarray
) -> tuple[np.ndarray, float]:
    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params[:-1]
        logits = view.scores(features, weights) + params[-1]
        errors = sample_weights * (sigmoid(logits) - labels)
        loss = (
            sample_weights @ _log_losses(logits, labels)
            + view.penalty * (weights @ weights) / 2
        )
        return loss, np.append(
            view.gradient(features, errors) + view.penalty * weights, errors.sum()
        )

    params = minimise(objective, view.parameters + 1)
    return params[:-1], params[-1]


def _calibrate(scores: np.ndarray, labels: np.ndarray) -> tuple[float, float, float]:
    """Fit Platt scaling and return its slope, intercept and mean log loss. A negative slope falls back to the prior."""
    num_positive = labels.sum()
    num_negative = (1 - labels).sum()
    targets = np.where(
        labels == 1, (num_positive + 1) / (num_positive + 2), 1 / (num_negative + 2)
    )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        logits = params[0] * scores + params[1]
        errors = sigmoid(logits) - targets
        return _log_losses(logits, targets).sum(), np.array(
            [errors @ scores, errors.sum()]
        )

    slope, intercept = minimise(objective, 2)
    if slope < 0:
        slope = 0.0
        intercept = log(num_positive / num_negative)
    return slope, intercept, _log_losses(slope * scores + intercept, labels).mean()


def _log_losses(logits: np.ndarray, labels: np.ndarray) -> np.ndarray:
    return np.logaddexp(0, logits) - labels * logits
