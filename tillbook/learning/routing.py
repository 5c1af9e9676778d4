"""Supervised classification of free-text requests by report dimension and period."""

import datetime as dt
import logging
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.measures import mean
from tillbook.functions.text import is_blank
from tillbook.learning.classifier import TermClassifier, join_labels
from tillbook.operators.grouping import aggregate
from tillbook.session import run_jobs_concurrently
from tillbook.workspace import materialize

log = logging.getLogger(__name__)

# Maps each label column to its prediction column.
PREDICTION_COLUMNS = {
    "label_dimension": "predicted_dimension",
    "label_period": "predicted_period",
}
_SMOOTHING = 0.5


def normalize_text(text: Column) -> Column:
    """Normalize ``text`` to lowercase words separated by single spaces. Null becomes an empty string."""
    return F.trim(
        F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]++", " ")
    )


def extract_request_terms() -> Column:
    """Extract word unigrams and bigrams from ``request_text``."""
    text = normalize_text(F.col("request_text"))
    unigrams = F.regexp_extract_all(text, F.lit(r"\S++"), 0)
    bigrams = F.regexp_extract_all(text, F.lit(r"(?<!\S)(?=(\S++ \S++))\S++"), 1)
    return F.concat(unigrams, bigrams)


class RequestRouter:
    """Routes requests using one classifier per label column. Existing labels are ignored at prediction time."""

    def __init__(self, classifiers: dict[str, TermClassifier]):
        self._classifiers = classifiers

    @classmethod
    def train(cls, requests: DataFrame) -> "RequestRouter":
        terms = extract_request_terms()
        jobs = [
            partial(
                TermClassifier.train,
                requests.select("request_text", label),
                terms,
                label,
                _SMOOTHING,
            )
            for label in PREDICTION_COLUMNS
        ]
        return cls(
            dict(
                zip(
                    PREDICTION_COLUMNS,
                    run_jobs_concurrently(requests.sparkSession, jobs),
                )
            )
        )

    def save(self, spark: SparkSession, path: str) -> None:
        jobs = [
            partial(classifier.save, f"{path}/{label}")
            for label, classifier in self._classifiers.items()
        ]
        run_jobs_concurrently(spark, jobs)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "RequestRouter":
        jobs = [
            partial(TermClassifier.load, spark, f"{path}/{label}")
            for label in PREDICTION_COLUMNS
        ]
        return cls(dict(zip(PREDICTION_COLUMNS, run_jobs_concurrently(spark, jobs))))

    def word_counts(self) -> DataFrame:
        """Return the count (``weight``) and ``share`` of dimension-labelled requests containing each ``word``."""
        term_counts = self._classifiers["label_dimension"].term_counts()
        return term_counts.filter(~F.col("term").contains(" ")).toDF(
            "word", "weight", "share"
        )

    def predict(self, requests: DataFrame, min_confidence: float = 0.0) -> DataFrame:
        """Add ``predicted_dimension`` and ``predicted_period``."""
        terms = extract_request_terms()
        jobs = [
            partial(
                self._classifiers[label].label_bags,
                requests,
                terms,
                pred_col,
                min_confidence,
            )
            for label, pred_col in PREDICTION_COLUMNS.items()
        ]
        return join_labels(
            requests, terms, run_jobs_concurrently(requests.sparkSession, jobs)
        )


def compute_routing_accuracy(predictions: DataFrame) -> dict[str, float | None]:
    """Compute accuracy per label column over labelled requests with non-blank text."""
    aggs = {
        label: mean((F.col(label) == F.col(pred_col)).cast("int"))
        for label, pred_col in PREDICTION_COLUMNS.items()
    }
    return (
        aggregate(predictions.filter(~is_blank(F.col("request_text"))), [], **aggs)
        .first()
        .asDict()
    )


def classify_requests(
    requests: DataFrame, cutoff: dt.date, model_path: str
) -> tuple[DataFrame, dict[str, float | None]]:
    """Train on requests before ``cutoff``, save and reload the model, then classify the holdout requests.

    Returns the holdout requests with their predictions, and the accuracy on the labelled subset.
    """
    spark = requests.sparkSession
    is_holdout = F.to_date("submitted_at") >= cutoff
    RequestRouter.train(requests.filter(~is_holdout)).save(spark, model_path)
    predictions = materialize(
        RequestRouter.load(spark, model_path).predict(requests.filter(is_holdout))
    )
    accuracy = compute_routing_accuracy(predictions)
    log.info("Accuracy on the labelled requests from %s on: %s", cutoff, accuracy)
    return predictions, accuracy
