"""Predict ticket outcomes from the features available at creation time.

Both models are regularised linear models over categorical features, so a ticket with an unseen value is scored on
its remaining features. They are trained on tickets created before a cutoff and evaluated on later ones.
"""

import json
import logging
from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from typing import ClassVar, Self

from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat_ws,
    greatest,
    isnull,
    least,
    lit,
    log1p,
)

from ticketlake.functions.measures import is_resolved, resolution_hours
from ticketlake.functions.text import normalize_text
from ticketlake.functions.times import midnight, year_of
from ticketlake.models.hashing import build_feature_hasher
from ticketlake.operators.joins import join_summary
from ticketlake.operators.quantiles import exact_median
from ticketlake.sources import files
from ticketlake.sources.scratch import materialize
from ticketlake.sources.tables import Table

log = logging.getLogger(__name__)

_TICKET_TYPE_KEY = ["agency", "problem"]
_KNOWN_AT_CREATION = (*_TICKET_TYPE_KEY, "problem_detail", "borough")
_FEATURES = {
    "by_agency": ("agency",),
    "by_problem": ("tidy_problem",),
    "by_kind": ("agency", "tidy_problem"),
    "by_detail": ("tidy_problem", "problem_detail"),
    "by_agency_detail": ("agency", "problem_detail"),
    "by_area": ("agency", "borough"),
    "by_era": ("agency", "era"),
}


def _with_categories(df: DataFrame, last_year: int | None) -> DataFrame:
    """Add the `categories` feature array, capping the year feature at the last training year."""
    prepared = df.withColumns(
        {
            "tidy_problem": normalize_text(col("problem")),
            "era": least("year", lit(last_year)),
        }
    )
    categories = [
        concat_ws(
            "|",
            lit(name),
            *(coalesce(col(column).cast("string"), lit("?")) for column in columns),
        )
        for name, columns in _FEATURES.items()
    ]
    return prepared.select(*df.columns, array(*categories).alias("categories"))


@dataclass(frozen=True)
class OutcomeModel(ABC):
    """A fitted model. Predicts `constant` if the training set was empty or all its labels were equal."""

    fitted: PipelineModel | None
    constant: float
    last_year: int | None

    no_examples_guess: ClassVar[float]

    @staticmethod
    @abstractmethod
    def estimator(num_examples: int) -> Estimator:
        """Build the estimator, with regularisation inversely proportional to the number of examples."""

    @staticmethod
    @abstractmethod
    def fitted_estimate() -> Column:
        """Extract the predicted `label` from the fitted model's output columns."""

    @staticmethod
    @abstractmethod
    def typical_labels(examples: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Compute the baseline prediction for each group as `typical`."""

    @staticmethod
    @abstractmethod
    def loss(residual: Column) -> Column:
        """Return the loss for a single prediction, given its residual."""

    @classmethod
    def fit(cls, examples: DataFrame) -> Self:
        """Train on tickets with a `label`. Similar examples are aggregated into one weighted row before fitting."""
        group_cols = (
            *_KNOWN_AT_CREATION,
            year_of("created_date").alias("year"),
            F.round("label", 1).alias("bin"),
        )
        train = materialize(
            examples.groupBy(*group_cols).agg(
                F.count("*").alias("weight"), avg("label").alias("label")
            )
        )
        count, min_label, max_label, last_year = train.agg(
            F.sum("weight"), F.min("label"), F.max("label"), F.max("year")
        ).first()
        if min_label == max_label:
            return cls(
                None,
                cls.no_examples_guess if min_label is None else min_label,
                last_year,
            )
        train = _with_categories(train, last_year)
        encoder = build_feature_hasher(train, "categories", "features")
        return cls(
            PipelineModel(
                [encoder, cls.estimator(count).fit(encoder.transform(train))]
            ),
            min_label,
            last_year,
        )

    def score(self, tickets: DataFrame) -> DataFrame:
        """Add the model's prediction to each ticket as `estimate`."""
        if self.fitted is None:
            return tickets.withColumn("estimate", lit(self.constant))
        features = _with_categories(
            tickets.withColumn("year", year_of("created_date")), self.last_year
        )
        return self.fitted.transform(features).select(
            *tickets.columns, self.fitted_estimate().alias("estimate")
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new directory."""
        if self.fitted is not None:
            self.fitted.save(f"{path}/fitted")
        metadata = {
            "is_fitted": self.fitted is not None,
            "constant": self.constant,
            "last_year": self.last_year,
        }
        files.create_text_file(spark, path, "model.json", json.dumps(metadata))
        log.info("%s was saved in %s", type(self).__name__, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model written by `save`."""
        metadata = json.loads(files.read_text(spark, f"{path}/model.json"))
        fitted = PipelineModel.load(f"{path}/fitted") if metadata["is_fitted"] else None
        return cls(fitted, metadata["constant"], metadata["last_year"])

    @classmethod
    def backtest(cls, examples: DataFrame, cutoff: date, path: str) -> DataFrame:
        """Train on the examples created before `cutoff` and score the rest.

        The model is saved to `<path>/model`. The table `<path>/errors` compares its error with that of a baseline
        that predicts the typical label for each agency and problem.
        """
        spark = examples.sparkSession
        examples = materialize(examples)
        is_train = col("created_date") < midnight(cutoff)
        train = examples.filter(is_train)
        model = cls.fit(train)
        model.save(spark, f"{path}/model")
        scored = model.score(examples.filter(~is_train))

        baselines = cls.typical_labels(train, _TICKET_TYPE_KEY)
        baseline = coalesce("typical", cls.typical_labels(train, []).scalar())
        errors = (
            join_summary(scored, baselines, _TICKET_TYPE_KEY, "left")
            .withColumn("baseline", baseline)
            .agg(
                F.count("*").alias("scored_rows"),
                avg(cls.loss(col("estimate") - col("label"))).alias("model_error"),
                avg(cls.loss(col("baseline") - col("label"))).alias("baseline_error"),
            )
        )
        log.info(
            "%s: %s",
            cls.__name__,
            Table(spark, f"{path}/errors").replace(errors).first().asDict(),
        )
        return scored


def _build_training_examples(
    tickets: DataFrame, has_outcome: Column, **outcomes: Column
) -> DataFrame:
    """Select tickets with a known outcome. Duplicated ticket IDs are excluded because their outcome is ambiguous."""
    duplicate_ids = (
        tickets.groupBy("ticket_id")
        .count()
        .filter(col("count") > 1)
        .select("ticket_id")
    )
    examples = (
        tickets.dropna(subset=["ticket_id", "created_date"])
        .filter(has_outcome)
        .withColumns(outcomes)
    )
    examples = examples.select(
        "ticket_id", "created_date", *_KNOWN_AT_CREATION, *outcomes
    )
    return join_summary(examples, duplicate_ids, ["ticket_id"], "left_anti")


class ResolutionTime(OutcomeModel):
    """Estimates ln(1 + hours to close). Huber loss makes the fit robust to closing dates that are decades off."""

    no_examples_guess = 0.0

    @staticmethod
    def examples(tickets: DataFrame) -> DataFrame:
        """Return resolved tickets with their `actual_hours` and `label`."""
        return _build_training_examples(
            tickets,
            is_resolved(),
            actual_hours=resolution_hours(),
            label=log1p(resolution_hours()),
        )

    @staticmethod
    def estimator(num_examples: int) -> Estimator:
        return LinearRegression(
            loss="huber",
            weightCol="weight",
            regParam=1 / num_examples,
            standardization=False,
            maxIter=40,
            tol=1e-4,
        )

    @staticmethod
    def fitted_estimate() -> Column:
        return greatest("prediction", lit(0.0))

    @staticmethod
    def typical_labels(examples: DataFrame, keys: Sequence[str]) -> DataFrame:
        return exact_median(examples, keys, "actual_hours").select(
            *keys, log1p("median").alias("typical")
        )

    @staticmethod
    def loss(residual: Column) -> Column:
        return F.abs(residual)


class MissedDueDate(OutcomeModel):
    """Estimates the probability that a ticket is not closed by its due date."""

    no_examples_guess = 0.5

    @staticmethod
    def examples(tickets: DataFrame, today: date) -> DataFrame:
        """Return tickets due before `today`, with a `missed` flag and its numeric `label`."""
        missed = isnull("closed_date") | (col("closed_date") > col("due_date"))
        return _build_training_examples(
            tickets,
            col("due_date") < midnight(today),
            missed=missed,
            label=missed.cast("double"),
        )

    @staticmethod
    def estimator(num_examples: int) -> Estimator:
        return LogisticRegression(
            weightCol="weight",
            regParam=8 / num_examples,
            standardization=False,
            maxIter=40,
            tol=1e-4,
        )

    @staticmethod
    def fitted_estimate() -> Column:
        return vector_to_array(col("probability"))[1]

    @staticmethod
    def typical_labels(examples: DataFrame, keys: Sequence[str]) -> DataFrame:
        return examples.groupBy(*keys).agg(avg("label").alias("typical"))

    @staticmethod
    def loss(residual: Column) -> Column:
        return residual * residual
