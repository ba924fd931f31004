"""Logistic regression models whose scores decompose into per-feature contributions."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    count,
    exp,
    get,
    lit,
    posexplode,
    sort_array,
)

from ebbline.functions.numbers import sum_or_zero
from ebbline.models.binning import Binning
from ebbline.models.ensembles import TrainingSet
from ebbline.operators.reshape import with_column_no_pushdown
from ebbline.sources.literals import literal_table
from ebbline.sources.workspace import checkpoint


def logistic_coefficients(examples: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Fit an unregularised logistic regression of ``label`` on numeric fields; one row per term.

    Duplicate rows are aggregated and weighted by their count, which preserves the likelihood.
    The coefficients are null if the input is empty.
    """
    feature_cols = [col(name).cast("double").alias(name) for name in fields]
    weighted = checkpoint(
        examples.groupBy(*feature_cols, "label").agg(count("*").alias("weight"))
    )
    row_count = weighted.agg(sum_or_zero("weight")).first()[0]
    coefficients = [None] * (len(fields) + 1)
    if row_count:
        vectors = VectorAssembler(
            inputCols=list(fields), outputCol="features"
        ).transform(weighted)
        model = LogisticRegression(
            family="binomial", weightCol="weight", tol=1e-14
        ).fit(vectors)
        coefficients = [model.intercept, *model.coefficients.toArray().tolist()]
    return literal_table(
        examples.sparkSession,
        (
            (term, value, row_count)
            for term, value in zip(["intercept", *fields], coefficients)
        ),
        "term string, coefficient double, row_count bigint",
    )


@dataclass(frozen=True)
class Scorecard:
    """An additive churn model: the log odds are ``base`` plus the points for each field's bin.

    Each field's points are mean-centred over the training rows, so they give that field's exact
    contribution relative to the average customer.
    """

    binning: Binning
    base: float
    points: Mapping[str, Sequence[float]]

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        fields: Sequence[str],
        num_bins: int = 10,
        reg_param: float = 0.001,
    ) -> "Scorecard":
        """Fit a ridge logistic regression on the bins, shrinking rare bins' weights towards zero."""
        training_set = TrainingSet(examples, fields, num_bins)
        binning = training_set.binning
        sizes = [binning.size(name) for name in fields]
        vectors = training_set.instances(partial(_one_hot, binning))
        model = LogisticRegression(
            weightCol="weight", regParam=reg_param, standardization=False, tol=1e-5
        ).fit(vectors)
        bin_freqs = vectors.select(
            Summarizer.mean(col("features"), col("weight"))
        ).first()[0]
        offsets = np.cumsum(sizes)[:-1]
        weights = np.split(model.coefficients.toArray(), offsets)
        means = [
            w @ freqs
            for w, freqs in zip(weights, np.split(bin_freqs.toArray(), offsets))
        ]
        points = {
            name: (w - mean).tolist() for name, w, mean in zip(fields, weights, means)
        }
        return cls(binning, float(model.intercept + sum(means)), points)

    def score(self, df: DataFrame) -> DataFrame:
        """Add a ``points`` array with one entry per field, and the resulting churn ``probability``."""
        points = [
            get(lit(list(values)), f"{name}_bin")
            for name, values in self.points.items()
        ]
        scored = with_column_no_pushdown(
            self.binning.apply(df), "points", array(*points)
        )
        log_odds = sum((get("points", i) for i in range(len(points))), lit(self.base))
        probability = 1 / (1 + exp(-log_odds))
        return scored.select(*df.columns, "points", probability.alias("probability"))

    def reasons(self, df: DataFrame, keep: Sequence[str], top_n: int = 3) -> DataFrame:
        """Return the ``top_n`` largest positive field contributions for each row predicted to churn."""
        terms = arrays_zip(
            col("points").alias("contribution"),
            lit(list(self.points)).alias("field_name"),
            array(*(col(name).cast("string") for name in self.points)).alias(
                "field_value"
            ),
        )
        top_terms = F.slice(sort_array(terms, asc=False), 1, top_n)
        return (
            self.score(df)
            .filter(col("probability") > 0.5)
            .select(
                *keep, "probability", posexplode(top_terms).alias("position", "term")
            )
            .filter(col("term.contribution") > 0)
            .select(
                *keep,
                "probability",
                (col("position") + 1).alias("reason_rank"),
                "term.field_name",
                "term.field_value",
                "term.contribution",
            )
        )


def _one_hot(binning: Binning, cells: DataFrame) -> DataFrame:
    """One-hot encode every field's bins into ``features``, including bins absent from the data."""
    nominal_cols = [
        col(column).alias(
            column, metadata={"ml_attr": {"type": "nominal", "num_vals": size}}
        )
        for column, size in zip(binning.columns, map(binning.size, binning.fields))
    ]
    cells = cells.select(*nominal_cols, "label", "weight")
    encoded_cols = [f"{name}_flags" for name in binning.fields]
    encoder = OneHotEncoder(
        inputCols=binning.columns, outputCols=encoded_cols, dropLast=False
    )
    assembler = VectorAssembler(inputCols=encoded_cols, outputCol="features")
    return assembler.transform(encoder.fit(cells).transform(cells))
