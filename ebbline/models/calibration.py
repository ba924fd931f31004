"""Isotonic calibration of model probabilities to observed churn, without inverting the ranking."""

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, get, lit

from ebbline.operators.intervals import with_bucket_index
from ebbline.sources.workspace import checkpoint


def calibrate(df: DataFrame, examples: DataFrame, output_col: str) -> DataFrame:
    """Fit an isotonic regression on ``examples`` and add the churn rate for each row's ``margin``.

    A margin takes the prediction of the largest fitted boundary at or below it, falling back to the
    smallest. Examples are pre-aggregated by margin, since a tree model has a limited number of
    distinct margins. The result is null for a null margin, or for all rows if ``examples`` is empty.
    """
    scaled_margin = (col("margin") * 10**6).cast("double")
    churn_rates = checkpoint(
        examples.groupBy(scaled_margin.alias("features")).agg(
            avg("label").alias("label"), count("*").alias("weight")
        )
    )
    if churn_rates.isEmpty():
        return df.withColumn(output_col, lit(None).cast("double"))
    model = IsotonicRegression(weightCol="weight").fit(churn_rates)
    # Apply the fit as a step function, since model.transform would interpolate between boundaries.
    splits = model.boundaries.toArray() - 0.5
    values = model.predictions.toArray().clip(0, 1).tolist()
    bucketed = with_bucket_index(df, "_step", scaled_margin, splits)
    return bucketed.select(
        *df.columns, get(lit(values[:1] + values), "_step").alias(output_col)
    )
