"""Discretisation of customer fields into a few dozen bins each.

Tree learners only split at bin boundaries, so rows in the same bins are interchangeable.
Pre-aggregating them makes training cost scale with the number of bins rather than customers.
"""

import math
from collections.abc import Sequence
from itertools import product

from pyspark.ml import PipelineModel
from pyspark.ml.feature import (
    Bucketizer,
    SQLTransformer,
    StringIndexerModel,
    VectorAssembler,
)
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, floor, log1p, posexplode, signum

from ebbline.functions.numbers import finite_or_null
from ebbline.operators.encoding import most_frequent_values
from ebbline.schema import CATEGORY_FIELDS
from ebbline.sources.literals import literal_table

# Matches the default maxBins of Spark's tree learners.
MAX_BINS = 32

# Category values below this frequency are usually typos and do not get their own bin.
MIN_VALUE_FRACTION = 0.002

# Numeric values are summarised in histogram buckets 0.1% wide. All finite doubles fit in 1.5
# million buckets, and real charges use a few thousand.
_BUCKETS_PER_LOG_UNIT = 1000


class Binning:
    """Fitted Spark ML stages that add ``<field>_bin`` for each field.

    Numeric fields are split at quantiles and categorical fields keep their most frequent values.
    Every field has an extra bin for missing, rare or unseen values, so no rows are dropped.
    """

    def __init__(self, pipeline: PipelineModel):
        self.pipeline = pipeline
        self._binners = {
            stage.getOutputCol().removesuffix("_bin"): stage
            for stage in pipeline.stages[1:]
        }

    @classmethod
    def fit(
        cls, df: DataFrame, fields: Sequence[str], max_bins: int = MAX_BINS
    ) -> "Binning":
        """Fit bins on rows with numeric charges. The result is independent of partitioning."""
        categorical_fields = [name for name in fields if name in CATEGORY_FIELDS]
        numeric_fields = [name for name in fields if name not in CATEGORY_FIELDS]
        categories = (
            _common_values(df, categorical_fields, max_bins)
            if categorical_fields
            else {}
        )
        cut_points = (
            _quantile_cuts(df, numeric_fields, max_bins) if numeric_fields else {}
        )

        inputs, binners = [], []
        for name in fields:
            params = {
                "inputCol": f"{name}_input",
                "outputCol": f"{name}_bin",
                "handleInvalid": "keep",
            }
            if name in categories:
                inputs.append(f"string({name}) AS {name}_input")
                binners.append(
                    StringIndexerModel.from_labels(categories[name], **params)
                )
            else:
                # Bucketizer treats NaN as missing. Adding zero normalises -0.0 to 0.0.
                is_finite = f"abs(double({name})) < double('inf')"
                inputs.append(
                    f"if({is_finite}, double({name}) + 0, double('nan')) AS {name}_input"
                )
                # Make upper bin edges inclusive, to match the upper bounds of leaves.
                splits = [math.nextafter(cut, math.inf) for cut in cut_points[name]]
                binners.append(
                    Bucketizer(splits=[-math.inf, *splits, math.inf], **params)
                )
        preprocessor = SQLTransformer(
            statement=f"SELECT *, {', '.join(inputs)} FROM __THIS__"
        )
        return cls(PipelineModel([preprocessor, *binners]))

    @property
    def fields(self) -> list[str]:
        """The binned fields, in feature vector order."""
        return list(self._binners)

    @property
    def columns(self) -> list[str]:
        """The names of the bin columns."""
        return [f"{name}_bin" for name in self._binners]

    def cuts(self, field: str) -> list[float]:
        """Return a numeric field's upper bin edges, excluding the unbounded last bin."""
        splits = self._binners[field].getSplits()[1:-1]
        return [math.nextafter(split, -math.inf) for split in splits]

    def size(self, field: str) -> int:
        """Return the number of bins for a field, including the missing-value bin."""
        if field in CATEGORY_FIELDS:
            return len(self._binners[field].labelsArray[0]) + 1
        return len(self.cuts(field)) + 2

    def assembler(self) -> VectorAssembler:
        """Return the stage that assembles the bin columns into the ``features`` vector."""
        return VectorAssembler(inputCols=self.columns, outputCol="features")

    def apply(self, df: DataFrame) -> DataFrame:
        """Add the bin columns, with ML metadata so trees treat only numeric fields as ordered."""

        def with_ml_metadata(field: str) -> Column:
            column = f"{field}_bin"
            ml_attr = {"type": "numeric"}
            if field in CATEGORY_FIELDS:
                ml_attr = {"type": "nominal", "num_vals": self.size(field)}
            return col(column).cast("int").alias(column, metadata={"ml_attr": ml_attr})

        return self.pipeline.transform(df).select(
            *df.columns, *map(with_ml_metadata, self.fields)
        )

    def grid(self, spark: SparkSession) -> DataFrame:
        """Return the Cartesian product of all bins. Only practical for a few fields."""
        cells = product(*(range(self.size(name)) for name in self.fields))
        return literal_table(
            spark, cells, ", ".join(f"{column} int" for column in self.columns)
        )

    def count_cells(self, examples: DataFrame) -> DataFrame:
        """Group by cell (combination of bins) and ``label``, with the row count as ``weight``."""
        binned = self.apply(examples)
        return binned.groupBy(*self.columns, "label").agg(F.count("*").alias("weight"))


def _common_values(
    df: DataFrame, fields: Sequence[str], limit: int
) -> dict[str, list[str]]:
    def drop_rare(counts: dict[str, int]) -> list[str]:
        min_count = MIN_VALUE_FRACTION * sum(counts.values())
        return [value for value, count in counts.items() if count >= min_count]

    return {
        name: drop_rare(counts)
        for name, counts in most_frequent_values(df, fields, limit).items()
    }


def _quantile_cuts(
    df: DataFrame, fields: Sequence[str], n_bins: int
) -> dict[str, list[float]]:
    """Compute cut points that divide each field into ``n_bins`` bins of roughly equal frequency.

    Quantiles come from a log-scale histogram. Unlike sampling or ``approxQuantile``, its counts
    are independent of partitioning, which keeps the models reproducible.
    """
    value = col("value")
    bucket = floor(signum(value) * log1p(F.abs(value)) * _BUCKETS_PER_LOG_UNIT)
    finite_values = array(*(finite_or_null(col(name)) for name in fields))
    histogram = (
        df.select(posexplode(finite_values).alias("field_no", "value"))
        .dropna()
        .groupBy("field_no", bucket.alias("slot"))
        .agg(F.count("*").alias("rows"), F.max(value).alias("top"))
    )
    field_window = Window.partitionBy("field_no")
    crosses_quantile = expr(
        f"so_far * {n_bins} div total > (so_far - rows) * {n_bins} div total"
    )
    boundaries = (
        histogram.withColumns(
            {
                "so_far": F.sum("rows").over(field_window.orderBy("slot")),
                "total": F.sum("rows").over(field_window),
                "has_few_slots": F.count("*").over(field_window) <= n_bins,
            }
        )
        .filter(
            (col("so_far") < col("total")) & (crosses_quantile | col("has_few_slots"))
        )
        .collect()
    )
    # Bucketizer needs at least one cut point, even for a constant field.
    return {
        name: sorted(row.top for row in boundaries if row.field_no == field_no) or [0.0]
        for field_no, name in enumerate(fields)
    }
