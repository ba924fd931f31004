"""The study's tree ensembles, fitted with Spark ML on binned rows.

Twenty boosted trees of depth ten make 200 passes over their input, so rows are pre-aggregated into
weighted cells, at most 2,048 for the two charge fields. The source table is scanned twice
regardless of size: once to fit the bins and once to aggregate. Random forests bootstrap individual
rows, so they train on unweighted rows instead.
"""

import math
import warnings
from collections.abc import Callable, Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    RandomForestClassifier,
)
from pyspark.ml.feature import IndexToString
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    floor,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from ebbline.functions.splits import SEED
from ebbline.models.binning import MAX_BINS, Binning
from ebbline.operators.reshape import with_column_no_pushdown
from ebbline.schema import CHARGE_FIELDS, OUTCOMES
from ebbline.sources.workspace import checkpoint

# Hyperparameters from the study.
MAX_DEPTH = 10
BOOSTED_TREES = 20
STEP_SIZE = 0.1
FOREST_TREES = 50

# Trees of depth ten stabilise well before this many rows (20,000 per possible leaf).
MAX_FOREST_ROWS = 20_000_000

# Models with at most this many bin combinations are scored once per combination, not per row.
MAX_LOOKUP_CELLS = 10_000

_ONE_PARTITION_INSTANCES = 2_048
_MAX_PARTITION_INSTANCES = 250_000
_ROWS_PER_STEP = 1_000

SCORE_COLUMNS = ("probability", "prediction", "predicted_churn")

TreeClassifier = GBTClassifier | RandomForestClassifier


def boosted_trees(
    max_depth: int = MAX_DEPTH, trees: int = BOOSTED_TREES
) -> GBTClassifier:
    """Create a GBT classifier with logistic loss. Frequent checkpoints keep its tasks small."""
    return GBTClassifier(
        maxIter=trees,
        maxDepth=max_depth,
        stepSize=STEP_SIZE,
        seed=SEED,
        checkpointInterval=2,
    )


def random_forest(
    max_depth: int = MAX_DEPTH, trees: int = FOREST_TREES
) -> RandomForestClassifier:
    """Create a random forest classifier."""
    return RandomForestClassifier(numTrees=trees, maxDepth=max_depth, seed=SEED)


class ChurnModel:
    """A fitted ensemble with its binning stages and label names.

    It is stored as a standard ``PipelineModel``, so Spark ML can load and apply it directly.
    """

    def __init__(self, pipeline: PipelineModel):
        self._pipeline = pipeline
        *binning_stages, self._assembler, self.ensemble, self._label_names = (
            pipeline.stages
        )
        self.binning = Binning(PipelineModel(binning_stages))
        self.raw_score = (
            "margin" if isinstance(self.ensemble, GBTClassificationModel) else "votes"
        )

    @classmethod
    def load(cls, path: str) -> "ChurnModel":
        """Load a model written by :meth:`save`."""
        return cls(PipelineModel.load(path))

    def save(self, path: str) -> None:
        """Save the model to a new directory."""
        self._pipeline.save(path)

    def score(self, df: DataFrame) -> DataFrame:
        """Add a raw score, ``probability``, ``prediction`` and ``predicted_churn``.

        The raw score is ``margin`` for boosted trees (on the deployed model's scale) or ``votes``
        for a forest (the sum of its trees' probabilities). Charges must already be numeric.
        """
        binned = self.binning.apply(df)
        if math.prod(map(self.binning.size, self.binning.fields)) <= MAX_LOOKUP_CELLS:
            lookup = broadcast(self.score_cells(self.binning.grid(df.sparkSession)))
            scored = binned.join(lookup, self.binning.columns, "left")
        else:
            scored = self.score_cells(binned)
        return scored.select(*df.columns, self.raw_score, *SCORE_COLUMNS)

    def score_cells(self, binned: DataFrame) -> DataFrame:
        """Add the score columns to rows that are already binned."""
        probability = vector_to_array(col("probability"))[1]
        assembled = self._assembler.transform(binned)
        # Without this barrier, the generated code is too large to compile with many fields.
        assembled = with_column_no_pushdown(assembled, "features", col("features"))
        scored = self.ensemble.transform(assembled).select(
            *binned.columns,
            vector_to_array(col("rawPrediction"))[1].alias(self.raw_score),
            probability.alias("probability"),
            (probability > 0.5).cast("double").alias("prediction"),
        )
        return self._label_names.transform(scored)

    def staged_log_loss(self, cells: DataFrame) -> list[float | None]:
        """Return a boosted model's mean log loss on weighted cells after each iteration."""
        if cells.isEmpty():
            return [None] * self.ensemble.getNumTrees
        # Spark's logistic loss is twice the negative log likelihood.
        losses = self.ensemble.evaluateEachIteration(self._assembler.transform(cells))
        return [loss / 2 for loss in losses]


class TrainingSet:
    """Labelled rows aggregated into weighted cells, reusable across model fits."""

    def __init__(
        self,
        examples: DataFrame,
        fields: Sequence[str] = CHARGE_FIELDS,
        max_bins: int = MAX_BINS,
    ):
        self.binning = Binning.fit(examples, fields, max_bins)
        self.cells = checkpoint(self.binning.count_cells(examples))

    def fit(
        self, classifier: TreeClassifier, max_forest_rows: int = MAX_FOREST_ROWS
    ) -> ChurnModel:
        """Fit an ensemble. Boosting on weighted cells gives the same trees as on all binned rows.

        A random forest always bootstraps individual rows. Above ``max_forest_rows`` labelled rows,
        it trains on a proportional stratified sample of about that size.
        """
        assembler = self.binning.assembler()
        is_forest = isinstance(classifier, RandomForestClassifier)
        instances = self.instances(
            assembler.transform, max_forest_rows if is_forest else None
        )
        params = {
            classifier.weightCol: "weight",
            classifier.maxBins: max(2, *map(self.binning.size, self.binning.fields)),
        }
        # Copy the model to drop its training summary, which would pull the session into every task.
        # A session that has ever used an Observation cannot be serialised.
        ensemble = classifier.fit(instances, params).copy()
        decoder = IndexToString(
            inputCol="prediction", outputCol="predicted_churn", labels=OUTCOMES
        )
        stages = [*self.binning.pipeline.stages, assembler, ensemble, decoder]
        return ChurnModel(PipelineModel(stages))

    def instances(
        self,
        add_features: Callable[[DataFrame], DataFrame],
        sample_size: int | None = None,
    ) -> DataFrame:
        """Return the training instances as ``features``, ``label`` and ``weight``.

        These are the weighted cells or, if it is set, up to about ``sample_size`` unweighted rows.
        Ordering and partitioning depend only on the data, so fits are reproducible.
        """
        cells = self.cells
        keys = [*self.binning.columns, "label"]
        n_instances, n_rows = cells.agg(count("*"), F.sum("weight")).first()
        if not n_instances:
            warnings.warn(
                "No labelled rows to train on: the model will give even odds."
            )
            cells = self._even_odds()
            n_instances = 1
            n_rows = 1
        if sample_size:
            n_instances = min(n_rows, sample_size)
            cells = _sample_unweighted_rows(cells, keys, n_instances / n_rows)
            keys = [*keys, "copy"]
        label_metadata = {"ml_attr": {"type": "nominal", "vals": list(OUTCOMES)}}
        return checkpoint(
            cells.repartition(_num_partitions(n_instances), *keys)
            .sortWithinPartitions(*keys)
            .withMetadata("label", label_metadata)
            .transform(add_features)
            .select("features", "label", "weight")
        )

    def _even_odds(self) -> DataFrame:
        """Build a fallback training set with one row per label, all in the same cell."""
        first_bins = [
            lit(0).alias(column, metadata=self.cells.schema[column].metadata)
            for column in self.binning.columns
        ]
        return self.cells.sparkSession.range(len(OUTCOMES)).select(
            *first_bins, col("id").cast("double").alias("label"), lit(1).alias("weight")
        )


def _sample_unweighted_rows(
    cells: DataFrame, keys: Sequence[str], fraction: float
) -> DataFrame:
    """Explode ``fraction`` of each cell's weight into numbered rows of weight 1.

    A hash of the keys decides whether each count rounds up or down. To avoid skew, cells are first
    split into chunks so that a hot cell is exploded across many tasks.
    """
    jitter = pmod(xxhash64(lit(SEED), *keys), 1 << 20) / (1 << 20)
    weight, start = col("weight"), col("first")
    return (
        cells.withColumn("weight", floor(weight * fraction + jitter))
        .filter(weight > 0)
        .withColumn("first", explode(sequence(lit(1), weight, lit(_ROWS_PER_STEP))))
        .repartition(cells.sparkSession.sparkContext.defaultParallelism, *keys, "first")
        .withColumn(
            "copy", explode(sequence(start, least(start + _ROWS_PER_STEP - 1, weight)))
        )
        .withColumn("weight", lit(1))
    )


def _num_partitions(n_instances: int) -> int:
    """Choose a partition count that balances the scan and merge costs of a training pass.

    Each pass scans the partitions in parallel and then merges their statistics. The count grows with
    the square root of ``n_instances``, until a partition would be too large to cache.
    """
    balanced_count = math.sqrt(n_instances / _ONE_PARTITION_INSTANCES)
    return math.ceil(max(balanced_count, n_instances / _MAX_PARTITION_INSTANCES))
