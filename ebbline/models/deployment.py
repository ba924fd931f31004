"""Compare a retrained two-charge model with the deployed model and export its leaf table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    get,
    inline,
    lit,
    sqrt,
    struct,
)

from ebbline.functions.numbers import safe_divide
from ebbline.models.ensembles import ChurnModel
from ebbline.models.leaves import AXES, score_with_leaves

# Sentinel for an unbounded end of a range in the leaf table.
OPEN_END = 1e9


def compare_with_deployed(
    test_df: DataFrame, leaves: DataFrame, model: ChurnModel
) -> DataFrame:
    """Return one row comparing the accuracy of the deployed ``leaves`` and ``model`` on a test set.

    ``mcnemar_z`` is McNemar's statistic, based on the rows only one model classifies correctly.
    Above 2, the new model's improvement is unlikely to be due to chance.
    """
    is_correct = col("prediction") == col("label")
    baseline = score_with_leaves(test_df, leaves).select(
        *test_df.columns, is_correct.alias("was_right")
    )
    improved = col("only_retrained_right")
    regressed = col("only_deployed_right")
    return (
        model.score(baseline)
        .agg(
            count("*").alias("test_rows"),
            avg(col("was_right").cast("int")).alias("deployed_accuracy"),
            avg(is_correct.cast("int")).alias("retrained_accuracy"),
            count_if(col("was_right") & ~is_correct).alias("only_deployed_right"),
            count_if(is_correct & ~col("was_right")).alias("only_retrained_right"),
        )
        .withColumn(
            "mcnemar_z", safe_divide(improved - regressed, sqrt(improved + regressed))
        )
    )


def leaf_table(spark: SparkSession, model: ChurnModel) -> DataFrame:
    """Export boosted trees fitted on the two charge fields in the ``model_leaves`` schema.

    Every tree is evaluated on every cell (combination of bins). The cells assigned to a leaf form a
    rectangle whose outermost bins give the leaf's bounds.
    """
    cells = model.binning.grid(spark)
    trees = model.ensemble.trees
    for axis in AXES:
        cells = cells.filter(
            col(_bin(axis)) <= len(model.binning.cuts(f"{axis}_charges"))
        )
    cells = model.binning.assembler().transform(cells)

    leaf_structs, leaf_offset = [], 0
    for tree_no, (tree, weight) in enumerate(zip(trees, model.ensemble.treeWeights)):
        leaf_col = f"leaf_{tree_no}"
        value_col = f"value_{tree_no}"
        cells = tree.transform(
            cells, {tree.leafCol: leaf_col, tree.predictionCol: value_col}
        )
        leaf_struct = struct(
            (col(leaf_col).cast("bigint") + leaf_offset).alias("leaf_id"),
            lit(tree_no).alias("tree_no"),
            (col(value_col) * weight).cast("decimal(9,6)").alias("leaf_value"),
        )
        leaf_structs.append(leaf_struct)
        leaf_offset += (tree.numNodes + 1) // 2

    def bounds(axis: str) -> list[Column]:
        edges = lit([-OPEN_END, *model.binning.cuts(f"{axis}_charges"), OPEN_END])
        return [
            get(edges, F.min(_bin(axis))).alias(f"{axis}_low"),
            get(edges, F.max(_bin(axis)) + 1).alias(f"{axis}_high"),
        ]

    return (
        cells.select(*model.binning.columns, inline(array(*leaf_structs)))
        .groupBy("leaf_id", "tree_no")
        .agg(
            *bounds("monthly"),
            *bounds("total"),
            F.max("leaf_value").alias("leaf_value"),
        )
    )


def _bin(axis: str) -> str:
    return f"{axis}_charges_bin"
