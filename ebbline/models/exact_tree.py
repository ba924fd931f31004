"""A shallow decision tree that uses exact split finding instead of sampled bins.

The tree is grown level by level. One Spark job counts rows per node, field and value, computes
cumulative sums over the values and selects each node's best split; only those splits are collected.
"""

from collections.abc import Collection, Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    dense_rank,
    lit,
    posexplode,
    struct,
    when,
)

from ebbline.functions.numbers import exact_product
from ebbline.functions.outcomes import churn_counts
from ebbline.operators.ordering import with_running_totals
from ebbline.sources.literals import literal_table

_NODE_SCHEMA = "node_no int, row_count bigint, churned bigint, split_field string, threshold double"


@dataclass
class _Node:
    node_no: int
    row_count: int
    churned: int
    split_field: str | None = None
    threshold: float | None = None

    def children(self, left_rows: int, left_churned: int) -> list["_Node"]:
        return [
            _Node(2 * self.node_no, left_rows, left_churned),
            _Node(
                2 * self.node_no + 1,
                self.row_count - left_rows,
                self.churned - left_churned,
            ),
        ]

    def route(self) -> Column:
        """Return the child node number for rows in this node, and null for all other rows."""
        goes_right = (col(self.split_field) > self.threshold).cast("int")
        return when(col("node_no") == self.node_no, 2 * self.node_no + goes_right)


def grow_tree(examples: DataFrame, fields: Sequence[str], max_depth: int) -> DataFrame:
    """Fit a tree on numeric ``fields`` by greedily minimising Gini impurity; return one row per node.

    Node ``k`` routes rows at or below its threshold to ``2k`` and the rest to ``2k + 1``. Ties are
    broken by field order, then by lowest threshold. A node is a leaf if no split reduces impurity.
    """
    feature_cols = [col(name).cast("double").alias(name) for name in fields]
    samples = examples.select(*feature_cols, "churn", lit(1).alias("node_no"))
    level = [_Node(1, *samples.agg(*churn_counts()).first())]
    nodes = list(level)

    for _ in range(max_depth):
        impure_nodes = {
            node.node_no: node for node in level if 0 < node.churned < node.row_count
        }
        level, routes = [], []
        for split in (
            _best_splits(samples, fields, impure_nodes.values()) if impure_nodes else ()
        ):
            node = impure_nodes[split.node_no]
            # A split reduces impurity if and only if a child's churn rate differs from its parent's.
            if split.left_churned * node.row_count != node.churned * split.left_rows:
                node.split_field, node.threshold = fields[split.field_no], split.value
                level += node.children(split.left_rows, split.left_churned)
                routes.append(node.route())
        if not level:
            break
        nodes += level
        samples = samples.withColumn("node_no", coalesce(*routes))
    return literal_table(
        examples.sparkSession, sorted(map(astuple, nodes)), _NODE_SCHEMA
    )


def _best_splits(
    samples: DataFrame, fields: Sequence[str], nodes: Collection[_Node]
) -> list[Row]:
    """Return the lowest-impurity split per node, omitting nodes where every field is constant."""
    candidates = with_running_totals(
        samples.filter(col("node_no").isin([node.node_no for node in nodes]))
        .select(
            "node_no", "churn", posexplode(array(*fields)).alias("field_no", "value")
        )
        .groupBy("node_no", "field_no", "value")
        .agg(*churn_counts()),
        order_by=["value"],
        totals={"left_rows": "row_count", "left_churned": "churned"},
        group_by=["node_no", "field_no"],
    )

    def node_stat(attr: str) -> Column:
        cases = (
            when(col("node_no") == node.node_no, getattr(node, attr)) for node in nodes
        )
        return coalesce(*cases)

    left_rows = col("left_rows")
    left_churned = col("left_churned")
    right_rows = node_stat("row_count") - left_rows
    right_churned = node_stat("churned") - left_churned
    counts = (left_rows, left_churned, right_rows, right_churned)
    split = struct(
        *_exact_impurity(*counts), "field_no", "value", "left_rows", "left_churned"
    )
    # Exact arithmetic is slow, so prefilter candidates by approximate impurity. Rounding error can
    # push the best split to rank 2, but no further.
    approx_rank = dense_rank().over(Window.partitionBy("node_no").orderBy("rough"))
    return (
        candidates.filter(right_rows > 0)
        .withColumn("rough", _approx_impurity(*counts))
        .withColumn("rough_place", approx_rank)
        .filter(col("rough_place") <= 2)
        .groupBy("node_no")
        .agg(F.min(split).alias("best"))
        .select("node_no", "best.*")
        .collect()
    )


def _approx_impurity(
    rows_a: Column, churned_a: Column, rows_b: Column, churned_b: Column
) -> Column:
    impurity_a = churned_a / rows_a * (rows_a - churned_a)
    return (impurity_a + churned_b / rows_b * (rows_b - churned_b)).cast("float")


def _exact_impurity(
    rows_a: Column, churned_a: Column, rows_b: Column, churned_b: Column
) -> list[Column]:
    """Sum ``churned * retained / rows`` over both children, as integer and fractional parts.

    Adding the two quotients as doubles could order mathematically equal splits arbitrarily.
    """
    numerator_a = exact_product(churned_a, rows_a - churned_a, rows_b)
    numerator_b = exact_product(churned_b, rows_b - churned_b, rows_a)
    numerator = numerator_a + numerator_b
    denominator = exact_product(rows_a, rows_b)
    return [
        call_function("div", numerator, denominator).alias("whole"),
        ((numerator % denominator).cast("double") / denominator.cast("double")).alias(
            "remainder"
        ),
    ]
