"""Test operators against their Spark built-in equivalents and cover large-input fallbacks."""

import pytest
from pyspark.ml.evaluation import (
    BinaryClassificationEvaluator,
    MulticlassClassificationEvaluator,
)
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    desc,
    expr,
    lit,
    raise_error,
    row_number,
    spark_partition_id,
    when,
)

from ebbline.models.examples import charge_examples, is_scorable, with_typed_charges
from ebbline.models.leaves import score_with_leaves
from ebbline.operators.cleaning import clean
from ebbline.operators.correlations import correlations
from ebbline.operators.crosstabs import outcome_crosstabs
from ebbline.operators.encoding import encode
from ebbline.operators.evaluation import confusion_with_accuracy, quality_metrics
from ebbline.operators.ordering import with_rank, with_running_totals
from ebbline.operators.sequences import consecutive_records
from ebbline.operators.summaries import describe
from ebbline.operators.validation import find_duplicate_keys, validate_fields
from ebbline.plans import cleaning_sql, monitoring_sql
from ebbline.plans.features import labelled_feature_vectors
from ebbline.plans.monitoring import contract_transitions
from ebbline.plans.segmentation import segment_tree
from ebbline.schema import CHARGE_FIELDS
from ebbline.sources.literals import literal_table
from ebbline.sources.tables import read_table
from tests.odd_tables import with_row_ids, record
from tests.support import assert_matches_sql, assert_same_rows, settings


def test_describe_matches_spark(spark, tiny_dir):
    subscribers = read_table(spark, tiny_dir, "subscribers")
    fields = ["tenure", "monthly_charges", "contract"]
    actual = describe(subscribers, fields).toPandas().set_index("field_name")
    expected = subscribers.describe(fields).toPandas().set_index("summary")
    for name in ("tenure", "monthly_charges"):
        stats = actual.loc[name, "value_count":"max_number"]
        assert list(stats) == pytest.approx(list(expected[name].astype(float)))
    assert list(actual.loc["contract", "min_text":]) == list(
        expected.loc["min":, "contract"]
    )


def test_crosstabs_match_spark(spark, tiny_dir):
    df = clean(read_table(spark, tiny_dir, "subscribers")).where("contract <> 'null'")
    actual = outcome_crosstabs(df, ["contract"]).select(
        "field_value", "no_count", "yes_count"
    )
    normalized_df = df.withColumn(
        "churn", expr("if(churn IN ('No', 'Yes'), churn, 'other')")
    )
    expected = normalized_df.crosstab("contract", "churn").select(
        "contract_churn", "No", "Yes"
    )
    assert_same_rows(actual, expected)


def test_correlations_drop_nulls_pairwise_and_return_null_for_constants(spark):
    points = [(1, 2, 0.1), (2, None, 0.1), (3, 9, 0.1), (4, 7, 0.1)]
    df = literal_table(spark, points, "x int, y int, constant double")
    expected = [("x", "y", 3, df.dropna().corr("x", "y")), ("x", "constant", 4, None)]
    assert_same_rows(correlations(df, [("x", "y"), ("x", "constant")]), expected)


def test_vectors_and_labels_match_spark_ml(spark, tiny_dir):
    df = with_typed_charges(read_table(spark, tiny_dir, "subscribers")).where(
        is_scorable()
    )
    vectors = VectorAssembler(
        inputCols=list(CHARGE_FIELDS), outputCol="vector"
    ).transform(df)
    indexer = StringIndexer(inputCol="churn", outputCol="label", handleInvalid="keep")
    expected = indexer.fit(vectors).transform(vectors)
    assert_same_rows(
        labelled_feature_vectors(spark, tiny_dir),
        expected.select("row_id", "churn", vector_to_array("vector"), "label"),
    )


def test_accuracy_and_roc_auc_match_spark_ml(spark, odd_dir):
    examples = charge_examples(read_table(spark, odd_dir, "subscribers"))
    scored = score_with_leaves(examples, read_table(spark, odd_dir, "model_leaves"))
    predictions = scored.select("label", "prediction")
    accuracy = MulticlassClassificationEvaluator(metricName="accuracy").evaluate(
        predictions
    )
    auc = BinaryClassificationEvaluator(
        rawPredictionCol="probability", numBins=0
    ).evaluate(scored)
    metrics = quality_metrics(scored).first()
    matrix = confusion_with_accuracy(scored).toPandas()
    assert (metrics.accuracy, metrics.roc_auc) == pytest.approx((accuracy, auc))
    assert list(matrix.accuracy_pct) == pytest.approx([100 * accuracy] * 4)
    assert matrix.row_count.sum() == metrics.row_count


def test_running_totals_spread_skewed_group_across_partitions(spark):
    group = when(col("id") % 10 > 1, "hot").when(col("id") % 10 == 1, "cold")
    df = spark.range(2_000).select(
        "id", group.alias("group"), (col("id") % 7).alias("amount")
    )
    totals = with_running_totals(df, [desc("id")], {"total": "amount"}, ["group"])
    group_window = Window.partitionBy("group").orderBy(desc("id"))
    assert_same_rows(totals, df.withColumn("total", F.sum("amount").over(group_window)))
    totals_pdf = totals.withColumn("task", spark_partition_id()).toPandas()
    assert totals_pdf.task.value_counts().max() < len(totals_pdf) / 2


def test_ranks_are_consecutive_across_range_partitions(spark):
    df = spark.range(1_000).withColumn("score", col("id") % 3)
    order = [desc("score"), asc("id")]
    expected = df.withColumn("rank", row_number().over(Window.orderBy(*order)))
    assert_same_rows(with_rank(df, order, "rank"), expected)


@pytest.mark.parametrize("partitions", ["1", "40"])
def test_hot_key_transitions_are_independent_of_partition_count(
    spark, odd_dir, partitions
):
    with settings(spark, {"spark.sql.shuffle.partitions": partitions}):
        result = contract_transitions(spark, odd_dir)
        assert_matches_sql(result, monitoring_sql.CONTRACT_TRANSITIONS, odd_dir)


def test_consecutive_records_is_lazy_and_spreads_hot_key_across_partitions(spark):
    timestamp = expr("timestamp_ntz'2025-03-08' + make_dt_interval(0, 0, id)")
    updates = spark.range(6_000).select(
        "id",
        lit("hot").alias("customer_id"),
        timestamp.alias("as_of"),
        expr("id AS update_id"),
    )
    consecutive_records(updates.where(raise_error("ran too early").isNull()), ["id"])
    pairs = consecutive_records(updates, ["id"]).select(
        "earlier.id", col("later.id").alias("next"), spark_partition_id().alias("task")
    )
    pairs = pairs.toPandas()
    assert sorted(zip(pairs.id, pairs.next)) == [(i, i + 1) for i in range(5_999)]
    assert pairs.task.value_counts().max() < len(pairs) / 3


def test_join_encoding_matches_inline_encoding(spark, odd_dir):
    accounts = read_table(spark, odd_dir, "open_accounts")
    subscribers = read_table(spark, odd_dir, "subscribers")
    fields = ["internet_service", "senior_citizen"]
    inline, inline_sizes = encode(accounts, subscribers, fields)
    joined, joined_sizes = encode(accounts, subscribers, fields, max_inline=2)
    assert joined_sizes == inline_sizes
    assert_same_rows(joined, inline)


def test_domain_validation_join_fallback_matches_sql(spark, odd_dir):
    updates = read_table(spark, odd_dir, "subscriber_updates")
    result = validate_fields(
        updates, read_table(spark, odd_dir, "field_domains"), max_inline=3
    )
    assert_matches_sql(result, cleaning_sql.FIELD_VALIDATION, odd_dir)


def test_finds_all_duplicate_keys_above_broadcast_limit(spark, odd_dir):
    result = find_duplicate_keys(
        read_table(spark, odd_dir, "subscribers"), max_broadcast=0
    )
    assert_matches_sql(result, cleaning_sql.REPEATED_CUSTOMERS, odd_dir)


@pytest.mark.parametrize("tables", ["tiny_dir", "odd_dir"])
def test_scores_are_unchanged_when_model_exceeds_broadcast_limit(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    accounts = with_typed_charges(read_table(spark, data_dir, "open_accounts"))
    leaves = read_table(spark, data_dir, "model_leaves")
    joined = score_with_leaves(accounts, leaves, max_cells=0)
    assert_same_rows(joined, score_with_leaves(accounts, leaves))


def test_tied_splits_prefer_monthly_charges_and_lower_threshold(spark, make_tables):
    rows = [
        record(monthly_charges=float(charge), total_charges=str(charge), churn=churn)
        for charge, churn in enumerate(["Yes", "No", "No", "Yes"])
    ]
    root = segment_tree(
        spark, make_tables(subscribers=with_row_ids(rows)), depth=1
    ).first()
    assert (root.split_field, root.threshold) == ("monthly_charges", 0.0)


def test_node_without_split_gain_is_a_leaf(spark, make_tables):
    rows = [
        record(monthly_charges=m, churn=churn)
        for m in (1.0, 2.0)
        for churn in ("No", "Yes")
    ]
    tree = segment_tree(spark, make_tables(subscribers=with_row_ids(rows)))
    assert_same_rows(tree, [(1, 4, 2, None, None)])
