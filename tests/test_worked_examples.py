"""Test reports on small synthetic datasets against hand-calculated expected values."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from ebbline.operators.evaluation import best_campaign_cutoffs
from ebbline.operators.versions import SubscriberHistory
from ebbline.plans import lifecycle, lifecycle_sql
from ebbline.plans.cleaning import suggested_repairs
from ebbline.plans.monitoring import customer_comebacks, price_change_churn
from ebbline.plans.segmentation import churn_rate_intervals
from ebbline.sources.literals import literal_table
from ebbline.sources.tables import read_table
from tests import odd_tables
from tests.odd_tables import with_row_ids, record, update
from tests.support import assert_matches_sql, assert_same_rows

MONTHLY_CONTRACT = "Month-to-month"


def make_update_feed(*records: tuple[str, str, str, float]) -> list[dict]:
    """Build updates with sequential IDs from (customer ID, timestamp, churn, monthly charge)."""
    return [
        update(
            update_id,
            timestamp,
            customer_id=customer_id,
            churn=churn,
            monthly_charges=charge,
        )
        for update_id, (customer_id, timestamp, churn, charge) in enumerate(records)
    ]


def pooled_account_records() -> list[tuple]:
    """Build records for an account whose churn flag flips every 30 minutes in Jan and Feb."""
    timestamps = (
        datetime(2025, 1, 1) + timedelta(minutes=30 * i) for i in range(59 * 48)
    )
    return [
        ("pool", str(ts), *(("Yes", 90.0), ("No", 20.0))[ts.minute > 0])
        for ts in timestamps
    ]


def test_reactivated_customers_are_counted_once_per_month(spark, make_tables):
    updates = make_update_feed(
        *[("a", "2025-01-05", "Yes", 1.0), ("a", "2025-02-04", "No", 1.0)],
        *[("b", "2025-02-01", "Yes", 1.0), ("b", "2025-02-03", "No", 1.0)],
        *[("b", "2025-02-10", "Yes", 1.0), ("b", "2025-02-20", "No", 1.0)],
        *[("c", "2025-01-01", "Yes", 1.0), ("c", "2025-02-01", "No", 1.0)],
        ("c", "2025-02-01", "Yes", 1.0),
        *pooled_account_records(),
    )
    assert_same_rows(
        customer_comebacks(spark, make_tables(subscriber_updates=updates)),
        [
            (date(2025, 1, 1), MONTHLY_CONTRACT, 1, 0.0),
            (date(2025, 2, 1), MONTHLY_CONTRACT, 3, (30 + 6 + 0) / 3),
        ],
    )


def test_prices_are_compared_between_month_ends(spark, make_tables):
    updates = make_update_feed(
        *[("a", "2025-01-05", "No", 10.0), ("a", "2025-01-30", "No", 50.0)],
        ("a", "2025-03-01", "Yes", 57.0),
        *[("b", "2025-01-05", "No", 40.0), ("b", "2025-02-05", "No", 45.0)],
        ("b", "2025-03-05", "No", 44.5),
        *[("c", "2025-01-05", "Yes", 40.0), ("c", "2025-02-05", "No", 80.0)],
        *pooled_account_records(),
    )
    assert_same_rows(
        price_change_churn(spark, make_tables(subscriber_updates=updates)),
        [("up", 5, 2, 1, 0.5), ("down", -5, 1, 0, 0.0), ("unchanged", 0, 1, 0, 0.0)],
    )


def test_each_offer_cost_gets_best_cutoff_or_null_if_unprofitable(spark):
    rows = [(3, 1.0, 20.0), (2, 0.0, 99.0), (1, 1.0, 10.0), (0, 0.0, 99.0)]
    scored_df = literal_table(
        spark, rows, "margin int, label double, monthly_charges double"
    )
    assert_same_rows(
        best_campaign_cutoffs(scored_df, [10, 25, 60, 100], months_saved=3),
        [
            (10, Decimal("60.00"), 1, 3, 2),
            (25, Decimal("35.00"), 3, 1, 1),
            (60, Decimal("0.00"), None, 0, 0),
            (100, Decimal("0.00"), None, 0, 0),
        ],
    )


def test_repairs_are_suggested_for_case_spacing_and_formatted_amounts(
    spark, make_tables
):
    rows = [
        record(gender=text) for text in (" male", " male", "MALE", "Male", "Mael", None)
    ]
    rows += [record(total_charges=text) for text in ("$2,912.80", "29,12", "N/A")]
    domains = [
        {"field_name": "gender", "allowed_value": value} for value in ("Female", "Male")
    ]
    assert_same_rows(
        suggested_repairs(
            spark, make_tables(subscribers=with_row_ids(rows), field_domains=domains)
        ),
        [
            ("gender", " male", 2, "Male"),
            ("gender", "MALE", 1, "Male"),
            ("total_charges", "$2,912.80", 1, "2912.80"),
        ],
    )


def test_churn_rate_intervals_match_wilson_score_intervals(spark, make_tables):
    rows = [record(gender="Male", churn=("No", "Yes")[i < 3]) for i in range(10)]
    data_dir = make_tables(
        subscribers=with_row_ids(rows + [record(gender="Female")] * 10)
    )
    gender_rows = (
        churn_rate_intervals(spark, data_dir).filter("field_name = 'gender'").collect()
    )
    intervals = {
        row.field_value: (row.churn_rate, row.rate_low, row.rate_high)
        for row in gender_rows
    }
    assert intervals["Male"] == pytest.approx((0.3, 0.1078, 0.6032), abs=1e-4)
    assert intervals["Female"] == pytest.approx((0.0, 0.0, 0.2775), abs=1e-4)


def test_revenue_bridge_assigns_each_change_to_one_category(spark, make_tables):
    subscribers = [
        record(customer_id=customer_id, monthly_charges=10.0) for customer_id in "abcd"
    ]
    subscribers.append(record(customer_id="back", churn="Yes"))
    updates = make_update_feed(
        ("a", "2025-01-31 23:59", "No", 12.005),
        ("b", "2025-01-01", None, 7.0),
        ("c", "2025-03-01", "Yes", 10.0),
        ("back", "2025-03-02", "No", 5.0),
        ("new", "2025-03-03", "No", 4.0),
    )
    data_dir = make_tables(
        subscribers=with_row_ids(subscribers), subscriber_updates=updates
    )
    months = (
        lifecycle.monthly_revenue_bridge(spark, data_dir)
        .orderBy("month_start")
        .collect()
    )
    assert [[float(amount) for amount in month[1:]] for month in months] == [
        [40, 0, 0, 2.01, -3, 0, 39.01],
        [39.01, 4, 5, 0, 0, -10, 38.01],
    ]


def test_late_correction_affects_snapshot_label_but_not_features(spark, make_tables):
    updates = make_update_feed(
        ("a", "2025-01-10", "No", 10.0),
        ("a", "2025-01-20", "No", 20.0),
        ("a", "2025-02-15", "No", 30.0),
        ("a", "2025-02-15", "Yes", 31.0),
        ("a", "2025-01-10", "No", 11.0),
        ("b", "2025-03-05", "Yes", 1.0),
        ("b", "2025-05-30", "Yes", 1.0),
    )
    updates[3]["sent_at"] = updates[4]["sent_at"] = datetime(2025, 3, 1)
    snapshots_df = lifecycle.churn_training_snapshots(
        spark, make_tables(subscriber_updates=updates)
    )
    assert_same_rows(
        snapshots_df.drop("contract", "tenure", "total_charges"),
        [
            (date(2025, 2, 1), "a", 1, 20.0, 12, 2, 10.0, 1.0),
            (date(2025, 3, 1), "a", 2, 30.0, 14, 3, 20.0, 0.0),
        ],
    )


def test_late_arriving_record_turns_noop_update_into_new_version(
    spark, make_tables, tmp_path
):
    updates = make_update_feed(
        ("a", "2025-03-01", "No", 30.0), ("a", "2025-02-01", "No", 45.0)
    )
    subscribers = with_row_ids([record(customer_id="a")])
    data_dir = make_tables(subscribers=subscribers, subscriber_updates=updates[:1])
    assert (
        lifecycle.subscriber_history(spark, data_dir, str(tmp_path / "out")).count()
        == 1
    )

    odd_tables.write_part(data_dir, "subscriber_updates", updates[1:], 0)
    history = SubscriberHistory(spark, str(tmp_path / "out"))
    history.take(read_table(spark, data_dir, "subscriber_updates"))
    february = datetime(2025, 2, 1)
    march = datetime(2025, 3, 1)
    assert_same_rows(
        history.read().select(
            "monthly_charges", "version_no", "valid_from", "valid_to"
        ),
        [(30.0, 1, None, february), (45.0, 2, february, march), (30.0, 3, march, None)],
    )
    for as_of_date, charge in (
        ("2020-01-01", 30.0),
        ("2025-02-01", 45.0),
        ("2025-03-01", 30.0),
    ):
        assert_same_rows(
            history.as_of(as_of_date).select("monthly_charges"), [(charge,)]
        )


def test_subscriber_history_is_independent_of_batching(spark, odd_dir, tmp_path):
    updates_df = read_table(spark, odd_dir, "subscriber_updates")
    SubscriberHistory(spark, str(tmp_path)).take(updates_df.filter("update_id % 2 = 0"))
    history_df = lifecycle.subscriber_history(spark, odd_dir, str(tmp_path))
    assert_matches_sql(history_df, lifecycle_sql.SUBSCRIBER_HISTORY, odd_dir)
