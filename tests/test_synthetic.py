"""Tests for event generation and defect injection: exact counts, unbiased sampling and partitioning independence."""

import json
from collections import Counter
from datetime import date
from math import sqrt
from statistics import mean
from uuid import UUID

import pytest

from clickmill.functions.draws import KeyedRandom
from clickmill.operators import cleaning, quality, synthetic
from clickmill.operators.sampling import exact_sample_condition
from clickmill.plans import inputs, load_testing
from clickmill.schema import FLAT_COLUMNS
from tests.support import assert_same_rows, collect_tuples


@pytest.fixture(scope="module", params=["shop_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def originals(spark, data_dir):
    return collect_in_ingest_order(inputs.read_raw_log(spark, data_dir))


def collect_in_ingest_order(df):
    return sorted(df.toArrow().to_pylist(), key=lambda row: row["ingest_seq"])


def assert_matches_distribution(values, weights):
    """Assert that each value's frequency matches its weight within five standard deviations."""
    counts = Counter(values)
    assert counts.keys() <= weights.keys()
    for value, weight in weights.items():
        prob = weight / sum(weights.values())
        assert (
            abs(counts[value] - len(values) * prob)
            <= 5 * sqrt(len(values) * prob * (1 - prob)) + 1
        )


def assert_sampled_uniformly(sample_mask, originals, percent):
    sampled_dates = [
        row["source_date"]
        for row, is_sampled in zip(originals, sample_mask, strict=True)
        if is_sampled
    ]
    assert len(sampled_dates) == len(originals) * percent // 100
    assert_matches_distribution(
        sampled_dates, Counter(row["source_date"] for row in originals)
    )


def test_weighted_category_is_independent_of_original_value(spark, data_dir, originals):
    samples = [
        row["drawn_value"]
        for row in collect_in_ingest_order(
            load_testing.weighted_category(spark, data_dir)
        )
    ]
    assert_matches_distribution(samples, synthetic.DEVICE_WEIGHTS)
    web_samples = [
        value
        for value, row in zip(samples, originals, strict=True)
        if row["device_type"] == "web"
    ]
    assert_matches_distribution(web_samples, synthetic.DEVICE_WEIGHTS)


def test_inject_nulls_changes_only_one_field_per_sampled_row(
    spark, data_dir, originals
):
    rows = collect_in_ingest_order(load_testing.inject_nulls(spark, data_dir))
    nulled_fields = [row.pop("nulled_field") for row in rows]
    assert_sampled_uniformly(nulled_fields, originals, 3)
    assert_matches_distribution(
        list(filter(None, nulled_fields)), dict.fromkeys(synthetic.NULLABLE_FIELDS, 1)
    )
    for row, field, original in zip(rows, nulled_fields, originals, strict=True):
        assert row.items() <= {**original, field: None}.items()


def test_inject_bad_timestamps_preserves_original_in_separate_column(
    spark, data_dir, originals
):
    rows = collect_in_ingest_order(load_testing.inject_bad_timestamps(spark, data_dir))
    assert_sampled_uniformly([row["injected"] for row in rows], originals, 1)
    injected_timestamps = [row["event_timestamp"] for row in rows if row["injected"]]
    assert_matches_distribution(
        injected_timestamps, dict.fromkeys(synthetic.BAD_TIMESTAMPS, 1)
    )
    assert [row["original_timestamp"] for row in rows] == [
        row["event_timestamp"] for row in originals
    ]
    assert all(
        row["injected"] or row["event_timestamp"] == row["original_timestamp"]
        for row in rows
    )


def test_cleaning_removes_injected_duplicates(spark, data_dir, originals, tmp_path):
    rows = collect_in_ingest_order(
        load_testing.inject_duplicates(spark, data_dir, str(tmp_path))
    )
    assert {row["occurrences"] for row in rows} <= {1, 2}
    assert_sampled_uniformly([row["occurrences"] == 2 for row in rows], originals, 2)
    raw_dfs = spark.read.parquet(f"{tmp_path}/log_with_copies"), inputs.read_raw_log(
        spark, data_dir
    )
    assert_same_rows(
        *(
            collect_tuples(cleaning.get_valid_events(df), "ingest_seq", *FLAT_COLUMNS)
            for df in raw_dfs
        )
    )


def test_synthetic_log_matches_daily_volumes_without_reusing_user_ids(
    spark, data_dir, originals
):
    synthetic_rows = collect_in_ingest_order(
        load_testing.synthetic_twin(spark, data_dir)
    )
    assert [row["event_timestamp"][:10] for row in synthetic_rows] == [
        str(row["source_date"]) for row in originals
    ]
    assert not {row["user_id"] for row in synthetic_rows} & {
        row["user_id"] for row in originals
    }


def test_payload_keys_match_event_type(spark, data_dir):
    extra_keys = {"click": {"product_id"}, "purchase": {"product_id", "value"}}
    for _, event_type, payload in collect_tuples(
        load_testing.synthetic_payloads(spark, data_dir)
    ):
        assert json.loads(payload).keys() == {
            "page",
            "referrer",
            *extra_keys.get(event_type, ()),
        }


@pytest.mark.parametrize(
    ("row_count", "share", "expected"),
    [(100, 0.29, 29), (49, 0.02, 0), (9999, 1, 9999)],
)
def test_sample_size_is_exact(spark, row_count, share, expected):
    df = spark.range(row_count)
    assert (
        df.where(exact_sample_condition(df, share, KeyedRandom("id"), "test")).count()
        == expected
    )


def test_generated_events_are_valid_and_match_configured_distributions(spark):
    base_df = spark.range(20_000).selectExpr(
        "id AS ingest_seq", "DATE '2026-02-27' + int(id % 3) AS source_date"
    )
    events_df = synthetic.generate_events(base_df)
    rows = collect_in_ingest_order(events_df)
    report = quality.build_quality_report(events_df).first()
    assert report.kept_rows + report.bot_traffic == 20_000
    assert {UUID(row["event_id"]).version for row in rows} == {4}
    distributions = {
        "source_date": dict.fromkeys(
            [date(2026, 2, 27), date(2026, 2, 28), date(2026, 3, 1)], 1
        ),
        "event_type": synthetic.EVENT_TYPE_WEIGHTS,
        "country_code": synthetic.COUNTRY_WEIGHTS,
        "is_bot": {True: synthetic.BOT_SHARE, False: 1 - synthetic.BOT_SHARE},
    }
    for field, weights in distributions.items():
        assert_matches_distribution([row[field] for row in rows], weights)
    purchase_values = [
        json.loads(row["payload"])["value"]
        for row in rows
        if row["event_type"] == "purchase"
    ]
    assert min(purchase_values) >= 8
    assert mean(purchase_values) == pytest.approx(98, abs=10)


def test_injected_defects_depend_on_seed_but_not_partitioning(spark, odd_dir):
    raw_df = inputs.read_raw_log(spark, odd_dir)
    dirty_rows = collect_in_ingest_order(synthetic.inject_defects(raw_df))
    assert (
        collect_in_ingest_order(
            synthetic.inject_defects(raw_df.repartition(5, "session_id"))
        )
        == dirty_rows
    )
    assert (
        collect_in_ingest_order(synthetic.inject_defects(raw_df, KeyedRandom(seed=1)))
        != dirty_rows
    )
