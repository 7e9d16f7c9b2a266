"""Tests for shuffle counts in the physical plans of the batch job's tables."""

import re

import pytest

from clickmill.operators import cleaning, funnels, quality
from clickmill.plans import inputs
from clickmill.schema import FLAT_COLUMNS
from clickmill.sources import catalog
from tests.support import get_physical_plan, override_spark_conf


def get_shuffled_columns(df):
    """Return the input columns of each Exchange node in the physical plan."""
    return re.findall(
        r"\(\d+\) Exchange\nInput \[\d+\]: \[(.*)\]", get_physical_plan(df)
    )


@pytest.mark.parametrize("session", ["spark", "cluster_like"])
def test_enriching_materialized_events_shuffles_full_rows_once(
    request, odd_dir, session
):
    spark = request.getfixturevalue(session)
    with override_spark_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        shuffles = get_shuffled_columns(
            cleaning.enrich_events(
                inputs.materialize_events(spark, odd_dir, *FLAT_COLUMNS)
            )
        )
    assert sum("referrer" in columns for columns in shuffles) == 1


def test_funnel_without_hot_keys_shuffles_events_and_counts_once_each(spark, odd_dir):
    funnel_df = funnels.funnel_analysis(
        inputs.materialize_events(spark, odd_dir, *funnels.FUNNEL_INPUT)
    )
    assert len(get_shuffled_columns(funnel_df)) == 2


def test_funnel_does_not_shuffle_hot_key_events(cluster_like, odd_dir):
    funnel_df = funnels.funnel_analysis(
        inputs.materialize_events(cluster_like, odd_dir, *funnels.FUNNEL_INPUT)
    )
    assert (
        sum(
            bool(re.search("event_id|position", columns))
            for columns in get_shuffled_columns(funnel_df)
        )
        == 1
    )


def test_quarantine_write_requires_no_shuffle(spark, odd_dir):
    quarantine_df = quality.get_quarantine_records(
        quality.with_event_time(inputs.read_raw_log(spark, odd_dir))
    )
    assert not get_shuffled_columns(catalog.BAD_RECORDS.layout.spread(quarantine_df))
