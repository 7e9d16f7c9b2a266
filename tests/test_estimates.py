"""Test sketch estimates and samples against exact counts."""

from bisect import bisect_left, bisect_right
from math import sqrt

import pytest
from pyspark.sql import functions as F

from clickmill.operators import sketches
from clickmill.operators.sampling import is_sampled_user
from clickmill.plans import batch_sql, estimates
from clickmill.plans.inputs_sql import CLEANING_CTES
from clickmill.plans.navigation_sql import SESSIONS_CTE
from tests.support import make_df, sql, collect_tuples


@pytest.fixture(params=["shop_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def pair_with_sql_results(result_df, data_dir, statement, num_key_columns):
    """Pair the non-key values of the DataFrame and the SQL result by key, asserting both have the same keys."""
    result_sets = collect_tuples(result_df), sql(data_dir, statement).fetchall()
    estimated, exact = (
        {row[:num_key_columns]: row[num_key_columns:] for row in rows}
        for rows in result_sets
    )
    assert estimated.keys() == exact.keys()
    return [(estimated[key], exact[key]) for key in exact]


def test_hourly_uniques(spark, data_dir):
    result_df = estimates.approx_hourly_uniques(spark, data_dir)
    for estimated, exact in pair_with_sql_results(
        result_df, data_dir, batch_sql.HOURLY_EVENT_VOLUME, 3
    ):
        assert estimated[0] == exact[0]
        assert estimated[1:] == pytest.approx(exact[1:], rel=0.05)


def test_rolling_reach(spark, data_dir):
    reach_exprs = ", ".join(
        f"count(DISTINCT user_id) FILTER (kept.date > days.date - {days})"
        for days in (1, 7, 30)
    )
    statement = f"""WITH {CLEANING_CTES}
        SELECT country_code, days.date, count(*) FILTER (kept.date = days.date), {reach_exprs}
        FROM (SELECT DISTINCT country_code, date FROM kept) days JOIN kept USING (country_code)
        WHERE kept.date <= days.date GROUP BY ALL"""
    for estimated, exact in pair_with_sql_results(
        estimates.approx_rolling_reach(spark, data_dir), data_dir, statement, 2
    ):
        assert estimated[0] == exact[0]
        assert estimated[1:] == pytest.approx(exact[1:], rel=0.05)


def test_session_quantiles(spark, data_dir):
    statement = f"""WITH {CLEANING_CTES}, {SESSIONS_CTE}
        SELECT session_start::DATE, list_sort(list(session_duration_minutes)) FROM sessions GROUP BY 1"""
    result_df = estimates.approx_session_quantiles(spark, data_dir)
    for (count, *quantiles, max_duration), (durations,) in pair_with_sql_results(
        result_df, data_dir, statement, 1
    ):
        assert (count, max_duration) == (len(durations), durations[-1])
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            assert bisect_left(durations, estimate) <= (probability + 0.005) * count + 1
            assert (
                bisect_right(durations, estimate) >= (probability - 0.005) * count - 1
            )


def test_heavy_hitters(spark, data_dir):
    statement = """
        SELECT field, value, count(*) AS n, (SELECT count(*) FROM raw_events) AS total
        FROM (UNPIVOT raw_events ON user_id, session_id, event_id INTO NAME field VALUE value)
        GROUP BY field, value HAVING n * 1000 >= (SELECT count(*) FROM raw_events)"""
    for estimated, exact in pair_with_sql_results(
        estimates.approx_heavy_hitters(spark, data_dir), data_dir, statement, 2
    ):
        assert estimated == exact


def test_finds_heavy_hitters_at_threshold_when_cardinality_exceeds_sketch_capacity(
    spark,
):
    user_id_expr = "CASE WHEN id % 1000 < 3 AND id != 2 THEN string(id % 1000) ELSE 'single ' || id END AS user_id"
    heavy_hitters_df = sketches.find_heavy_hitters(
        spark.range(500_000).selectExpr(user_id_expr), ["user_id"]
    )
    assert sorted(collect_tuples(heavy_hitters_df, "field_value", "approx_rows")) == [
        ("0", 500),
        ("1", 500),
    ]


def test_audience_overlap(spark, data_dir):
    statement = f"""WITH {CLEANING_CTES},
        audiences AS (SELECT referrer, list(DISTINCT user_id) AS users FROM kept WHERE user_id IS NOT NULL GROUP BY 1)
        SELECT a.referrer, b.referrer, list_unique(a.users || b.users), len(list_intersect(a.users, b.users))
        FROM audiences a JOIN audiences b ON a.referrer < b.referrer"""
    for estimated, exact in pair_with_sql_results(
        estimates.approx_audience_overlap(spark, data_dir), data_dir, statement, 2
    ):
        assert estimated == pytest.approx(exact, abs=0.05 * exact[0])


def test_sketch_size_and_error_are_bounded_at_high_cardinality(spark):
    events_df = spark.range(400_000).selectExpr(
        "string(id % 300000) AS user_id",
        "if(id < 200000, 'a', 'b') AS referrer",
        "'US' AS country_code",
        "DATE '2026-03-01' + int(id DIV 200000) AS date",
    )
    daily_df = sketches.build_daily_user_sketches(events_df)
    assert daily_df.agg(F.max(F.length("user_sketch"))).first()[0] < 17_000
    assert max(collect_tuples(sketches.estimate_rolling_reach(daily_df)))[
        3:
    ] == pytest.approx((200_000, 300_000, 300_000), rel=0.03)
    assert collect_tuples(sketches.estimate_audience_overlap(events_df))[0][
        2:
    ] == pytest.approx((300_000, 100_000), rel=0.05)


def test_sampling_is_deterministic_by_user_id_and_keeps_all_events_of_sampled_users(
    spark, data_dir
):
    rows = estimates.sample_whole_users(spark, data_dir).collect()
    statement = f"WITH {CLEANING_CTES} SELECT user_id, count(*) FROM kept WHERE user_id IS NOT NULL GROUP BY 1"
    assert {row.user_id: row.event_rows for row in rows} == dict(
        sql(data_dir, statement).fetchall()
    )
    assert all(
        row.sampled_rows == (row.event_rows if row.is_sampled else 0) for row in rows
    )

    sampled_users = {(row.user_id,) for row in rows if row.is_sampled}
    assert abs(len(sampled_users) - 0.1 * len(rows)) <= 1.5 * sqrt(len(rows)) + 1
    repartitioned_df = make_df(
        spark, user_id=["newcomer", *sorted(row.user_id for row in rows)]
    ).repartition(3)
    assert (
        set(collect_tuples(repartitioned_df.where(is_sampled_user()))) - {("newcomer",)}
        == sampled_users
    )
