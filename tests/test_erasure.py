"""Test that erasing users matches a full refresh without their events and rewrites only affected partitions."""

import pytest
from clickmill.jobs import erasure, refresh
from clickmill.sources import catalog
from tests.support import (
    assert_same_rows,
    list_data_files,
    make_event,
    make_df,
    log,
    collect_tuples,
)

RETAINED_EVENTS = [
    make_event("a", "stays", time="2026-03-01T23:50:00Z", session="shared"),
    make_event("b", None, time="2026-03-01T23:52:00Z", session="shared"),
    make_event("c", "Gone", time="2026-03-02T09:00:00Z", session="own"),
    make_event("d", "stays", time="2026-03-05T09:00:00Z", session="later"),
    make_event("e", None, time="never"),
]
ERASED_EVENTS = [
    make_event("f", "gone", "signup", time="2026-03-02T01:00:00Z", session="shared"),
    make_event(
        "g",
        "",
        "purchase",
        time="2026-03-02T02:00:00Z",
        session=None,
        payload={"value": 5},
    ),
    make_event("h", "gone", time="never"),
]
OTHER_USER_DUPLICATE = make_event("f", "stays", time="2026-03-02T01:00:00Z")
USERS = ["gone", "gone", "", None, "unknown"]


@pytest.fixture(scope="module")
def expected_dir(spark, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("expected")
    refresh.RefreshJob(str(output_dir)).from_log(log(spark, RETAINED_EVENTS))
    return output_dir


def assert_same_tables(spark, actual_dir, expected_dir):
    for table in catalog.OUTPUT_TABLES:
        assert_same_rows(
            *(
                collect_tuples(spark.read.parquet(table.path(str(root))))
                for root in (actual_dir, expected_dir)
            )
        )
    actual, expected = (
        {path.relative_to(root) for path in root.glob("*/date=*")}
        for root in (actual_dir, expected_dir)
    )
    assert actual == expected


def test_erasure_shortens_shared_session_and_preserves_unaffected_partitions(
    cluster_like, expected_dir, tmp_path
):
    refresh.RefreshJob(str(tmp_path)).from_log(
        log(cluster_like, [*RETAINED_EVENTS, *ERASED_EVENTS, OTHER_USER_DUPLICATE])
    )
    unaffected_files = {
        name for name in list_data_files(tmp_path) if "2026-03-05" in name
    }
    users_df = make_df(cluster_like, user_id=USERS)
    assert erasure.erase_users(users_df, str(tmp_path)) == {
        "2026-03-01": 2,
        "2026-03-02": 0,
    }
    assert_same_tables(cluster_like, tmp_path, expected_dir)
    assert unaffected_files and unaffected_files < (
        files_after_erasure := list_data_files(tmp_path)
    )
    assert erasure.erase_users(users_df, str(tmp_path)) == {}
    assert list_data_files(tmp_path) == files_after_erasure


def test_erasure_rejects_directory_with_journal(spark, tmp_path):
    (tmp_path / "event_journal").mkdir()
    with pytest.raises(erasure.ErasureRejectedError):
        erasure.erase_users(make_df(spark, user_id=USERS), str(tmp_path))
