"""Tests for stream recovery when a micro-batch is written to the sink but not committed to the checkpoint.

All test records are synthetic, including the malformed line.
"""

from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest

from tests.support import (
    make_bronze_df,
    write_landing_file,
    make_observation,
    make_resource_json,
    rows,
)
from vitalstrata.fhir.resources import get_latest_versions
from vitalstrata.omop.tables import MEASUREMENT
from vitalstrata.sources.landing import LandingFolder
from vitalstrata.streaming.observations import (
    ObservationInbox,
    start_measurement_stream,
    start_monthly_profile_stream,
    start_pivot_stream,
)
from vitalstrata.streaming.resources import ResourceLog, start_resource_store_stream
from vitalstrata.streaming.runner import StreamSchedule
from vitalstrata.study.spec import CHILD_RISK_STUDY

OLD = make_resource_json("Patient", "a")
NEW = make_resource_json("Patient", "a", gender="male")


@pytest.fixture
def schedule(tmp_path) -> StreamSchedule:
    return StreamSchedule(str(tmp_path / "checkpoint"))


def run_and_replay(start_query, schedule: StreamSchedule) -> None:
    """Run the stream, delete its last checkpoint commit, and restart it to replay that micro-batch."""
    start_query().awaitTermination()
    commits_dir = Path(schedule.checkpoint, "commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)
    replay_query = start_query()
    replay_query.awaitTermination()
    assert replay_query.lastProgress["batchId"] == last_batch_id


def feed_lines(spark, base_dir, start_query, schedule) -> None:
    for batch_no, lines in ((2, [NEW, "junk"]), (1, [OLD, OLD])):
        landing = write_landing_file(spark, base_dir / "landing", batch_no, lines)
        run_and_replay(lambda: start_query(landing.stream()), schedule)


def feed_weights(spark, base_dir, start_query, schedule) -> None:
    inbox = ObservationInbox(spark, str(base_dir / "inbox"))
    for batch in (
        {10.0: "2026-01"},
        {20.0: "2026-01-31", 60.0: "1970"},
        {None: "2026-01"},
    ):
        records = [
            {"id": str(kg), **make_observation("p", "29463-7", kg, day)}
            for kg, day in batch.items()
        ]
        inbox.deliver(make_bronze_df(spark, "Observation", records))
        run_and_replay(lambda: start_query(inbox.stream()), schedule)


def test_resource_log_writes_each_line_exactly_once(spark, tmp_path, schedule):
    log = ResourceLog(spark, str(tmp_path / "log"))
    feed_lines(spark, tmp_path, lambda df: log.follow(df, schedule), schedule)
    assert rows(log.versions(), "batch_no", "resource_json") == [
        (1, OLD),
        (1, OLD),
        (2, NEW),
    ]
    assert rows(get_latest_versions(log.versions()), "resource_json") == [(NEW,)]
    assert rows(log.quarantine()) == [(2, "mixed.ndjson", "junk", "not_json_object")]


def test_stream_started_on_empty_directory_ingests_new_files(spark, tmp_path, schedule):
    landing_dir = tmp_path / "landing"
    log = ResourceLog(spark, str(tmp_path / "log"))
    landing_dir.mkdir()
    query = log.follow(
        LandingFolder(spark, str(landing_dir)).stream(),
        replace(schedule, interval="1 second"),
    )
    try:
        write_landing_file(spark, tmp_path / "staging", 4, [NEW])
        (tmp_path / "staging" / "batch_no=4").rename(landing_dir / "batch_no=4")
        for _ in range(2):
            query.processAllAvailable()
    finally:
        query.stop()
    assert rows(log.versions(), "batch_no", "resource_json") == [(4, NEW)]


def test_measurement_ids_continue_from_existing_table(
    spark, tmp_path, warehouse, schedule
):
    table = warehouse.omop.table("measurement")
    table.replace(
        MEASUREMENT.numbered(
            make_bronze_df(spark, "Observation", [make_observation("p", "c", 1.0)])
        )
    )
    feed_weights(
        spark,
        tmp_path,
        lambda df: start_measurement_stream(df, table, schedule),
        schedule,
    )
    id_pairs = rows(table.read(), "measurement_id", "source_id")
    assert [row_id for row_id, _ in id_pairs] == [1, 2, 3, 4] and id_pairs[:2] == [
        (1, "row-0"),
        (2, "10.0"),
    ]


def test_pivot_mean_weights_measurements_equally_across_batches(
    spark, tmp_path, warehouse, schedule
):
    table = warehouse.curated.table("live_pivot")
    feed_weights(
        spark,
        tmp_path,
        lambda df: start_pivot_stream(df, table, CHILD_RISK_STUDY, schedule),
        schedule,
    )
    assert rows(table.read(), "person_id", "weight_kg", "n_measurements") == [
        ("p", 30.0, 3)
    ]
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_monthly_profile_aggregates_late_data_by_event_month(
    spark, tmp_path, warehouse, schedule
):
    table = warehouse.omop.table("profile")
    feed_weights(
        spark,
        tmp_path,
        lambda df: start_monthly_profile_stream(df, table, schedule),
        schedule,
    )
    assert rows(table.read().drop("loinc")) == [
        (date(1970, 1, 1), 1, 60.0),
        (date(2026, 1, 1), 3, 15.0),
    ]
