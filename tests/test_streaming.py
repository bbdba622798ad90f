"""Tests for streaming jobs with late data, restarts between inputs and micro-batch replay."""

import os
from functools import partial
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from portcullis.plans.lookup_upkeep import make_allocation_resolver
from portcullis.sources.exports import stream_exports
from portcullis.sources.warehouse import Warehouse
from portcullis.streaming.counts import (
    DailyCountryCounts,
    HourlyPolicyCounts,
    SlidingTopPorts,
)
from portcullis.streaming.ingest import (
    ExportIngestJob,
    LookupUpsertJob,
    LookupRequestJob,
    LineDeduplicationJob,
)
from portcullis.streaming.senders import ScanAlertJob, SessionizationJob
from tests.awkward import COUNTRY_CODES
from tests.support import (
    ACCEPT,
    DROP,
    TABLE_SCHEMAS,
    activity,
    create_arrow_table,
    assert_rows_equal,
    at,
    create_df,
    log_line,
    packet,
    write_export,
)

A, B, C = "192.0.2.1", "192.0.2.2", "198.51.100.3"


def crash_and_resume(job, stream_df):
    """Fail after the batch is written but before Spark commits it, then restart to replay it."""
    write_batch = job.write_batch

    def write_and_crash(batch_df, batch_id):
        write_batch(batch_df, batch_id)
        raise OSError("simulated crash")

    failing_write = patch.object(job, "write_batch", write_and_crash)
    with failing_write, pytest.raises(StreamingQueryException, match="simulated crash"):
        job.catch_up(stream_df)
    job.catch_up(stream_df)


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "job")


@pytest.fixture
def deliver(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()

    def run_batch(job, table, rows):
        pq.write_table(
            create_arrow_table(table, rows),
            input_dir / f"{len(list(input_dir.iterdir()))}.parquet",
        )
        crash_and_resume(
            job, spark.readStream.schema(TABLE_SCHEMAS[table]).parquet(str(input_dir))
        )
        return job.read()

    return run_batch


def lines(file_name, *texts):
    return [(file_name, n, text) for n, text in enumerate(texts, start=1)]


def test_ingests_each_file_exactly_once(spark, tmp_path, folder):
    warehouse = Warehouse(spark, folder)
    allocations_df = create_df(spark, "allocations", [(1, "192.0.2.0/24", 1, "NA")])
    codes_df = create_df(spark, "country_codes", COUNTRY_CODES)
    job = ExportIngestJob(warehouse, make_allocation_resolver(allocations_df, codes_df))
    lines_by_file = {
        "W2.csv": [log_line(A)] * 2,
        "W1.csv": [log_line(A), log_line(C, at(days=-99)), "?"],
    }
    for file_name, file_lines in lines_by_file.items():
        crash_and_resume(
            job,
            stream_exports(spark, write_export(tmp_path / "in", file_name, file_lines)),
        )
    history_df = warehouse.history.read().select("period", "source")
    assert_rows_equal(history_df, [("W2", A), ("W2", A), ("W1", A), ("W1", C)])
    countries_df = warehouse.lookup.read().select("source", "country")
    assert_rows_equal(countries_df, [(A, "Namibia"), (C, "unknown")])
    assert_rows_equal(warehouse.quarantine.read().select("line"), [("?",)])


def test_older_response_does_not_overwrite_newer_response(spark, folder, deliver):
    lookup = Warehouse(spark, folder).lookup
    lookup.replace(create_df(spark, "source_lookup", [(A, None), (B, "unknown")]))
    job = LookupUpsertJob(
        folder, lookup, create_df(spark, "country_codes", COUNTRY_CODES)
    )
    first_batch = [
        (n, source, at(hours=5), "NA", None) for n, source in enumerate([A, B, C])
    ]
    deliver(job, "registry_responses", first_batch)
    second_batch = [
        (3, A, at(hours=4), "US", None),
        (4, C, at(hours=5), None, "refused"),
    ]
    assert_rows_equal(
        deliver(job, "registry_responses", second_batch),
        [(A, "Namibia", 0), (B, "unknown", None), (C, "refused", 4)],
    )


def test_each_new_source_is_requested_once(spark, folder, deliver):
    job = LookupRequestJob(
        spark, folder, create_df(spark, "source_lookup", [(A, None)])
    )
    deliver(
        job, "export_lines", lines("W2.csv", log_line(A), log_line(B), log_line(B), "?")
    )
    requests_df = deliver(
        job, "export_lines", lines("W1.csv", log_line(B), log_line(C))
    )
    assert_rows_equal(requests_df, [(B, "W2.csv", 2), (C, "W1.csv", 2)])


def test_deduplicates_lines_within_and_across_batches(spark, folder, deliver):
    job = LineDeduplicationJob(spark, folder)
    line = log_line(A)
    late_line = log_line(B, at(days=-99))
    deliver(job, "export_lines", lines("W1.csv", line, line, "?"))
    assert_rows_equal(
        deliver(job, "export_lines", lines("W2.csv", line, line + " ", late_line)),
        [(line, at(), A), (line + " ", at(), A), (late_line, at(days=-99), B)],
    )


def test_late_packet_updates_its_hourly_window(spark, folder, deliver):
    job = HourlyPolicyCounts(spark, folder)
    dst_gap_ts = at(hours=2, minutes=30)
    no_policy_line = log_line(ts=dst_gap_ts, policy="")
    deliver(
        job, "export_lines", lines("W1.csv", no_policy_line, log_line(ts=at(days=50)))
    )
    assert_rows_equal(
        deliver(job, "export_lines", lines("W2.csv", no_policy_line)),
        [
            (at(hours=2), at(hours=3), None, 2),
            (at(days=50), at(days=50, hours=1), DROP, 1),
        ],
    )


def test_running_stream_ingests_files_regardless_of_age(spark, tmp_path, folder):
    job = HourlyPolicyCounts(spark, folder)
    input_dir = write_export(tmp_path / "in", "W2.csv", [log_line()])
    old_file = Path(
        write_export(tmp_path / "archive", "W1.csv", [log_line()]), "W1.csv"
    )
    os.utime(old_file, (at(days=-400).timestamp(),) * 2)
    query = job.start(stream_exports(spark, input_dir), every="100 milliseconds")
    try:
        query.processAllAvailable()
        Path(input_dir, old_file.name).hardlink_to(old_file)
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows_equal(job.read().select("hits"), [(2,)])


def test_packet_is_counted_in_four_sliding_windows(spark, folder, deliver):
    job = SlidingTopPorts(spark, folder)
    deliver(
        job,
        "activity",
        [packet(ts=at(hours=6), dpt=80), packet(dpt=None), packet(dpt=22)],
    )
    deliver(job, "activity", [packet(ts=at(hours=11), dpt=80)])
    later_windows = [(at(hours=hour), 1, 80, 2) for hour in (-12, -6, 0, 6)]
    assert_rows_equal(job.read(k=1), [(at(hours=-18), 1, 22, 1), *later_windows])


def test_country_counts_are_updated_after_each_batch(spark, folder, deliver):
    job = DailyCountryCounts(
        spark, folder, create_df(spark, "source_lookup", [(A, "Namibia"), (B, None)])
    )
    event_date = at().date()
    first_counts_df = deliver(job, "activity", [packet(A), packet(B)])
    assert_rows_equal(
        first_counts_df, [(event_date, "Namibia", 1, 1), (event_date, None, 1, 1)]
    )
    second_counts_df = deliver(job, "activity", [packet(C, policy=ACCEPT)])
    assert_rows_equal(
        second_counts_df, [(event_date, "Namibia", 1, 1), (event_date, None, 2, 1)]
    )


def test_late_packets_extend_and_merge_sessions(spark, folder, deliver):
    job = SessionizationJob(spark, folder)
    after_gap_ts = at(minutes=150, microseconds=1)
    first_batch = [
        packet(A, ts) for ts in (at(minutes=60), at(minutes=120), after_gap_ts)
    ] + [packet(B)]
    assert deliver(job, "activity", first_batch).count() == 4
    late_batch = [
        packet(A, at(minutes=90), policy=ACCEPT),
        packet(A, at(minutes=45)),
        packet(B),
    ]
    assert_rows_equal(
        deliver(job, "activity", late_batch),
        [
            (A, at(minutes=45), at(minutes=120), 4, 3),
            (A, after_gap_ts, after_gap_ts, 1, 1),
            (B, at(), at(), 2, 2),
        ],
    )


def test_session_spans_midnight(spark, folder, deliver):
    job = SessionizationJob(spark, folder)
    deliver(job, "activity", [packet(A, at(minutes=20))])
    sessions_df = deliver(job, "activity", [packet(A, at(minutes=-10))])
    assert_rows_equal(sessions_df, [(A, at(minutes=-10), at(minutes=20), 2, 2)])


@pytest.mark.parametrize(
    "make_job", [SessionizationJob, partial(ScanAlertJob, min_ports=2)]
)
def test_batch_reads_only_affected_date_partitions(spark, folder, make_job):
    job = make_job(spark, folder)
    for batch_id in range(3):
        hits = [(A, 1), (A, 2), (B, 1)]
        packets_df = activity(
            spark,
            [packet(source, at(days=batch_id), dpt=port) for source, port in hits],
        )
        job.write_batch(job.prepare(packets_df), batch_id)
        # Deliberately corrupt the files so that reading an earlier date partition would fail.
        for file in Path(folder).glob("*/*/event_date=*/*.parquet"):
            file.write_bytes(b"not Parquet")
    assert (
        len({partition.name for partition in Path(folder).glob("*/*/event_date=*")})
        == 3
    )


def test_port_scan_alerts_once_when_threshold_is_reached(spark, folder, deliver):
    job = ScanAlertJob(spark, folder, min_ports=3)

    def probe_ports(*ports):
        return deliver(job, "activity", [packet(A, dpt=port) for port in ports])

    assert_rows_equal(probe_ports(1, 2, 2, None), [])
    assert_rows_equal(probe_ports(2, 3), [(A, at().date(), 3)])
    assert_rows_equal(probe_ports(4, 5, 6), [(A, at().date(), 3)])
    assert job.probes.read().count() == 2
