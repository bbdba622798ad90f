"""Example-based and property-based tests for the log parser. All log lines are synthetic."""

from datetime import date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from portcullis import schemas
from portcullis.operators import parsing
from portcullis.queries.parsing import parse_event_date
from portcullis.sources.exports import read_exports
from tests.support import (
    assert_rows_equal,
    create_export_df,
    log_line,
    packet,
    write_export,
    write_tables,
)

LINE_PREFIX = "Saturday, November 25, 2023 1:02:03.456 PM gw kernel: "
LINE_BODY = " gw kernel: [R-1-D]IN=eth0 SRC=192.0.2.1 PROTO=TCP DPT=22"

TIMESTAMP_CASES = {
    "Saturday, November 25, 2023 1:02:03.456 PM": datetime(
        2023, 11, 25, 13, 2, 3, 456000
    ),
    "Saturday, Nov 25, 2023 12:00:00.5 AM": datetime(2023, 11, 25, 0, 0, 0, 500000),
    "Saturday, NOVEMBER 25, 2023 12:30:00.123456 pm": datetime(
        2023, 11, 25, 12, 30, 0, 123456
    ),
    "anything,  mAy 05  ,   2023 09:00:00.0 Am": datetime(2023, 5, 5, 9),
    ",Dec 31,2023 11:59:59.999999 PM": datetime(2023, 12, 31, 23, 59, 59, 999999),
    "Thursday, February 29, 2024 1:00:00.0 AM": datetime(2024, 2, 29, 1),
    "Sunday, March 10, 2024 2:30:00.0 AM": datetime(2024, 3, 10, 2, 30),
    "Wednesday, February 29, 2023 1:00:00.0 AM": None,
    "Sunday, November 31, 2023 1:00:00.0 AM": None,
    "Sunday, November 0, 2023 1:00:00.0 AM": None,
    "Sunday, Sept 3, 2023 1:00:00.0 AM": None,
    "Sunday, November  5, 2023 1:00:00.0 AM": None,
    "Sunday, November 5, 0000 1:00:00.0 AM": None,
    "Sunday, November 5, 2023 13:00:00.0 PM": None,
    "Sunday, November 5, 2023 0:00:00.0 AM": None,
    "Sunday, November 5, 2023 1:00:60.0 AM": None,
    "Sunday, November 5, 2023 1:00:00 AM": None,
    "Sunday, November 5, 2023 1:00:00.1234567 AM": None,
    "Sunday, November 5, 2023 1:00:00.0 AMX": None,
    "Sunday November 5, 2023 1:00:00.0 AM": None,
}

MESSAGE_CASES = {
    "[WAN-D]IN=eth0 SRC=198.51.100.7 (scan.example) DST=192.0.2.1 DF PROTO=TCP SPT=4 DPT=22 SYN": {
        "policy": "WAN-D",
        "source": "198.51.100.7",
        "hostname": "scan.example",
        "do_not_fragment": True,
        "protocol": "TCP",
        "dpt": 22,
        "reason": None,
    },
    "[R]SRC=192.0.2.9 PROTO=ICMP TYPE=8": {
        "protocol": "ICMP",
        "dpt": None,
        "icmp_type": 8,
    },
    "[R]SRC=192.0.2.9 PROTO=47": {"protocol": "47", "dpt": None, "tcp_flags": None},
    "[R]SRC=192.0.2.9 LEN=88 PROTO=ICMP [SRC=192.0.2.1 (gw.example) TTL=5 PROTO=UDP DPT=123 ]": {
        "source": "192.0.2.9",
        "hostname": None,
        "protocol": "ICMP",
        "dpt": 123,
        "packet_length": 88,
        "ttl": None,
        "quotes_packet": True,
    },
    "[BLOCK_PDF-1-D]SRC=192.0.2.9 () DFX": {"do_not_fragment": False, "hostname": None},
    "[R]SRC=192.0.2.9( a, b ) DPT=80, again DF": {
        "hostname": "a, b",
        "dpt": 80,
        "do_not_fragment": True,
    },
    "x] [R SRC=192.0.2.9 (open": {"policy": None, "hostname": None, "reason": None},
    "[][R]SRC=192.0.2.9 PROTO= PROTO=TCP DPT= DPT=1": {
        "policy": None,
        "protocol": None,
        "dpt": None,
    },
    "SRC=192.0.2.9 DPT=2147483648 TTL=5x TTL=6": {"dpt": None, "ttl": None},
    "[R]IN=eth0 OUT= SRC=192.0.2.9 FIN SYN ACK SYN URGP=0": {
        "in_interface": "eth0",
        "out_interface": None,
        "tcp_flags": "ACK SYN FIN",
    },
    "SRC=001.02.3.255\tDPT=007": {"source": "001.02.3.255", "dpt": 7, "reason": None},
    "SRC=2001:db8::1 DPT=80": {"reason": "ipv6"},
    "lease renewed": {"reason": "no_source"},
    "SRC= SRC=192.0.2.9": {"reason": "no_source"},
    "SRC=203.0.113.256": {"reason": "invalid_source"},
    "SRC=203.0.113": {"reason": "invalid_source"},
}


@pytest.fixture(scope="module")
def parsed(spark):
    lines = [
        *(stamp + LINE_BODY for stamp in TIMESTAMP_CASES),
        *(LINE_PREFIX + message for message in MESSAGE_CASES),
    ]
    rows = parsing.with_header_fields(
        parsing.parse_lines(create_export_df(spark, lines))
    ).collect()
    return {row.line: row for row in rows}


@pytest.mark.parametrize(("stamp", "expected"), TIMESTAMP_CASES.items())
def test_parses_timestamps(parsed, stamp, expected):
    row = parsed[stamp + LINE_BODY]
    assert (row.event_ts, row.reason) == (
        expected,
        None if expected else "bad_timestamp",
    )


@pytest.mark.parametrize(("message", "expected"), MESSAGE_CASES.items())
def test_parses_message_fields(parsed, message, expected):
    assert {name: parsed[LINE_PREFIX + message][name] for name in expected} == expected


packets = st.fixed_dictionaries(
    {
        "source": st.ip_addresses(v=4).map(str),
        "ts": st.datetimes(datetime(1000, 1, 1), datetime(9000, 1, 1)),
        "policy": st.text("ABDF_-17", min_size=1),
        "protocol": st.sampled_from(["TCP", "UDP", "47"]),
        "dpt": st.none() | st.integers(0, 65535),
        "do_not_fragment": st.booleans(),
        "hostname": st.none() | st.text("abü节.-,'", min_size=1),
    }
)


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(packets, min_size=20, max_size=40))
def test_parsing_round_trips_packet_fields(spark, records):
    columns = schemas.PACKET.names
    parsed_df = parsing.parse_packets(
        create_export_df(spark, [log_line(**record) for record in records])
    )
    assert_rows_equal(
        parsed_df.select(columns),
        ([packet(**record)[name] for name in columns] for record in records),
    )


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 170), st.text(max_size=5)), min_size=20, max_size=40
    )
)
def test_every_line_is_either_parsed_or_rejected(spark, mutations):
    line = log_line()
    lines_df = create_export_df(
        spark, [line[:n] + text + line[n + 1 :] for n, text in mutations]
    )
    valid_df = parsing.parse_packets(lines_df).select(lines_df.columns)
    assert_rows_equal(
        valid_df.union(parsing.get_rejected_lines(lines_df).select(lines_df.columns)),
        lines_df,
    )


def test_export_files_are_read_verbatim(spark, tmp_path):
    write_export(
        tmp_path, "Week 1+2.gw.csv", ["", "a", "a,", ' a ,"b, c,d ', "a", "ü,,"]
    )
    fields_df = parsing.split_fields(read_exports(spark, f"{tmp_path}/*.csv"))
    assert_rows_equal(
        fields_df.select("file_name", "period").distinct(),
        [("Week 1+2.gw.csv", "Week 1+2")],
    )
    assert_rows_equal(
        fields_df.select("dow", "odate", "message"),
        [
            ("", None, None),
            ("a", None, None),
            ("a", None, None),
            ("a", "", None),
            (" a ", '"b', " c,d "),
            ("ü", "", ""),
        ],
    )


def test_missing_export_path_raises(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        read_exports(spark, str(tmp_path / "absent"))


def test_parses_valid_date_despite_invalid_time(spark, tmp_path):
    date_strings = [
        "March 1, 2024 25:00:00.0 PM",
        " mar 01 ,2024",
        "February 30, 2024 1:00:00.0 PM",
    ]
    lines = [
        ("W.csv", n, f"Friday,{text}")
        for n, text in enumerate([*date_strings, "May 1, 20245"])
    ]
    dates_df = parse_event_date(spark, write_tables(tmp_path, export_lines=lines)).drop(
        "file_name"
    )
    assert_rows_equal(
        dates_df, enumerate([date(2024, 3, 1), date(2024, 3, 1), None, None])
    )
