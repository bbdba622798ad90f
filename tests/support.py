"""Test data builders and assertion helpers. All rows built here are synthetic."""

from collections import Counter
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from portcullis import schemas

TABLE_SCHEMAS = {
    "activity": schemas.ACTIVITY,
    "export_lines": schemas.EXPORT_LINES,
    "source_lookup": schemas.SOURCE_LOOKUP,
    "registry_responses": schemas.REGISTRY_RESPONSES,
    "allocations": schemas.ALLOCATIONS,
    "country_codes": schemas.COUNTRY_CODES,
    "source_verdicts": schemas.SOURCE_VERDICTS,
}

# Midnight before the America/New_York DST transition, when 02:00 jumps to 03:00.
BASE_TIME = datetime(2024, 3, 10)
DROP = "WAN_LOCAL-default-D"
ACCEPT = "WAN_IN-10-A"


def at(**offset):
    return BASE_TIME + timedelta(**offset)


def day(offset=0):
    return at(days=offset).date()


def packet(source="192.0.2.1", ts=BASE_TIME, **values):
    return {
        "period": "Mar07-Mar13",
        "dow": f"{ts:%A}",
        "event_date": ts.date(),
        "event_ts": ts,
        "policy": DROP,
        "protocol": "TCP",
        "source": source,
        "dpt": 22,
        "do_not_fragment": False,
        "hostname": None,
        **values,
    }


def add_row_ids(packets):
    return [{"id": n, **row} for n, row in enumerate(packets, start=1)]


def log_line(source="192.0.2.1", ts=BASE_TIME, **values):
    row = packet(source, ts, **values)
    hostname_suffix = f" ({row['hostname']})" if row["hostname"] else ""
    fragment_flag = " DF" if row["do_not_fragment"] else ""
    ports = "" if row["dpt"] is None else f" SPT=40000 DPT={row['dpt']} SYN"
    return (
        f"{ts:%A, %B} {ts.day}, {ts.year:04} {ts.hour % 12 or 12}:{ts:%M:%S.%f %p} gw kernel: "
        f"[{row['policy']}]IN=eth0 OUT= SRC={source}{hostname_suffix} DST=198.18.0.1 LEN=40 TTL=51{fragment_flag} "
        f"PROTO={row['protocol']}{ports}"
    )


def create_arrow_table(table_name, rows):
    schema = TABLE_SCHEMAS[table_name]
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_df(spark, table_name, rows):
    return spark.createDataFrame(
        create_arrow_table(table_name, rows), TABLE_SCHEMAS[table_name]
    )


def activity(spark, packets):
    return create_df(spark, "activity", add_row_ids(packets))


def create_export_df(spark, lines, file_name="Mar07-Mar13.csv"):
    rows = [(file_name, n, line) for n, line in enumerate(lines, start=1)]
    return create_df(spark, "export_lines", rows)


def write_tables(data_dir, **tables):
    for name in TABLE_SCHEMAS:
        pq.write_table(
            create_arrow_table(name, tables.get(name, [])),
            Path(data_dir, f"{name}.parquet"),
        )
    return str(data_dir)


def write_export(export_dir, file_name, lines):
    export_dir.mkdir(exist_ok=True)
    (export_dir / file_name).write_text(
        "".join(f"{line}\n" for line in lines), encoding="utf-8"
    )
    return str(export_dir)


def sql(data_dir, query):
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection.execute(query)


def to_multiset(rows):
    """Return a multiset of rows, with floats rounded, for order-independent comparison."""
    rows = rows.collect() if hasattr(rows, "collect") else rows
    return Counter(
        tuple(round(v, 9) if isinstance(v, float) else v for v in row) for row in rows
    )


def assert_rows_equal(actual, expected):
    actual = to_multiset(actual)
    expected = to_multiset(expected)
    extra = list(actual - expected)[:5]
    missing = list(expected - actual)[:5]
    assert actual == expected, f"extra: {extra}\nmissing: {missing}"


def assert_matches_sql(result_df, data_dir, query):
    expected = sql(data_dir, query)
    assert result_df.columns == [column[0] for column in expected.description]
    assert_rows_equal(result_df, expected.fetchall())
