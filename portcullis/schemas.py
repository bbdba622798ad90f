"""Explicit schemas for the input and stored tables. Schema inference is never used."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

BOOLEAN = BooleanType()
BINARY = BinaryType()
DATE = DateType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampType()
TIMESTAMP_NTZ = TimestampNTZType()


def columns(base: StructType | None = None, /, **types: DataType) -> StructType:
    """Build a schema from keyword arguments, appended to the fields of ``base``."""
    new_fields = [StructField(name, data_type) for name, data_type in types.items()]
    return StructType([*(base or []), *new_fields])


PACKET = columns(
    period=STRING,
    dow=STRING,
    event_date=DATE,
    event_ts=TIMESTAMP_NTZ,
    policy=STRING,
    protocol=STRING,
    source=STRING,
    dpt=INT,
    do_not_fragment=BOOLEAN,
    hostname=STRING,
)

# Input tables.
ACTIVITY = columns(PACKET, id=LONG)
EXPORT_LINES = columns(file_name=STRING, line_no=LONG, line=STRING)
SOURCE_LOOKUP = columns(source=STRING, country=STRING)
REGISTRY_RESPONSES = columns(
    response_id=LONG,
    source=STRING,
    answered_at=TIMESTAMP_NTZ,
    asn_country_code=STRING,
    error=STRING,
)
ALLOCATIONS = columns(
    allocation_id=LONG, cidr=STRING, asn=LONG, asn_country_code=STRING
)
COUNTRY_CODES = columns(alpha2=STRING, name=STRING)
SOURCE_VERDICTS = columns(source=STRING, verdict=STRING, held_out=BOOLEAN)

# Stored tables. A packet in the history has an ``id`` if it was imported from a legacy
# system, and a ``file_name`` if it was loaded from an export. ``file_date`` is the median date of
# that file's packets, which disambiguates period labels that repeat across years.
HISTORY = columns(ACTIVITY, row_id=STRING, file_name=STRING, file_date=DATE)
TOMBSTONES = columns(event_date=DATE, row_hash=LONG, identity_hash=LONG)
RUNNING_COUNTS = columns(
    scope=STRING,
    period=STRING,
    file_date=DATE,
    dimension=STRING,
    item=STRING,
    hits=LONG,
)
LOOKUP = columns(SOURCE_LOOKUP, response_id=LONG, answered_at=TIMESTAMP_NTZ)
LOOKUP_RESULTS = columns(SOURCE_LOOKUP, status=STRING, response_id=LONG)
LOOKUP_LOG = columns(
    run_no=LONG,
    period=STRING,
    source=STRING,
    reason=STRING,
    response_id=LONG,
    outcome=STRING,
    old_country=STRING,
    country=STRING,
)
LOOKUP_RUNS = columns(
    run_no=LONG,
    recorded_at=TIMESTAMP,
    due=LONG,
    resolved=LONG,
    unknown=LONG,
    unmapped=LONG,
    error=LONG,
    unanswered=LONG,
)
QUARANTINE = columns(EXPORT_LINES, period=STRING, reason=STRING, row_id=STRING)
RUNS = columns(
    recorded_at=TIMESTAMP,
    period=STRING,
    line_count=LONG,
    packets=LONG,
    unique_sources=LONG,
    unseen_sources=LONG,
    pending=LONG,
    resolved=LONG,
    unknown=LONG,
    unmapped=LONG,
    error=LONG,
)
DAILY_SUMMARY = columns(
    event_date=DATE, source=STRING, policy=STRING, dpt=INT, packets=LONG, expiry_no=LONG
)
ITEM_COUNTS = columns(
    dimension=STRING, item=STRING, hits=LONG, first_date=DATE, last_date=DATE
)
SOURCE_SKETCHES = columns(event_date=DATE, sketch=BINARY)
REPORTS = columns(
    scope=STRING, label=STRING, report=STRING, place=INT, item=STRING, hits=LONG
)
