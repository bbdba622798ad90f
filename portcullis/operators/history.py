"""Key generation, merging, deduplication, repair and aggregation for the packet history."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    datediff,
    greatest,
    least,
    lit,
    percentile_approx,
    pmod,
    sha2,
    struct,
    when,
    xxhash64,
    year,
    zeroifnull,
)

from portcullis.functions import clock
from portcullis.functions.text import trim_to_null
from portcullis.operators import sieve
from portcullis.operators.skew import broadcast_if_small, explode_range
from portcullis.sources.scratch import materialize

# Natural key of a packet: rows that match on these columns describe the same packet.
IDENTITY_COLUMNS = (
    "event_ts",
    "source",
    "policy",
    "protocol",
    "dpt",
    "do_not_fragment",
    "hostname",
)
FILE_DAY_COLUMNS = ("file_name", "event_date")
PROTOCOLS_WITH_PORTS = ("TCP", "UDP")
HALF_YEAR_DAYS = 182
_BITMAP_SLOT_WIDTH = timedelta(seconds=10)


def _serialize_columns(columns: Sequence[str]) -> Column:
    # Values come from single lines, so line breaks are safe as the delimiter and the null marker.
    values = (coalesce(col(name).cast("string"), lit("\r")) for name in sorted(columns))
    return concat_ws("\n", *values)


def row_id(columns: Sequence[str]) -> Column:
    """Build the row key from ``copy_no`` and a hash of ``columns``.

    The key compresses poorly, so derive it after any shuffle.
    """
    return concat_ws(
        "-", "copy_no", sha2(_serialize_columns(columns), 256).substr(1, 32)
    )


def _identity_hash() -> Column:
    return xxhash64(_serialize_columns(IDENTITY_COLUMNS)).alias("identity_hash")


def with_copy_number(df: DataFrame) -> DataFrame:
    """Add ``copy_no``, a 1-based index within each group of identical rows."""
    counts = df.groupBy(*df.columns).agg(count("*").alias("copies"))
    return explode_range(counts, "copy_no", lit(1), col("copies")).drop("copies")


def with_row_ids(df: DataFrame) -> DataFrame:
    """Add a unique, deterministic ``row_id`` built from each row's copy number and content hash.

    The ids depend on neither row order nor partitioning, so a task retry or a reload of the same
    file produces the same ones. Duplicates are counted and re-exploded rather than sorted together.
    """
    return with_copy_number(df).select(row_id(df.columns).alias("row_id"), *df.columns)


def compute_id_checksums(df: DataFrame) -> DataFrame:
    """Compute the row count and two sums of 64-bit ``row_id`` hashes per file and day."""
    hashes = (xxhash64(lit(seed), "row_id").cast("decimal(20)") for seed in range(2))
    checksums = (F.sum(hash_col).alias(f"sum_{n}") for n, hash_col in enumerate(hashes))
    return df.groupBy(*FILE_DAY_COLUMNS).agg(count("*").alias("packets"), *checksums)


def convert_legacy_activity(activity: DataFrame) -> DataFrame:
    """Convert legacy packets to history rows, deriving ``row_id`` from the legacy ``id``."""
    return activity.withColumn("row_id", concat_ws("-", lit("imported"), "id"))


def _trim_text_columns(packets: DataFrame) -> DataFrame:
    return packets.withColumns(
        {name: trim_to_null(name) for name in ("protocol", "hostname")}
    )


def compute_file_dates(packets: DataFrame) -> DataFrame:
    """Return ``(period, file_name, file_date)``, using the median date to ignore outliers."""
    median = percentile_approx("event_date", 0.5).alias("file_date")
    return packets.groupBy("period", "file_name").agg(median)


def with_file_date(df: DataFrame, packets: DataFrame) -> DataFrame:
    """Join ``df`` to the ``file_date`` computed for each file in ``packets``."""
    file_dates = compute_file_dates(packets)
    return df.join(broadcast_if_small(file_dates, file_dates), ["period", "file_name"])


def is_same_period_year(file_date: Column, other_date: Column) -> Column:
    """Check whether two files with the same period label belong to the same year.

    Compares the distance between the dates, so a period may span a year boundary.
    """
    return F.abs(datediff(file_date, other_date)) <= HALF_YEAR_DAYS


def filter_to_matching_days(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Filter ``stored`` to the dates present in ``incoming``, pruning all other partitions.

    The broadcast is bounded: four-digit years span fewer than 3.7 million days.
    """
    # The filter drops no rows, but Spark needs one to apply dynamic partition pruning.
    days = incoming.groupBy("event_date").count().filter(col("count") > 0).drop("count")
    return stored.join(broadcast(days), "event_date", "left_semi").select(
        stored.columns
    )


def filter_to_matching_minutes(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Filter ``stored`` to the minutes present in ``incoming``, to reduce the rows to compare.

    Late-arriving lines touch many days but only a few minutes of each.
    """
    minute = clock.slot(col("event_ts"), clock.MINUTE)
    minutes = incoming.select(minute.alias("minute")).distinct()
    return filter_to_matching_days(stored, incoming).join(
        minutes, minute == col("minute"), "left_semi"
    )


def _slot_and_hash() -> tuple[Column, Column]:
    """Return a time slot and hash shared by all duplicates of a packet, trimmed or not."""
    slot = zeroifnull(clock.slot(col("event_ts"), _BITMAP_SLOT_WIDTH))
    return slot, F.hash("event_ts", "source", "dpt")


def _bitmap_key(slot: Column, packet_hash: Column) -> Column:
    """Return a bit index within the slot's own word, so busy slots cannot saturate quiet ones."""
    return slot * sieve.WORD_BITS + pmod(packet_hash, lit(sieve.WORD_BITS))


def find_candidate_duplicates(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return all stored duplicates of the ``incoming`` packets, plus a few false positives."""
    key = _bitmap_key(*_slot_and_hash())
    return sieve.filter_bitmap_matches(
        filter_to_matching_days(stored, incoming),
        key,
        sieve.build_bitmap(incoming, key),
    )


def with_stored_count(
    identities: DataFrame, history: DataFrame, output_col: str
) -> DataFrame:
    """Add ``output_col``, the number of times each packet occurs in ``history``.

    ``identities`` must be unique on ``IDENTITY_COLUMNS``.
    """
    candidates = _trim_text_columns(find_candidate_duplicates(history, identities))
    # A struct join key is null-safe and lets the join reuse the aggregation's partitioning.
    join_key = struct(*IDENTITY_COLUMNS)
    stored_counts = candidates.groupBy(join_key.alias("identity")).agg(
        count("*").alias(output_col)
    )
    joined = identities.join(stored_counts, join_key == col("identity"), "left")
    return joined.select(*identities.columns, zeroifnull(output_col).alias(output_col))


def with_removed_count(
    identities: DataFrame, tombstones: DataFrame, history: DataFrame, output_col: str
) -> DataFrame:
    """Like :func:`with_stored_count`, but count the packets removed from ``history``.

    ``tombstones`` holds the :func:`compute_row_hashes` output for the removed packets.
    """
    # An interrupted expiry leaves tombstones for rows still stored, and its retry duplicates them.
    still_stored = compute_row_hashes(find_candidate_duplicates(history, identities))
    removed = filter_to_matching_days(tombstones, identities).join(
        still_stored, "row_hash", "left_anti"
    )
    join_keys = ["event_date", "identity_hash"]
    removed_counts = removed.groupBy(join_keys).agg(
        count_distinct("row_hash").alias(output_col)
    )
    joined = identities.select("*", _identity_hash()).join(
        removed_counts, join_keys, "left"
    )
    return joined.select(*identities.columns, zeroifnull(output_col).alias(output_col))


def deduplicate_overlapping_exports(packets: DataFrame) -> DataFrame:
    """Return one row per packet identity, taken from the file with the most ``copies``.

    Identical lines within a file are separate packets; identical lines across files are duplicates.
    """
    per_file = packets.groupBy(*IDENTITY_COLUMNS, "file_name", "period").agg(
        count("*").alias("copies"), F.min("dow").alias("dow")
    )
    max_copies_row = F.max(struct("copies", "file_name", "period", "dow")).alias(
        "fullest"
    )
    deduplicated = (
        per_file.groupBy(*IDENTITY_COLUMNS)
        .agg(max_copies_row)
        .select(*IDENTITY_COLUMNS, "fullest.*")
    )
    return deduplicated.withColumn("event_date", col("event_ts").cast("date"))


def find_missing_copies(incoming: DataFrame) -> DataFrame:
    """Explode each packet into one row per ``copy_no`` from ``stored_before + 1`` to ``copies``."""
    missing_copies = explode_range(
        incoming, "copy_no", col("stored_before") + 1, col("copies")
    )
    return missing_copies.drop("copies", "stored_before")


def deduplicate_history(history: DataFrame) -> DataFrame:
    """Keep one unchanged row per packet identity and count its dropped duplicates in ``removed``.

    The row with the lowest ``id`` is kept, with nulls ordered last. Hashes are counted first, so
    that full rows are shuffled and compared only for candidate duplicates.
    """
    slot, packet_hash = _slot_and_hash()
    hash_counts = history.groupBy(slot.alias("slot"), packet_hash.alias("hash")).count()
    bitmap = sieve.build_bitmap(
        hash_counts.filter(col("count") > 1), _bitmap_key(col("slot"), col("hash"))
    )
    key = _bitmap_key(slot, packet_hash)
    bitmap = materialize(bitmap, "repeated")
    deduplicated = _keep_first_per_identity(
        sieve.filter_bitmap_matches(history, key, bitmap)
    )
    unique_rows = sieve.exclude_bitmap_matches(history, key, bitmap).withColumn(
        "removed", lit(0).cast("long")
    )
    return unique_rows.select(deduplicated.columns).union(deduplicated)


def _keep_first_per_identity(history: DataFrame) -> DataFrame:
    payload_cols = [
        c
        for c in history.columns
        if c not in IDENTITY_COLUMNS or c in ("protocol", "hostname")
    ]
    key_cols = [c for c in history.columns if c not in payload_cols]
    sortable_row = struct(
        col("id").isNull(), "id", "row_id", struct(*payload_cols).alias("row")
    )
    return (
        _trim_text_columns(history.withColumn("ranked", sortable_row))
        .groupBy(*IDENTITY_COLUMNS)
        .agg(F.min("ranked").alias("kept"), (count("*") - 1).alias("removed"))
        .select(*key_cols, "kept.row.*", "removed")
    )


def repair_legacy_rows(history: DataFrame) -> DataFrame:
    """Correct the effects of two legacy parser bugs and flag the changed rows as ``repaired``.

    The parser left spaces around protocol and hostname, and used the last two digits of the year
    as the port of packets that have none.
    """
    protocol = trim_to_null("protocol")
    hostname = trim_to_null("hostname")
    has_year_as_port = (
        col("id").isNotNull()
        & (col("dpt") == year("event_date") % 100)
        & ~protocol.isin(*PROTOCOLS_WITH_PORTS)
    )
    repaired_cols = {
        "protocol": protocol,
        "hostname": hostname,
        "dpt": when(has_year_as_port, None).otherwise(col("dpt")),
    }
    is_unchanged = struct(*repaired_cols) == struct(
        *(expr.alias(name) for name, expr in repaired_cols.items())
    )
    return history.withColumns({**repaired_cols, "repaired": ~is_unchanged})


def compute_row_hashes(packets: DataFrame) -> DataFrame:
    """Compute the row and identity hashes that let loads and merges recognise removed packets."""
    row_hash = xxhash64("row_id").alias("row_hash")
    return _trim_text_columns(packets).select("event_date", row_hash, _identity_hash())


def daily_summary(packets: DataFrame) -> DataFrame:
    """Count packets per day, source, policy and port. This rollup is retained after expiry."""
    return packets.groupBy("event_date", "source", "policy", "dpt").agg(
        count("*").alias("packets")
    )


def summarize_storage_tiers(detail: DataFrame, summary: DataFrame) -> DataFrame:
    """Count stored rows, the packets they represent and distinct sources per day and tier."""
    detail_rows = detail.select(
        "event_date", "source", lit(1).cast("long").alias("packets")
    )
    all_rows = detail_rows.withColumn("tier", lit("detail")).unionByName(
        summary.select(*detail_rows.columns).withColumn("tier", lit("summary"))
    )
    return all_rows.groupBy("event_date", "tier").agg(
        count("*").alias("stored_rows"),
        F.sum("packets").alias("packets"),
        count_distinct("source").alias("sources"),
    )


def item_counts(packets: DataFrame) -> DataFrame:
    """Compute the hit count and date range of every port, hostname and policy in one pass."""
    items = packets.select(
        "event_date",
        col("dpt").cast("string").alias("port"),
        trim_to_null("hostname").alias("hostname"),
        "policy",
    ).unpivot("event_date", ["port", "hostname", "policy"], "dimension", "item")
    counts = items.groupBy("dimension", "item").agg(
        count("item").alias("hits"),
        F.min("event_date").alias("first_date"),
        F.max("event_date").alias("last_date"),
    )
    return counts.filter(col("hits") > 0)


def add_item_counts(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Return updated totals for the items in ``incoming`` by merging in their ``stored`` counts."""
    joined = incoming.alias("new").join(
        stored.alias("stored"), ["dimension", "item"], "left"
    )
    return joined.select(
        "dimension",
        "item",
        (col("new.hits") + zeroifnull("stored.hits")).alias("hits"),
        least("new.first_date", "stored.first_date").alias("first_date"),
        greatest("new.last_date", "stored.last_date").alias("last_date"),
    )
