"""Keeping the table of source addresses and their countries."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    explode,
    lit,
    max_by,
    struct,
    when,
)

from portcullis.functions import clock, countries
from portcullis.operators import skew
from portcullis.operators.allocations import with_allocation


def with_country(rows: DataFrame, lookup: DataFrame) -> DataFrame:
    """Add ``country`` to rows that are already aggregated, so that no source has many."""
    return rows.join(lookup.select("source", "country"), "source", "left")


def enrich_packets(packets: DataFrame, lookup: DataFrame) -> DataFrame:
    """Add ``country`` to every packet, and ``listed``: whether the lookup has its source."""
    known = lookup.select("source", "country", lit(True).alias("listed"))
    enriched = skew.salted_join(packets, known, ["source"])
    return enriched.withColumn("listed", col("listed").isNotNull())


def get_distinct_sources(packets: DataFrame) -> DataFrame:
    """Each sender once."""
    return packets.select("source").distinct()


def unseen_sources(packets: DataFrame, lookup: DataFrame) -> DataFrame:
    """New lookup rows, with a null country, for the senders that the lookup lacks."""
    # Addresses compress so well that a join would broadcast a lookup of millions of rows.
    listed = lookup.select("source", col("source").isNotNull().alias("listed"))
    both = listed.union(packets.select("source", lit(False)))
    senders = both.groupBy("source").agg(bool_or("listed").alias("listed"))
    unseen = senders.filter(~col("listed")).select("source")
    return unseen.withColumn("country", lit(None).cast("string"))


def filter_needs_lookup(lookup: DataFrame) -> DataFrame:
    """The addresses that were never looked up, or whose last lookup failed in passing."""
    return lookup.filter(countries.needs_lookup(col("country"))).select(
        "source", "country"
    )


def count_pending(lookup: DataFrame) -> DataFrame:
    """One row with ``pending``: the number of addresses that were never looked up."""
    return lookup.filter(col("country").isNull()).agg(count("*").alias("pending"))


def build_lookup_queue(lookup: DataFrame, packets: DataFrame) -> DataFrame:
    """The due addresses with their traffic, so that a slow registry gets the busy ones first."""
    reason = when(col("country").isNull(), "new").otherwise("retry")
    traffic = packets.groupBy("source").agg(
        count("*").alias("packets"), F.max("event_ts").alias("last_seen")
    )
    queue = (
        filter_needs_lookup(lookup)
        .withColumn("reason", reason)
        .join(traffic, "source", "left")
    )
    return queue.fillna({"packets": 0})


def _get_named_codes(country_codes: DataFrame) -> DataFrame:
    return country_codes.filter(col("name") != "").select(
        col("alpha2").alias("code"), "name"
    )


def with_country_name(answers: DataFrame, country_codes: DataFrame) -> DataFrame:
    """Add the normalized ``code`` of ``asn_country_code`` and its ``name``, null if it has none."""
    coded = answers.withColumn(
        "code", countries.normalize_code(col("asn_country_code"))
    )
    names = skew.broadcast_if_small(_get_named_codes(country_codes), country_codes)
    return coded.join(names, "code", "left")


def classify_responses(answers: DataFrame, country_codes: DataFrame) -> DataFrame:
    """From ``(asn_country_code, error)`` add the ``country`` to store, ``status`` and ``retry``."""
    error = col("error")
    label = coalesce(
        countries.error_label(error), "name", "code", lit(countries.UNKNOWN)
    )
    status = (
        when(error.isNotNull(), "error")
        .when(col("code").isNull(), "unknown")
        .when(col("name").isNotNull(), "resolved")
        .otherwise("unmapped")
    )
    return (
        with_country_name(answers, country_codes)
        .withColumns({"country": label, "status": status})
        .withColumn("retry", countries.is_retryable(col("country")))
        .drop("name")
    )


def with_status(lookup: DataFrame, country_codes: DataFrame) -> DataFrame:
    """Add the ``status`` that each stored label stands for, so that readers need not decode it."""
    country = col("country")
    status = (
        when(country.isNull(), "pending")
        .when(col("name").isNotNull(), "resolved")
        .when(country.isin("", countries.UNKNOWN), "unknown")
        .when(countries.is_country_code(country), "unmapped")
        .otherwise("error")
    )
    names = _get_named_codes(country_codes).select("name").distinct()
    names = skew.broadcast_if_small(names, country_codes)
    named = lookup.join(names, country == col("name"), "left")
    return named.withColumn("status", status).drop("name")


def _response_order_struct(*payload: str) -> Column:
    return struct("answered_at", "response_id", *payload)


def _classify_latest_responses(
    responses: DataFrame, country_codes: DataFrame
) -> DataFrame:
    newest = F.max(_response_order_struct("asn_country_code", "error")).alias("newest")
    latest = responses.groupBy("source").agg(newest).select("source", "newest.*")
    return classify_responses(latest, country_codes)


def get_latest_labels(responses: DataFrame, country_codes: DataFrame) -> DataFrame:
    """Each source's latest response, as ``(source, country, response_id, answered_at)``."""
    latest = _classify_latest_responses(responses, country_codes)
    return latest.select("source", "country", "response_id", "answered_at")


def labels_from_responses(
    sources: DataFrame, responses: DataFrame, country_codes: DataFrame
) -> DataFrame:
    """``(source, country, status, response_id)`` of the ``sources`` that the registry answered."""
    relevant = responses.join(
        sources.select("source").hint("merge"), "source", "left_semi"
    )
    latest = _classify_latest_responses(relevant, country_codes)
    return latest.select("source", "country", "status", "response_id")


def labels_from_allocations(
    sources: DataFrame, allocations: DataFrame, country_codes: DataFrame
) -> DataFrame:
    """``(source, country, status)`` for all the distinct ``sources``, by the block each lies in."""
    located = with_allocation(sources.select("source"), allocations)
    answers = located.withColumn("error", lit(None).cast("string"))
    return classify_responses(answers, country_codes).select(
        "source", "country", "status"
    )


def apply_updates(lookup: DataFrame, updates: DataFrame) -> DataFrame:
    """Overwrite the country of the addresses that have an update, and leave the others."""
    new = updates.select("source", col("country").alias("new_country"))
    merged = lookup.join(new, "source", "left")
    return merged.withColumn("country", coalesce("new_country", "country")).drop(
        "new_country"
    )


def find_newly_named_sources(lookup: DataFrame, country_codes: DataFrame) -> DataFrame:
    """``(source, country)`` for the addresses whose stored code has a name by now."""
    stored = lookup.filter(countries.is_country_code(col("country")))
    coded = stored.select("source", col("country").alias("asn_country_code"))
    named = with_country_name(coded, country_codes).filter(col("name").isNotNull())
    return named.select("source", col("name").alias("country"))


def replay_retries(
    lookup: DataFrame, responses: DataFrame, country_codes: DataFrame
) -> DataFrame:
    """Where asking again and again leaves each due address that has responses.

    An address uses its responses in order and stops at the first that is not a passing failure,
    so one pass finds the outcome however many tries it takes. Returns
    ``(source, country, tries, last_answered_at)``.
    """
    answers = classify_responses(responses, country_codes)
    answers = answers.select(
        "source", "answered_at", "response_id", "country", "retry"
    ).distinct()
    settling = F.min(when(~col("retry"), _response_order_struct())).alias("settling")
    stops = (
        answers.groupBy("source")
        .agg(settling)
        .join(filter_needs_lookup(lookup).drop("country"), "source")
    )
    used = skew.salted_join(answers, stops, ["source"], "inner").filter(
        col("settling").isNull() | (_response_order_struct() <= col("settling"))
    )
    return used.groupBy("source").agg(
        max_by("country", _response_order_struct()).alias("country"),
        count("*").cast("int").alias("tries"),
        F.max("answered_at").alias("last_answered_at"),
    )


def country_versions(responses: DataFrame, country_codes: DataFrame) -> DataFrame:
    """One row per unbroken run of successful responses that give a source the same country."""
    successful = responses.filter(
        col("error").isNull() & (col("asn_country_code") != "")
    )
    answers = successful.groupBy("source", "answered_at").agg(
        max_by("asn_country_code", "response_id").alias("asn_country_code")
    )
    answers = with_country_name(answers, country_codes).select(
        "source", "answered_at", coalesce("name", "code").alias("country")
    )
    in_time_order = (
        ["source"],
        "answered_at",
        clock.slot(col("answered_at"), clock.HOUR),
    )
    answers = skew.with_previous_max(
        answers, "previous", struct("answered_at", "country"), *in_time_order
    )
    changed = (~col("country").eqNullSafe(col("previous.country"))).cast("int")
    answers = skew.with_running_sum(answers, "version_no", changed, *in_time_order)
    versions = answers.groupBy("source", col("version_no").cast("int"), "country").agg(
        F.min("answered_at").alias("valid_from"), count("*").alias("confirmations")
    )
    return _with_valid_to(versions)


def _with_valid_to(versions: DataFrame) -> DataFrame:
    """Hand each version's start to its predecessor, which needs no window over the source."""
    own = col("steps_back") == 0
    return (
        versions.withColumn("steps_back", explode(lit([0, 1])))
        .groupBy("source", (col("version_no") - col("steps_back")).alias("version_no"))
        .agg(
            F.max(when(own, col("country"))).alias("country"),
            F.max(when(own, col("valid_from"))).alias("valid_from"),
            F.max(when(~own, col("valid_from"))).alias("valid_to"),
            F.max(when(own, col("confirmations"))).alias("confirmations"),
        )
        .filter(col("version_no") > 0)
    )
