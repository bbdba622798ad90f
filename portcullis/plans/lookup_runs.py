"""Lookup table refreshes that keep an audit log of each address's lookup outcome.

A run writes its outcomes to a write-ahead log, upserts them into the lookup table in one write, and
then records its counts. The counts mark it as finished; the next run recovers an unfinished run from
the log.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    current_timestamp,
    lit,
    when,
)

from portcullis import schemas
from portcullis.functions import countries
from portcullis.operators import audits
from portcullis.operators import lookup as lookups
from portcullis.operators.skew import broadcast_if_small
from portcullis.plans.lookup_upkeep import Resolver
from portcullis.sources.scratch import temporary
from portcullis.sources.warehouse import Warehouse

OUTCOMES = ("resolved", "unknown", "unmapped", "error", "unanswered")


def get_due_addresses(warehouse: Warehouse, just_registered: bool = False) -> DataFrame:
    """Return ``(source, country, reason)`` for the stored addresses that need a registry lookup.

    The reason is ``pending`` if the country is null and ``retry`` after a transient failure. If
    ``just_registered`` is set, sources from the lookup table's latest write get the reason ``new``.
    """
    country = col("country")
    reason = (
        when(col("latest") & lit(just_registered), "new")
        .when(country.isNull(), "pending")
        .otherwise("retry")
    )
    due_addresses = warehouse.lookup.read_marking_last_write("latest").filter(
        countries.needs_lookup(country)
    )
    return due_addresses.select("source", "country", reason.alias("reason"))


def refresh(
    warehouse: Warehouse, resolver: Resolver, packets: DataFrame | None = None
) -> None:
    """Resolve the due addresses and any new sources in ``packets``, and upsert them in one write."""
    finish_run(warehouse)
    due_addresses = get_due_addresses(warehouse)
    if packets is not None:
        new_sources = lookups.unseen_sources(packets, warehouse.lookup.read())
        due_addresses = due_addresses.unionByName(
            new_sources.withColumn("reason", lit("new"))
        )
    _execute_run(warehouse, due_addresses, resolver)


def refresh_by_period(
    warehouse: Warehouse, resolver: Resolver, parsed_lines: DataFrame
) -> None:
    """Register new sources and run a refresh for each period in ``parsed_lines``, in label order."""
    finish_run(warehouse)
    with temporary(
        audits.count_lines_per_source(parsed_lines), "senders"
    ) as source_counts:
        for (period,) in (
            source_counts.select("period")
            .distinct()
            .orderBy("period")
            .toLocalIterator()
        ):
            period_sources = source_counts.filter(
                (col("period") == period) & col("source").isNotNull()
            )
            warehouse.lookup.upsert(
                lookups.unseen_sources(period_sources, warehouse.lookup.read())
            )
            _execute_run(
                warehouse,
                get_due_addresses(warehouse, just_registered=True),
                resolver,
                period,
            )


def _get_last_finished_run_no(warehouse: Warehouse) -> int:
    return int(warehouse.lookup_runs.last_tag() or 0)


def _execute_run(
    warehouse: Warehouse,
    due_addresses: DataFrame,
    resolver: Resolver,
    period: str | None = None,
) -> None:
    run_no = _get_last_finished_run_no(warehouse) + 1
    with temporary(due_addresses, "due") as requests:
        results = (
            resolver(requests)
            .to(schemas.LOOKUP_RESULTS)
            .withColumnRenamed("country", "answer")
        )
        log_entries = requests.join(
            results.hint("merge"), "source", "left"
        ).withColumns(
            {
                "run_no": lit(run_no),
                "period": lit(period).cast("string"),
                "outcome": coalesce("status", lit("unanswered")),
                "country": coalesce("answer", "country"),
                "old_country": col("country"),
            }
        )
        warehouse.lookup_log.append(log_entries, tag=str(run_no))
    finish_run(warehouse)


def finish_run(warehouse: Warehouse) -> None:
    """Commit the last logged run's changed labels and outcome counts. No-op if already finished."""
    run_no = int(warehouse.lookup_log.last_tag() or 0)
    if run_no == _get_last_finished_run_no(warehouse):
        return
    log_entries = warehouse.lookup_log.read().filter(col("run_no") == run_no)
    is_changed = (col("reason") == "new") | ~col("country").eqNullSafe(
        col("old_country")
    )
    warehouse.lookup.upsert(log_entries.filter(is_changed).select("source", "country"))
    counts = log_entries.agg(
        lit(run_no).alias("run_no"),
        current_timestamp().alias("recorded_at"),
        count("*").alias("due"),
        *(count_if(col("outcome") == outcome).alias(outcome) for outcome in OUTCOMES),
    )
    warehouse.lookup_runs.append(counts, tag=str(run_no))


def read_latest_outcome_counts(warehouse: Warehouse) -> dict[str, int]:
    """Return the address count per outcome for the last finished run, or zeros if there is none."""
    runs = warehouse.lookup_runs.read().filter(
        col("run_no") == _get_last_finished_run_no(warehouse)
    )
    latest_run = runs.select(*OUTCOMES).first()
    return latest_run.asDict() if latest_run else dict.fromkeys(OUTCOMES, 0)


def read_lookup_log(warehouse: Warehouse) -> DataFrame:
    """Read the log entries of finished runs, each with its run's total and the count for its outcome."""
    runs = warehouse.lookup_runs.read().withColumnRenamed("due", "run_due")
    counts = runs.unpivot(
        ["run_no", "run_due"], list(OUTCOMES), "outcome", "outcome_addresses"
    )
    log_entries = warehouse.lookup_log.read()
    return log_entries.join(broadcast_if_small(counts, counts), ["run_no", "outcome"])
