"""Lookup table maintenance. Each update is a single upsert of the changed rows."""

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from portcullis import schemas
from portcullis.operators import lookup as lookups
from portcullis.sources.scratch import materialize
from portcullis.sources.versioned import KeyedTable

log = logging.getLogger(__name__)

# Takes distinct sources and returns ``(source, country, status)`` for those it has a result for,
# plus ``response_id`` if the result comes from a registry response.
Resolver = Callable[[DataFrame], DataFrame]


def make_registry_resolver(responses: DataFrame, country_codes: DataFrame) -> Resolver:
    """Create a resolver that uses the latest registry response for each address."""
    return partial(
        lookups.labels_from_responses, responses=responses, country_codes=country_codes
    )


def make_allocation_resolver(
    allocations: DataFrame, country_codes: DataFrame
) -> Resolver:
    """Create a resolver that uses the most specific allocated block containing each address."""
    return partial(
        lookups.labels_from_allocations,
        allocations=allocations,
        country_codes=country_codes,
    )


def no_answers(sources: DataFrame) -> DataFrame:
    """Return no results. This is the no-op resolver for loads that only register sources."""
    return sources.select("source").limit(0).to(schemas.LOOKUP_RESULTS)


def register_sources(lookup_table: KeyedTable, packets: DataFrame) -> int:
    """Insert new sources with a null country and return the total number of pending addresses."""
    lookup_table.upsert(lookups.unseen_sources(packets, lookup_table.read()))
    pending_count = lookups.count_pending(lookup_table.read()).first().pending
    log.info("%d addresses are waiting for a lookup", pending_count)
    return pending_count


def refresh(lookup_table: KeyedTable, resolver: Resolver) -> None:
    """Upsert the country label of every due address that ``resolver`` returns a result for."""
    lookup_table.upsert(
        resolver(lookups.filter_needs_lookup(lookup_table.read())).select(
            "source", "country"
        )
    )


def remap_codes(lookup_table: KeyedTable, country_codes: DataFrame) -> None:
    """Replace stored two-letter codes with country names where ``country_codes`` now maps them."""
    lookup_table.upsert(
        lookups.find_newly_named_sources(lookup_table.read(), country_codes)
    )


def retry_until_settled(
    lookup_table: KeyedTable, responses: DataFrame, country_codes: DataFrame
) -> DataFrame:
    """Replay retries for each due address, upsert its final label and return its attempt count."""
    outcomes = materialize(
        lookups.replay_retries(lookup_table.read(), responses, country_codes), "tries"
    )
    lookup_table.upsert(outcomes)
    return outcomes.drop("country")
