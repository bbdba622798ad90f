"""Anomaly detection: rank senders by how rare their behaviour is in historical traffic."""

import math
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    desc,
    expr,
    floor,
    greatest,
    least,
    lit,
    log2,
    struct,
)

from portcullis.models.features import BEHAVIOUR_INPUT_COLUMNS, build_behaviour_features
from portcullis.operators.ranking import add_row_numbers
from portcullis.sources.scratch import materialize

SIGNALS = (
    "packets",
    "ports",
    "active_hours",
    "in_peak_hour",
    "logins",
    "portless",
    "mixed",
)
# Counts use log-scale bins that grow by a factor of sqrt(2), with enough bins for any BIGINT.
BINS_PER_DOUBLING = 2
BINS = 64 * BINS_PER_DOUBLING


def _compute_signals(packets: DataFrame) -> DataFrame:
    """Compute signals per sender and period, so a short export is comparable to a long history."""
    counts = build_behaviour_features(packets, ("source", "period"))
    return counts.withColumn("mixed", least("accepted", "blocked"))


def _log_bin(col_name: str) -> Column:
    return floor(log2(col(col_name) + 1) * BINS_PER_DOUBLING).cast("int")


def fit_surprisal_tables(history: DataFrame) -> dict[str, list[float]]:
    """Return the surprisal in bits for each signal and bin: -log2 of its upper-tail probability.

    Above the highest observed value, each further doubling adds one bit.
    """
    signal_values = _compute_signals(history).unpivot(
        [], list(SIGNALS), "signal", "value"
    )
    histograms = {signal: [0] * BINS for signal in SIGNALS}
    for signal, bin_index, count in (
        signal_values.groupBy("signal", _log_bin("value")).count().collect()
    ):
        histograms[signal][bin_index] = count
    surprisal_tables = {}
    for signal, counts in histograms.items():
        tail_counts = list(accumulate(reversed(counts)))[::-1]
        bins_above_max = accumulate(tail_count == 0 for tail_count in tail_counts)
        surprisal_tables[signal] = [
            math.log2((tail_counts[0] + 1) / (tail_count + 1))
            + excess_bins / BINS_PER_DOUBLING
            for tail_count, excess_bins in zip(tail_counts, bins_above_max)
        ]
    return surprisal_tables


def rank_anomalous_senders(history: DataFrame, new_packets: DataFrame) -> DataFrame:
    """Rank the senders in ``new_packets`` by their most anomalous period, highest score first.

    ``score`` is the total surprisal of all signals, and ``main_signal`` is the largest contributor.
    ``mixed`` is high for a sender that is both often accepted and often blocked.
    """
    surprisal_tables = fit_surprisal_tables(history)
    # One SQL literal per table is much faster to send to the JVM than one Column per value.
    surprisals = {
        signal: expr(f"array({', '.join(f'{value}D' for value in table)})")[
            _log_bin(signal)
        ]
        for signal, table in surprisal_tables.items()
    }
    contributions = (
        struct(bits.alias("bits"), lit(signal).alias("name"))
        for signal, bits in surprisals.items()
    )
    projected = materialize(
        new_packets.select("source", "period", *BEHAVIOUR_INPUT_COLUMNS), "packets"
    )
    finding = struct(
        F.round(sum(surprisals.values()), 6).alias("score"),
        "packets",
        "ports",
        "period",
        greatest(*contributions)["name"].alias("main_signal"),
    )
    top_findings = (
        _compute_signals(projected)
        .groupBy("source")
        .agg(F.max(finding).alias("finding"))
    )
    sort_order = [desc("score"), desc("packets"), asc("source")]
    return add_row_numbers(top_findings.select("source", "finding.*"), sort_order)
