"""Predict the country of an IP address from resolved addresses in the same network blocks."""

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit, min_by, struct, when

from portcullis.functions import addresses
from portcullis.operators.lookup import with_status
from portcullis.sources.scratch import materialize

# Each block has at most 256 children at the next prefix length, which avoids skew in the joins.
BLOCK_PREFIX_LENGTHS = (0, 8, 16, 24)
# Added to a block's vote total, so many votes for one country outweigh a single vote for another.
VOTE_SMOOTHING = 0.3
# A resolved address is held out if its last octet is a multiple of this.
HOLDOUT_MODULUS = 5


def _majority_vote_by_block(votes: DataFrame, length: int) -> DataFrame:
    """Return a ``guess`` per /``length`` block that sorts by certainty, or null without votes."""
    block = addresses.network(col("block"), length).alias("block")
    counts = votes.groupBy(block, "vote").agg(F.sum("votes").alias("votes"))
    prediction = struct(
        (F.max("votes") / (F.sum("votes") + VOTE_SMOOTHING)).alias("certainty"),
        lit(length).alias("length"),
        min_by("vote", struct(-col("votes"), "vote")).alias("country"),
    )
    return counts.groupBy("block").agg(
        when(F.sum("votes") > 0, prediction).alias("guess")
    )


def _select_best_predictions(votes: DataFrame) -> DataFrame:
    """For each longest-prefix block, select the most certain prediction of it and its ancestors."""
    best_predictions = _majority_vote_by_block(votes, BLOCK_PREFIX_LENGTHS[0])
    for parent_length, length in pairwise(BLOCK_PREFIX_LENGTHS):
        best_predictions = (
            _majority_vote_by_block(votes, length)
            .withColumn("parent", addresses.network(col("block"), parent_length))
            .join(best_predictions.toDF("parent", "inherited"), "parent")
            .select("block", greatest("guess", "inherited").alias("guess"))
        )
    return best_predictions


def suggest_countries(lookup: DataFrame, country_codes: DataFrame) -> DataFrame:
    """Return a ``suggested`` country for each valid address that is unresolved or ``held_out``.

    Held-out addresses have a known country but are excluded from voting, so their rows can be used
    to measure the accuracy of the suggestions.
    """
    address = col("address")
    is_resolved = col("status") == "resolved"
    annotated = (
        with_status(lookup.filter(addresses.is_address(col("source"))), country_codes)
        .withColumn("address", addresses.ip_to_long(col("source")))
        .withColumn(
            "held_out", is_resolved & (address.bitwiseAND(255) % HOLDOUT_MODULUS == 0)
        )
        .withColumn("vote", when(is_resolved & ~col("held_out"), col("country")))
        .withColumn("block", addresses.network(address, BLOCK_PREFIX_LENGTHS[-1]))
    )
    votes = materialize(
        annotated.groupBy("block", "vote").agg(count("vote").alias("votes")), "votes"
    )
    return (
        annotated.filter(col("vote").isNull())
        .join(_select_best_predictions(votes), "block", "left")
        .select(
            "source", "country", "held_out", col("guess.country").alias("suggested")
        )
    )
