"""Connected components of source addresses linked by shared hostnames."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    lower,
    stack,
    struct,
    trim,
    when,
    xxhash64,
    zeroifnull,
)

from portcullis.operators.skew import coalesce_by_row_count, salted_join
from portcullis.sources.scratch import Steps, materialize


def _relabel(df: DataFrame, column: str, labels: DataFrame, max_rows: int) -> DataFrame:
    """Replace each node in ``column`` with its label, if ``labels`` has a row for it."""
    joined = salted_join(
        df, labels.toDF(column, "_label"), [column], max_facts=max_rows
    )
    return joined.withColumn(column, coalesce("_label", column)).select(*df.columns)


def _find_min_hash_neighbours(edges: DataFrame, iteration: int) -> DataFrame:
    """Return ``(node, label)``, where the label is the lowest-hash neighbour in this iteration.

    In odd iterations a node counts as its own neighbour, which merges the endpoints of an isolated
    edge. In even iterations it does not, which merges all leaves of a star at once.
    """
    symmetric_edges = stack(lit(2), "a", "b", "b", "a").alias("node", "other")
    node_rank, neighbour_rank = (
        struct(xxhash64(lit(iteration), endpoint), col(endpoint).alias("label"))
        for endpoint in ("node", "other")
    )
    min_rank = F.min(
        least(node_rank, neighbour_rank) if iteration % 2 else neighbour_rank
    )
    return (
        edges.select(symmetric_edges)
        .groupBy("node")
        .agg(min_rank["label"].alias("label"))
    )


def connected_components(edges: DataFrame, max_edges: float = math.inf) -> DataFrame:
    """Label every node of the ``(a, b)`` edges with a representative node of its component.

    Uses randomised contraction (Boegeholz, Brand and Todor, 2020): nodes that pick the same
    neighbour are merged. Each iteration removes a constant fraction of the nodes on average, so
    even a long chain takes O(log n) iterations, each on a smaller graph and with fewer tasks.
    """
    contractions, edge_count = [], max_edges
    with Steps("components") as steps:
        while True:
            endpoints = (least("a", "b").alias("a"), greatest("a", "b").alias("b"))
            canonical_edges = edges.filter(col("a") != col("b")).select(*endpoints)
            edges = steps.next(
                coalesce_by_row_count(canonical_edges.distinct(), edge_count)
            )
            edge_count = edges.count()
            if edge_count == 0:
                break
            min_neighbours = _find_min_hash_neighbours(edges, len(contractions))
            mapping = steps.keep(coalesce_by_row_count(min_neighbours, 2 * edge_count))
            contractions.append((mapping, 2 * edge_count))
            edges = _relabel(
                _relabel(edges, "a", mapping, edge_count), "b", mapping, edge_count
            )
        labels = edges.toDF("node", "label")
        for mapping, max_nodes in reversed(contractions):
            labels = coalesce_by_row_count(
                _relabel(mapping, "label", labels, max_nodes), max_nodes
            )
        return materialize(labels, "labels")


def group_senders_by_hostname(packets: DataFrame) -> DataFrame:
    """Return each source with the minimum source, size and hostname count of its component.

    Only hostnames containing a dot link sources; unqualified ones such as ``localhost`` do not
    identify an owner.
    """
    normalized_hostname = when(
        col("hostname").contains("."), lower(trim("hostname"))
    ).alias("name")
    raw_pairs = packets.select("source", "hostname").distinct()
    pairs = materialize(
        raw_pairs.select("source", normalized_hostname).distinct(), "names"
    )
    qualified_pairs = pairs.filter(col("name").isNotNull())
    # Link each source to its hostname's minimum source to keep the edge count linear, not quadratic.
    min_sources = qualified_pairs.groupBy("name").agg(
        F.min("source").alias("first_user")
    )
    edges = salted_join(qualified_pairs, min_sources, ["name"], "inner")
    labels = connected_components(edges.select("source", "first_user").toDF("a", "b"))

    hostname_counts = min_sources.groupBy("first_user").count().toDF("source", "names")
    members = (
        pairs.select("source")
        .distinct()
        .join(hostname_counts, "source", "left")
        .join(labels.withColumnRenamed("node", "source"), "source", "left")
        .select("source", coalesce("label", "source").alias("label"), "names")
    )
    members = materialize(members, "members")
    groups = members.groupBy("label").agg(
        F.min("source").alias("group_source"),
        count("*").alias("group_size"),
        F.sum(zeroifnull("names")).alias("group_hostnames"),
    )
    return salted_join(members, groups, ["label"], "inner").drop("label", "names")
