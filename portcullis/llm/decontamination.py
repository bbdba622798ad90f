"""Detection and removal of training documents that contain benchmark passages."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_set,
    explode,
    greatest,
    least,
    lit,
    md5,
    sequence,
    size,
    sort_array,
    transform,
    unhex,
    zeroifnull,
)

from portcullis.llm import documents
from portcullis.llm.positional_index import PositionalIndex, term, words
from portcullis.operators.skew import broadcast_if_small
from portcullis.sources.scratch import materialize


def _build_benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Return ``(item_id, terms, phrase_id)`` per item n-gram. Identical n-grams share an id."""
    items = benchmark.select("item_id", transform(words(), term).alias("terms"))
    starts = sequence(lit(1), greatest(size("terms") - window + 1, lit(1)))
    exploded = items.filter(size("terms") > 0).withColumn("start", explode(starts))
    ngrams = exploded.select(
        "item_id", F.slice("terms", "start", window).alias("terms")
    )
    return ngrams.withColumn("phrase_id", unhex(md5(array_join("terms", " "))))


def _aggregate_matches(matches: DataFrame, ngrams: DataFrame) -> DataFrame:
    """Return ``(doc, n_hit, item_ids)``: the count of words in any match, and the matched items."""
    phrase_items = broadcast_if_small(
        ngrams.select("phrase_id", "item_id").distinct(), ngrams
    )
    preceding = (
        Window.partitionBy("doc")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    end = col("start") + col("length")
    newly_covered = greatest(
        end - greatest("start", F.max(end).over(preceding)), lit(0)
    )
    coverage = matches.join(phrase_items, "phrase_id").withColumn(
        "added", newly_covered
    )
    return coverage.groupBy("doc").agg(
        F.sum("added").alias("n_hit"),
        sort_array(collect_set("item_id")).alias("item_ids"),
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    percent: int = 5,
    slop: int = 0,
) -> DataFrame:
    """Return ``doc_id``, the key columns and ``n_words, n_hit, item_ids, contaminated`` per row.

    Each n-gram of ``window`` words in a benchmark item ``(item_id, text)`` is a search phrase; a
    shorter item is a single phrase. A word is a hit if any phrase match covers it. A document is
    contaminated if at least ``percent`` percent of its words, and at least one, are hits. ``slop``
    also allows approximate matches; see :meth:`PositionalIndex.search`.

    Texts are never truncated. Null and empty texts have no words, so they never match and are
    never contaminated. Rows with null or duplicate ids are preserved. A duplicate item counts
    once, and an item with a null id produces hits but is omitted from ``item_ids``. An empty
    benchmark produces no hits, empty ``docs`` produces no rows, and other columns are ignored.
    """
    if window < 1 or slop < 0:
        raise ValueError("window must be positive and slop must not be negative")
    ngrams = materialize(_build_benchmark_windows(benchmark, window), "windows")
    index = PositionalIndex.build(docs, ngrams.select(explode("terms").alias("term")))
    matches = index.search(ngrams.select("phrase_id", "terms").distinct(), slop)
    joined = index.documents().join(_aggregate_matches(matches, ngrams), "doc", "left")
    n_hit = least(zeroifnull("n_hit"), "n_words")
    return joined.select(
        "doc_id",
        *documents.KEY_COLUMNS,
        "n_words",
        n_hit.alias("n_hit"),
        coalesce("item_ids", array()).alias("item_ids"),
        ((n_hit > 0) & (100 * n_hit >= percent * col("n_words"))).alias("contaminated"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Return the rows of ``docs`` that :func:`find_contamination` does not flag, unchanged."""
    flagged = find_contamination(docs, benchmark, **options).filter("contaminated")
    keys = materialize(flagged.select(documents.KEY_COLUMNS).distinct(), "contaminated")
    keyed_docs = documents.wrap_rows(docs, *documents.key())
    return keyed_docs.join(
        broadcast_if_small(keys, keys), documents.KEY_COLUMNS, "anti"
    ).select("row.*")
