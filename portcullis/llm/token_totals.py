"""Corpus token totals, maintained incrementally from signed deltas instead of full recounts."""

from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, greatest, length, lit
from pyspark.sql.types import LongType, StringType, StructField, StructType

from portcullis.llm import documents
from portcullis.llm.batches import values
from portcullis.llm.tokens import ID_BYTES, Encoder
from portcullis.sources.versioned import VersionedTable

GROUP = ["source", "lang", "tokenizer"]
MEASURES = ["n_docs", "n_bytes", "n_tokens"]
_TOTALS_SCHEMA = StructType(
    [StructField(name, StringType()) for name in ("batch_id", *GROUP)]
    + [StructField(name, LongType()) for name in MEASURES]
)


def count_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Return ``doc_id, source, lang, tokenizer, n_docs`` (1), ``n_bytes, n_tokens`` for each row.

    ``tokenizer`` is the file name plus a content hash, so counts from different tokenizer versions
    are never combined. Texts are not truncated, and null or empty texts have zero bytes and tokens.
    Every row is counted regardless of its id. Other columns are ignored. No shuffle is required.
    """
    encoder = Encoder(docs.sparkSession, tokenizer_file)

    @arrow_udf("long")
    def count_tokens_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [len(ids) // ID_BYTES for ids in encoder.encode(values(texts))], pa.int64()
        )

    return docs.select(
        documents.doc_id(),
        "source",
        "lang",
        lit(encoder.version).alias("tokenizer"),
        lit(1).cast("long").alias("n_docs"),
        length(documents.utf8_bytes()).cast("long").alias("n_bytes"),
        count_tokens_udf(documents.utf8_bytes()).alias("n_tokens"),
    )


def build_insert_delta(counts: DataFrame) -> DataFrame:
    """Return the delta for inserting documents with the given counts."""
    return counts.select(*GROUP, *MEASURES)


def build_delete_delta(counts: DataFrame) -> DataFrame:
    """Return the delta for deleting documents, given the counts they were inserted with."""
    return counts.select(*GROUP, *((-col(name)).alias(name) for name in MEASURES))


def build_update_delta(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the delta that replaces counts after a text, label or tokenizer change."""
    return build_delete_delta(before).union(build_insert_delta(after))


class TokenTotals:
    """Persisted totals by source, language and tokenizer. Concurrent writers are not supported.

    The totals and the committed batch ids are stored in the same table, so a single atomic write
    updates both. A commit reads only its own deltas and that table.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = VersionedTable(spark, path, _TOTALS_SCHEMA)

    def read(self) -> DataFrame:
        """Return one row per group, including groups with null keys. Empty before the first commit."""
        return self._table.read().filter(col("batch_id").isNull()).drop("batch_id")

    def commit(self, batch_id: str, *deltas: DataFrame) -> bool:
        """Apply the signed ``deltas`` idempotently. Return False if ``batch_id`` is already committed.

        Batches may arrive in any order, so a total can be negative if a delete precedes its insert.
        Groups whose totals are all zero are dropped. An empty batch still records its id. A failed
        commit leaves the table unchanged and can be retried.
        """
        stored = self._table.read()
        if not stored.filter(col("batch_id") == str(batch_id)).isEmpty():
            return False
        combined = reduce(DataFrame.unionByName, deltas, self.read())
        totals = combined.groupBy(GROUP).agg(
            *(F.sum(name).alias(name) for name in MEASURES)
        )
        totals = totals.filter(greatest(*map(F.abs, MEASURES)) > 0)
        new_batch_id = stored.sparkSession.range(1).select(lit(str(batch_id)))
        committed_batch_ids = stored.select("batch_id").dropna().union(new_batch_id)
        updated = totals.unionByName(committed_batch_ids, allowMissingColumns=True)
        self._table.replace(updated.hint("rebalance"))
        return True
