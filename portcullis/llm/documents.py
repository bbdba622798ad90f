"""Document keys and helpers for joining operator results back to the input rows.

Documents are rows with an integer ``doc_id`` and a ``text``. Ids may be null or duplicated, so
joins use a composite key of two non-null columns: ``key_id``, which sorts like the id with nulls
last, and ``key_hash``, a hash of the text.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, crc32, lit, pmod, struct, xxhash64

KEY_COLUMNS = ["key_id", "key_hash"]
_MAX_ID = 2**63 - 1


def utf8_bytes(column: str = "text") -> Column:
    """Return a text column as UTF-8 bytes, treating null as an empty string."""
    return coalesce(col(column).cast("string"), lit("")).cast("binary")


def doc_id() -> Column:
    """Return ``doc_id`` cast to long, regardless of its stored integer type."""
    return col("doc_id").cast("long").alias("doc_id")


def key() -> list[Column]:
    """Return the two columns of the document join key."""
    sortable_id = coalesce(doc_id(), lit(_MAX_ID))
    return [sortable_id.alias("key_id"), xxhash64(utf8_bytes()).alias("key_hash")]


def wrap_rows(docs: DataFrame, *columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions, and add ``columns``."""
    return docs.select(struct("*").alias("row"), *columns)


def row_hash() -> Column:
    """Hash a row from :func:`wrap_rows`, cast to string first because Spark cannot hash maps."""
    return xxhash64(col("row").cast("string"))


def unwrap_rows(wrapped_df: DataFrame, *column_names: str) -> DataFrame:
    """Flatten the ``row`` struct, adding or replacing the columns in ``column_names``."""
    row = col("row")
    for name in column_names:
        row = row.withField(name, col(name))
    return wrapped_df.select(row.alias("row")).select("row.*")


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether the id string's CRC-32 modulo ``num_folds`` is ``fold``. False for null ids."""
    return (crc32(doc_id().cast("string").cast("binary")) % num_folds).eqNullSafe(fold)


def in_sample(fraction: Column) -> Column:
    """Return a predicate that deterministically samples about ``fraction`` of distinct texts."""
    return pmod(xxhash64("text"), lit(2**48)) < fraction * 2**48
