"""Predefined queries that run each operator on a directory of corpus tables with production settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    xxhash64,
)

from portcullis.llm import documents, language, packing, simhash, substrings, toxicity
from portcullis.llm.decontamination import find_contamination
from portcullis.llm.main_text import extract_main_text
from portcullis.llm.neighbours import VectorIndex
from portcullis.llm.sharding import assign_shards
from portcullis.llm.tokens import resolve_tokenizer_path
from portcullis.sources.scratch import materialize

TOKENIZER_FILE = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096
EOS_TOKEN_ID = 2


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``{data_dir}/{name}.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 embeddings by inner product for each ``vec_id`` divisible by 20."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return VectorIndex.build(embeddings).search(
        embeddings.filter(col("vec_id") % 20 == 0), k=20
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    docs = read_table(spark, data_dir, "documents")
    groups = simhash.find_near_duplicate_groups(docs, shingle_words=3, max_distance=2)
    hex_fingerprint = lower(lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", hex_fingerprint.alias("fingerprint"), "component_id")


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a fifth of the documents for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = documents.in_fold(5, 0)
    model = language.train_language_model(docs.filter(~is_held_out))
    predictions = language.identify_language(docs, model)
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings, keeping the first occurrence of each.

    Returns per-document removal statistics and the SHA-256 of the remaining text.
    """
    deduplicated = substrings.find_repeats(
        read_table(spark, data_dir, "documents"), length=100
    )
    n_bytes = length(documents.utf8_bytes()).cast("long")
    return deduplicated.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def token_pieces(docs: DataFrame) -> DataFrame:
    """Tokenize ``docs`` into pieces for packing, each with its ``ids`` and their CRC-32."""
    pieces = packing.tokenize_and_split(
        docs, resolve_tokenizer_path(TOKENIZER_FILE), SEQUENCE_TOKENS, EOS_TOKEN_ID
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select("doc_id", "start", "length", checksum, "doc_tokens", "ids")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 4,096-token sequences and return each piece's placement and CRC-32."""
    pieces = token_pieces(read_table(spark, data_dir, "documents"))
    return packing.pack(pieces.drop("ids"), SEQUENCE_TOKENS)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = extract_main_text(read_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and flag scores >= 0.7, holding out a third of the labels."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = documents.in_fold(3, 1)
    train_labels = read_table(spark, data_dir, "labels").filter(~is_held_out)
    model = toxicity.train_toxicity_model(toxicity.labelled_texts(docs, train_labels))
    predicted = (col("score") >= 0.7).cast("int").alias("predicted")
    scored = toxicity.score_toxicity(docs, model)
    return scored.select("doc_id", is_held_out.alias("held_out"), "score", predicted)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 24 shards whose row counts differ by at most one.

    The shard key is a hash of the text, so identical texts share a shard unless it is full.
    """
    manifest = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (length(documents.utf8_bytes()).cast("long") + 8).alias("size"),
        crc32(documents.utf8_bytes()).alias("text_crc32"),
        lit("rows").alias("law"),
        xxhash64(documents.utf8_bytes()).alias("text_hash"),
    )
    sharded = assign_shards(materialize(manifest, "manifest"), "text_hash", shards=24)
    return sharded.drop("text_hash").withColumn("grown_shard", lit(None).cast("int"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's 13-gram overlap with the benchmark, in words and matched items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return find_contamination(docs, benchmark, window=13, percent=5).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )
