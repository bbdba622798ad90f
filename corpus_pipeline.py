"""Five-stage pipeline that turns a raw corpus into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and
processes the full output of the previous stage. All but the last preserve the input schema,
including extra columns. Every stage accepts empty input and texts of any length.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from portcullis.llm import (
    decontamination,
    language,
    packing,
    queries,
    simhash,
    substrings,
)
from portcullis.session import get_session
from portcullis.sources.scratch import Steps, materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on the corpus labels and drop texts in no known language.

    Null texts and texts without letters are always dropped. Unlabeled rows are scored as usual.
    """
    return language.filter_by_language_score(docs, language.train_language_model(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each group of near duplicates."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every 100-byte substring seen earlier, and recompute ``n_chars`` if present.

    Documents left with no text are dropped. Those already null or empty are kept unchanged.
    """
    deduplicated = substrings.drop_repeats(docs, length=100)
    if "n_chars" not in docs.columns:
        return deduplicated
    return deduplicated.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% of their words covered by benchmark 13-grams.

    Each row is evaluated on its own text, regardless of its id. Null and empty texts are kept.
    """
    benchmark = queries.read_table(spark, sf_dir, "benchmark")
    return decontamination.drop_contaminated(docs, benchmark, window=13, percent=5)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 4,096-token sequences. A null or empty text becomes one end token.

    Returns the pieces with their positions and ``ids``, ready for ``packing.assemble_sequences``.
    """
    packed = packing.pack(queries.token_pieces(docs), queries.SEQUENCE_TOKENS)
    return packed.select(*packed.drop("ids").columns, "ids")


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, writing each result as Parquet in the shared directory."""
    docs = queries.read_table(spark, sf_dir, "documents")
    *filter_stages, (last_name, last_stage) = STAGES
    with Steps("corpus") as steps:
        for _, stage in filter_stages:
            docs = steps.next(stage(spark, docs, sf_dir))
        return materialize(last_stage(spark, docs, sf_dir), last_name)


def main() -> None:
    """Write the padded training sequences of a corpus."""
    parser = ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "tables", help="a folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("out", help="a new folder for the sequences")
    args = parser.parse_args()
    pieces = run(get_session(), args.tables)
    packing.assemble_sequences(pieces, queries.SEQUENCE_TOKENS).write.parquet(args.out)


if __name__ == "__main__":
    main()
