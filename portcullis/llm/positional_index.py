"""A positional inverted index with phrase and proximity search, using only DataFrame operations."""

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_append,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    least,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    regexp_extract_all,
    row_number,
    sequence,
    sha2,
    size,
    struct,
    translate,
    when,
    zeroifnull,
)

from portcullis.llm import documents
from portcullis.operators.skew import broadcast_if_small
from portcullis.sources.scratch import Steps, materialize

# Matches runs of anything except ASCII punctuation, whitespace and control characters.
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# Sentinel term for each document's final posting, which carries the document's id and key.
_END_MARKER = ""
_MAX_TERM_BYTES = 64
_MAX_BROADCAST_TERMS = 500_000
# Inclusive ranges of rarity ranks. After a phrase's rarest term, each range is intersected in one pass.
_RARITY_BANDS = ((2, 3), (4, 2**31 - 1))


def words(text: str = "text") -> Column:
    """Split a text column into words without normalizing them. Null gives an empty array."""
    return regexp_extract_all(
        coalesce(col(text).cast("string"), lit("")), lit(_WORD_PATTERN), 0
    )


def term(word: Column) -> Column:
    """Normalize a word by lowercasing A-Z only. Very long words are hashed to bound term size."""
    is_ascii = length(word) == octet_length(word)
    lowercased = translate(word, ascii_uppercase, ascii_lowercase)
    digest = concat(lit("#"), sha2(lowercased, 256))
    return (
        when(octet_length(word) > _MAX_TERM_BYTES, digest)
        .when(is_ascii, lower(word))
        .otherwise(lowercased)
    )


def _filter_postings(postings: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join ``postings`` with the single-column DataFrame ``keys``."""
    keys = keys.distinct()
    return postings.join(broadcast_if_small(keys, keys), keys.columns, "semi")


def _rank_terms_by_rarity(
    phrases: DataFrame, frequencies: DataFrame, slop: int
) -> DataFrame:
    """Return one row per phrase term and allowed offset. Each phrase's rarest term has ``rarity`` 1."""
    exploded_terms = posexplode("terms").alias("place", "term")
    terms = phrases.select("phrase_id", size("terms").alias("length"), exploded_terms)
    term_counts = terms.join(frequencies, "term", "left")
    rarity_window = Window.partitionBy("phrase_id").orderBy(
        zeroifnull("count"), "place"
    )
    term_slop = when(col("place") > 0, slop).otherwise(0)
    offsets = sequence(col("place") - term_slop, col("place") + term_slop)
    ranked = term_counts.withColumn("rarity", row_number().over(rarity_window))
    return ranked.withColumn("offset", explode(offsets)).drop("place", "count")


@dataclass(frozen=True)
class PositionalIndex:
    """An inverted index with one ``(term, doc, position, origin)`` row per word in ``postings``.

    ``postings`` can be saved as is. ``doc`` is a surrogate key for the indexed rows, so rows with
    null or duplicate ids are indexed as separate documents.
    """

    postings: DataFrame

    @classmethod
    def build(
        cls, docs: DataFrame, vocabulary: DataFrame | None = None
    ) -> "PositionalIndex":
        """Index the full ``text`` of every row and materialize the postings in shared storage.

        If the query terms are known in advance, pass them as ``vocabulary`` to store only their
        posting lists. Positions count all words either way.
        """
        origin = struct(documents.doc_id(), *documents.key()).alias("origin")
        docs_with_id = docs.select(
            monotonically_increasing_id().alias("doc"), origin, "text"
        )
        exploded_words = posexplode(array_append(words(), _END_MARKER)).alias(
            "position", "word"
        )
        postings = docs_with_id.select("doc", "origin", exploded_words).select(
            term(col("word")).alias("term"),
            "doc",
            "position",
            when(col("word") == _END_MARKER, col("origin")).alias("origin"),
        )
        if vocabulary is not None:
            end_marker = docs.sparkSession.range(1, numPartitions=1).select(
                lit(_END_MARKER)
            )
            indexed_terms = vocabulary.select("term").union(end_marker)
            postings = _filter_postings(postings, indexed_terms)
        return cls(materialize(postings, "postings"))

    def documents(self) -> DataFrame:
        """Return ``doc``, ``doc_id``, the document key and ``n_words`` for each indexed row."""
        end_postings = self.postings.filter(col("term") == _END_MARKER)
        return end_postings.select(
            "doc", "origin.*", col("position").cast("long").alias("n_words")
        )

    def search(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Return all ``(phrase_id, doc, start, length)`` matches for ``(phrase_id, terms)`` rows.

        A phrase matches when its first term is at word position ``start`` and every other term is
        within ``slop`` words of its expected position, so ``slop=0`` is an exact match. Matches may
        overlap. Phrase ids must be unique; an empty phrase matches nothing.

        Each phrase's rarest term generates candidate start positions. The other posting lists are
        intersected from rarest to most common, and only in documents that still have a candidate.
        """
        with Steps("phrases") as steps:
            frequencies = steps.keep(self.postings.groupBy("term").count())
            terms = steps.keep(_rank_terms_by_rarity(phrases, frequencies, slop))
            terms = broadcast_if_small(terms, terms, _MAX_BROADCAST_TERMS)
            seed_postings = self.postings.join(terms.filter(col("rarity") == 1), "term")
            start = (col("position") - col("offset")).alias("start")
            starts = seed_postings.select("phrase_id", "doc", start, "length").filter(
                col("start") >= 0
            )
            candidates = starts.distinct() if slop else starts
            for min_rank, max_rank in _RARITY_BANDS:
                candidates = self._intersect(
                    steps.next(candidates), terms, min_rank, max_rank
                )
            return materialize(candidates, "matches")

    def _intersect(
        self, candidates: DataFrame, terms: DataFrame, min_rank: int, max_rank: int
    ) -> DataFrame:
        """Keep the candidates that match every term with rarity from ``min_rank`` to ``max_rank``."""
        band_terms = terms.filter(col("rarity").between(min_rank, max_rank)).drop(
            "length"
        )
        position = (col("start") + col("offset")).alias("position")
        expected = candidates.join(band_terms, "phrase_id").select(
            *candidates.columns, position, "term", "rarity"
        )
        band_postings = _filter_postings(
            self.postings.join(band_terms.select("term"), "term", "semi"),
            candidates.select("doc"),
        )
        matched_terms = expected.join(
            band_postings, ["doc", "position", "term"], "semi"
        )
        matched_ranks = matched_terms.groupBy(candidates.columns).agg(
            collect_set("rarity").alias("present")
        )
        fully_matched = matched_ranks.filter(
            size("present") == least("length", lit(max_rank)) - min_rank + 1
        )
        return fully_matched.drop("present").unionByName(
            candidates.filter(col("length") < min_rank)
        )
