from pyspark.sql.functions import xxhash64

from portcullis.operators import sieve


def test_bitmap_has_bounded_size_and_no_false_negatives(spark, monkeypatch):
    monkeypatch.setattr(sieve, "WORDS", 32)
    key = xxhash64("id")
    bitmap_df = sieve.build_bitmap(spark.range(200), key)
    matched_ids = {
        row.id
        for row in sieve.filter_bitmap_matches(
            spark.range(5000), key, bitmap_df
        ).collect()
    }
    assert bitmap_df.count() <= 32
    assert matched_ids >= set(range(200))
    assert len(matched_ids) < 1000
