"""Helpers for building small synthetic test corpora."""

import random

from pyspark.sql.functions import create_map, lit

# Column names that the operators use internally, for testing name collisions.
CONFLICTING_COLUMNS = """arc bytes copy count doc fingerprint group is_first kept key_hash key_id label
    lang_pred length offset piece position rank row score shard slot spans start term""".split()

SYLLABLES = {
    "aa": "ka ta ma lo ri su ne".split(),
    "bb": "sch ung ein ber tz ö ig".split(),
    "cc": "при ве ту ло ми ще ня".split(),
}


def generate_text(seed, num_words, lang="aa"):
    rng = random.Random(seed)
    syllables = (
        rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)) for _ in range(num_words)
    )
    return " ".join(map("".join, syllables))


def make_edge_case_rows():
    """Return edge-case rows.

    Covers null and duplicate IDs, duplicate rows, and texts that are null, empty, blank, very long
    or contain unusual Unicode and control characters.
    """
    duplicate_text = generate_text("twice", 60)
    return [
        (901, None),
        (902, ""),
        (903, " \t\n"),
        (904, "one"),
        (905, duplicate_text),
        (905, duplicate_text),
        (906, generate_text("first", 40)),
        (906, generate_text("second", 40)),
        (None, generate_text("nameless", 40)),
        (None, duplicate_text),
        (-907, "ÉCOLE École\x00 İ ǅ 😀 x\x0by\x1cz"),
        (2**62, generate_text("long", 70_000)),
    ]


def corpus(spark, rows, schema="doc_id long, text string"):
    """Build a multi-partition DataFrame of ``rows``, with a map column and conflicting columns."""
    df = spark.createDataFrame(rows, schema).coalesce(3)
    extra_cols = [name for name in CONFLICTING_COLUMNS if name not in df.columns]
    df = df.withColumn("notes", create_map(lit("origin"), lit("test")))
    return df.withColumns({name: lit("extra") for name in extra_cols})
