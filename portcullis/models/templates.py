"""Log template mining for rejected lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    col,
    collect_list,
    concat_ws,
    count,
    count_distinct,
    get,
    posexplode,
    regexp_replace,
    size,
    split,
    struct,
    transform,
    trim,
    when,
    xxhash64,
)

from portcullis.functions.headers import TCP_FLAGS
from portcullis.functions.syslog import MONTH_SPELLINGS
from portcullis.operators.skew import salted_join
from portcullis.sources.scratch import materialize

WILDCARD = "<*>"

# (regex, replacement) pairs that mask known variable fields, applied in this order.
MASKS = (
    (r"^(?:Mon|Tues|Wednes|Thurs|Fri|Satur|Sun)day\b", "<weekday>"),
    (rf"(?i)(?<=, )(?:{'|'.join(MONTH_SPELLINGS)})\b", "<month>"),
    (r"(?i)(?<=[0-9] )[AP]M\b", "<am/pm>"),
    (r"(?<=[0-9a-f]) \([^()]*\)(?= DST=)", ""),
    (r"\[[^\[\]]*\]", f"[{WILDCARD}]"),
    (r'"[^"]*"', f'"{WILDCARD}"'),
    (rf"\b(?!SRC=)[A-Z]+=\S*|\b(?:DF|{'|'.join(TCP_FLAGS)})\b", "<fields>"),
    (r"(?<=<fields>) <fields>", ""),
    (r"(?<=SRC=)[0-9A-Fa-f]*:\S*", "<ipv6>"),
    (r"\b(?:[0-9]{1,3}\.){3}[0-9]{1,3}\b", "<ipv4>"),
    (r"\b0x[0-9A-Fa-f]+|(?<!<ipv)[0-9]+", "<n>"),
)


def _mask_variables(line: Column) -> Column:
    for pattern, replacement in MASKS:
        line = regexp_replace(line, pattern, replacement)
    return trim(regexp_replace(line, r"\s+", " "))


def _find_variable_positions(patterns: DataFrame, min_variants: int) -> DataFrame:
    """Return each pattern's variable token positions.

    A position is variable if at least ``min_variants`` distinct tokens share its context: the
    reject reason, token count, position and adjacent tokens.
    """
    words = col("words")
    position = col("position")
    neighbours = (get(words, position - 1), get(words, position + 1))
    context = xxhash64("reason", size(words), position, *neighbours).alias("context")
    tokens = patterns.select("*", posexplode(words).alias("position", "word"))
    tokens = tokens.select("shape_id", "position", "word", context)
    variant_counts = tokens.groupBy("context").agg(
        count_distinct("word").alias("variants")
    )
    variable_contexts = variant_counts.filter(col("variants") >= min_variants)
    variable_tokens = salted_join(tokens, variable_contexts, ["context"], "inner")
    return variable_tokens.groupBy("shape_id").agg(
        collect_list("position").alias("positions")
    )


def discover_templates(rejects: DataFrame, min_variants: int = 3) -> DataFrame:
    """Return one row per reject reason and template, with its line count and first example.

    Dates, numbers and packet fields are masked to reduce the lines to distinct patterns. The
    remaining variable tokens, such as user and device names, are inferred from those patterns.
    """
    patterns = rejects.groupBy(
        "reason", _mask_variables(col("line")).alias("shape")
    ).agg(
        count("*").alias("lines"),
        F.min(struct("file_name", "line_no", "line")).alias("first"),
    )
    pattern_id = concat_ws(":", "first.file_name", "first.line_no")
    patterns = patterns.withColumns(
        {"shape_id": pattern_id, "words": split("shape", " ")}
    )
    patterns = materialize(patterns.drop("shape"), "shapes")
    template_tokens = transform(
        "words",
        lambda token, i: when(array_contains("positions", i), WILDCARD).otherwise(
            token
        ),
    )
    return (
        patterns.join(
            _find_variable_positions(patterns, min_variants), "shape_id", "left"
        )
        .groupBy("reason", array_join(template_tokens, " ").alias("template"))
        .agg(F.sum("lines").alias("lines"), F.min("first").alias("first"))
        .select(
            "reason",
            "template",
            "lines",
            (col("lines") / patterns.agg(F.sum("lines")).scalar()).alias("share"),
            "first.file_name",
            "first.line_no",
            col("first.line").alias("example"),
        )
    )
