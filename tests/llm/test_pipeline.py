import zlib

import numpy as np
from pyspark.sql.functions import length
from tokenizers import Tokenizer

import corpus_pipeline
from portcullis.llm.queries import TOKENIZER_FILE
from portcullis.llm.tokens import resolve_tokenizer_path
from portcullis.sources.scratch import materialize
from tests.llm.support import corpus, make_edge_case_rows, generate_text
from tests.support import assert_rows_equal

SCHEMA = "doc_id long, text string, lang string"


def write_benchmark(spark, data_dir, items):
    corpus(spark, items, "item_id long, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    base_text = generate_text("a", 300)
    benchmark_text = generate_text("item", 20)
    rows = [
        (1, base_text, "aa"),
        (2, base_text.upper(), "aa"),
        (3, f"{generate_text('b', 200)} <{base_text[100:400]}>", None),
        (4, f"{generate_text('c', 100)} {benchmark_text}", "aa"),
        (5, "1234 5678", "aa"),
        (6, generate_text("d", 200, "bb"), "bb"),
        (7, base_text[500:700], "aa"),
        *((doc_id, text, "aa") for doc_id, text in make_edge_case_rows()),
    ]
    write_benchmark(spark, tmp_path, [(1, benchmark_text)])
    docs_df = corpus(spark, rows, SCHEMA).withColumn(
        "n_chars", length("text").cast("long")
    )
    expected_ids = [row[0] for row in rows]
    expected_dtypes = docs_df.dtypes
    dropped_ids_by_stage = [[5, 901, 902, 903], [2, 905, None], [7], [4]]
    for (name, stage), dropped_ids in zip(corpus_pipeline.STAGES, dropped_ids_by_stage):
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)), name)
        for doc_id in dropped_ids:
            expected_ids.remove(doc_id)
        assert docs_df.dtypes == expected_dtypes
        assert_rows_equal(
            docs_df.select("doc_id", "score"),
            [(doc_id, "extra") for doc_id in expected_ids],
        )

    deduped_text = f"{generate_text('b', 200)} <>"
    assert_rows_equal(
        docs_df.filter("doc_id = 3")["text", "n_chars"],
        [(deduped_text, len(deduped_text))],
    )
    chunks = corpus_pipeline.STAGES[-1][1](spark, docs_df, str(tmp_path)).collect()
    assert_rows_equal(
        ((row.doc_id,) for row in chunks if row.start == 0), zip(expected_ids)
    )
    token_ids = [
        *Tokenizer.from_file(resolve_tokenizer_path(TOKENIZER_FILE))
        .encode(deduped_text)
        .ids,
        2,
    ]
    assert [row.ids_crc32 for row in chunks if row.doc_id == 3] == [
        zlib.crc32(np.uint32(token_ids))
    ]


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    corpus(spark, [], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    write_benchmark(spark, tmp_path, [(1, "an item")])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
