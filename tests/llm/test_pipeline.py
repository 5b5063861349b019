import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from tests.llm.corpus import documents, make_edge_case_rows, generate_text, sort_rows
from ticksieve.llm.scratch import materialize
from ticksieve.sources.storage import Folder, get_shared_root

BENCHMARK_TEXT = generate_text(1, 20)
# The token is a dummy value, not a real credential.
TEXT_WITH_SECRET = f"{generate_text(5, 80)}\nIt has token = made-up-value here."
ROWS = [
    (0, generate_text(0, 200)),
    (1, " | ".join(generate_text(2, 100).split())),
    (2, generate_text(0, 200) + " One more."),
    (3, generate_text(0, 200)),
    (4, f"{generate_text(4, 80)} {BENCHMARK_TEXT}"),
    (5, TEXT_WITH_SECRET),
    *((n, generate_text(n, 100)) for n in range(10, 30)),
    *make_edge_case_rows(),
]


def write_corpus(spark, corpus_dir, rows) -> str:
    docs_df = documents(spark, rows).withColumn("n_chars", length("text").cast("long"))
    docs_df.write.parquet(str(corpus_dir / "documents.parquet"))
    benchmark_df = spark.createDataFrame(
        [(1, BENCHMARK_TEXT), (None, None)], "item_id long, text string"
    )
    benchmark_df.write.parquet(str(corpus_dir / "benchmark.parquet"))
    return str(corpus_dir)


def ids(docs_df) -> list[tuple]:
    return sort_rows(docs_df.select("doc_id").collect())


def test_each_stage_affects_only_targeted_documents(spark, tmp_path):
    corpus_dir = write_corpus(spark, tmp_path, ROWS)
    docs_df = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    clean_ids = [0, 5, *range(10, 30), 9006, 9050, 9050, None]
    expected_by_stage = [
        [*clean_ids, 2, 3, 4, 9050],
        [*clean_ids, 4],
        clean_ids,
        clean_ids,
    ]
    for (name, stage), expected_ids in zip(corpus_pipeline.STAGES, expected_by_stage):
        result_df = materialize(stage(spark, docs_df, corpus_dir), name)
        assert result_df.schema == docs_df.schema
        assert ids(result_df) == sort_rows([doc_id] for doc_id in expected_ids), name
        docs_df = result_df
    redacted_row = docs_df.where("doc_id = 5").first()
    assert redacted_row.text == TEXT_WITH_SECRET.replace("made-up-value", "[REDACTED]")
    assert redacted_row.n_chars == len(redacted_row.text)
    assert ids(
        corpus_pipeline.pack_sequences(spark, docs_df, corpus_dir).where("piece = 0")
    ) == ids(docs_df)


@pytest.mark.parametrize("name", ["decontamination", "secret_scan"])
def test_downstream_stages_handle_edge_case_rows_in_isolation(spark, tmp_path, name):
    corpus_dir = write_corpus(spark, tmp_path, make_edge_case_rows())
    docs_df = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, corpus_dir)
    assert sort_rows(result_df.collect()) == sort_rows(docs_df.collect())


def test_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])).isEmpty()


def test_pipeline_handles_multi_megabyte_text_and_removes_intermediate_data(
    spark, tmp_path
):
    corpus_dir = write_corpus(
        spark, tmp_path, [(0, generate_text(0, 400_000)), (1, generate_text(2, 100))]
    )
    scratch_dir = Folder(spark, f"{get_shared_root(spark)}/ticksieve")
    existing_names = set(scratch_dir.names())
    assert ids(corpus_pipeline.run(spark, corpus_dir).where("piece = 0")) == [
        (0,),
        (1,),
    ]
    remaining_prefixes = {
        name.rpartition("-")[0] for name in set(scratch_dir.names()) - existing_names
    }
    assert remaining_prefixes - {"code"} == {"packing"}
