import corpus_pipeline
from tests.llm.corpus import (
    documents,
    mutate_text,
    generate_text,
    with_conflicting_columns,
)
from trailmart.llm.tables import BENCHMARK, DOCUMENTS, LABELS
from trailmart.sources.tables import read_table
from trailmart.storage.scratch import materialize


def run_stages_separately(spark, docs, data_dir):
    results = {}
    for name, stage in corpus_pipeline.PIPELINE_STAGES:
        result_df = materialize(stage(spark, docs, data_dir))
        assert name == "packing" or result_df.columns == list(DOCUMENTS.columns)
        results[name], docs = result_df.collect(), with_conflicting_columns(result_df)
    return results


def test_each_stage_drops_expected_rows_and_keeps_edge_cases(spark, large_dir):
    labels_df, docs, benchmark_df = (
        read_table(spark, large_dir, table) for table in (LABELS, DOCUMENTS, BENCHMARK)
    )
    toxic_text = (
        docs.join(labels_df, "doc_id")
        .filter("toxic = 1")
        .orderBy("n_chars", ascending=False)
        .first()
        .text
    )
    rows = [
        (1, toxic_text, "a"),
        (2, generate_text("original", 200), "a"),
        (3, mutate_text(generate_text("original", 200), 0, 2), "b"),
        (4, f"{generate_text(4, 50)} {benchmark_df.first().text}", "a"),
        (5, None, None),
        (6, "", "a"),
        (None, "no id", "a"),
        *[(7, "repeated row", "b")] * 2,
        (8, generate_text("long", 100_000), "b"),
        (9, "subscribe NOW\n \n", "c"),
        *(
            (doc_id, f"Subscribe now\n{generate_text(doc_id, 30)}", "c")
            for doc_id in range(10, 20)
        ),
    ]
    results = run_stages_separately(spark, documents(spark, rows), large_dir)

    input_ids = {row[0] for row in rows}
    dropped_ids = {
        name: input_ids - {row.doc_id for row in output_rows}
        for name, output_rows in results.items()
    }
    assert list(dropped_ids.values()) == [
        {1},
        {1, 9},
        {1, 9, 3},
        {1, 9, 3, 4},
        {1, 9, 3, 4},
    ]
    assert [len(output_rows) for output_rows in results.values()][:4] == [
        20,
        19,
        17,
        16,
    ]
    cleaned_by_id = {
        row.doc_id: (row.text, row.n_chars) for row in results["line_dedup"]
    }
    assert (
        cleaned_by_id[10] == (generate_text(10, 30), len(generate_text(10, 30)))
        and cleaned_by_id[5][0] is None
    )


def test_empty_input(spark, sample_dir):
    assert not any(
        run_stages_separately(spark, documents(spark, []), sample_dir).values()
    )


def test_run_writes_each_stage_and_packs_remaining_documents(
    spark, sample_dir, tmp_path
):
    packed_df = corpus_pipeline.run(spark, sample_dir, str(tmp_path))
    counts = [
        spark.read.parquet(f"{tmp_path}/{name}").count()
        for name, _ in corpus_pipeline.PIPELINE_STAGES[:-1]
    ]
    assert 1000 > counts[0] >= counts[1] > counts[2] > counts[3] > 650
    assert packed_df.select("doc_id").distinct().count() == counts[3]


def test_toxicity_stage_keeps_non_toxic_documents(spark, large_dir):
    filtered_df = corpus_pipeline.drop_toxic(
        spark, read_table(spark, large_dir, DOCUMENTS), large_dir
    )
    labels_df = read_table(spark, large_dir, LABELS)
    toxic_fraction = labels_df.selectExpr("avg(toxic)").first()[0]
    assert (
        abs(
            filtered_df.count() / read_table(spark, large_dir, DOCUMENTS).count()
            - (1 - toxic_fraction)
        )
        < 0.02
    )
