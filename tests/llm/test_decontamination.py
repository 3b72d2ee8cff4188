from tests.helpers import assert_same_rows
from tests.llm.corpus import make_df, generate_text, texts
from trailmart.llm import queries
from trailmart.llm.decontamination import find_leaks, flag_contamination

BENCHMARK_SCHEMA = "item_id bigint, text string"

# Synthetic benchmark question.
QUESTION_TEMPLATE = "{0} walks {2} {3} to the market with {1} and then {4} walks {5} {6} back home. How far is the whole trip?"
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(
    "Alice", "Bob", 3, "km", "Alice", 4.5, "km"
)


def test_variants_match_only_with_consistent_slot_substitutions(spark, either_size):
    variants = [
        ORIGINAL_QUESTION,
        ORIGINAL_QUESTION.upper().replace(" ", "\n"),
        ORIGINAL_QUESTION.lower(),
        QUESTION_TEMPLATE.format(
            "Émile", "Noor", "twelve", "miles", "Émile", "1,200", "miles"
        ),
        QUESTION_TEMPLATE.format("Tom", "Sue", 3, "km", "Max", 9, "km"),
        QUESTION_TEMPLATE.format("Tom", "Tom", 3, "km", "Tom", 9, "km"),
        QUESTION_TEMPLATE.format("Tom", "Sue", 3, "miles", "Tom", 9, "hours"),
        "Alice walks 3 km to school. How far is the whole trip?",
    ]
    docs = texts(
        spark,
        [
            (doc_id, f"{generate_text(doc_id, 20)} {text} {generate_text(-doc_id, 20)}")
            for doc_id, text in enumerate(variants)
        ],
    )
    leaks_df = find_leaks(
        docs, make_df(spark, [(7, ORIGINAL_QUESTION)], BENCHMARK_SCHEMA)
    )
    expected_flagged = [(doc_id, True, 1, 23, doc_id == 3) for doc_id in range(4)]
    assert_same_rows(
        flag_contamination(docs, leaks_df),
        expected_flagged + [(doc_id, False, 0, 0, False) for doc_id in range(4, 8)],
    )


def test_match_thresholds_and_edge_cases(spark):
    long_item = generate_text("item", 60).split()
    short_item = generate_text("short", 6)
    items = [(1, " ".join(long_item))] * 2 + [
        (None, short_item),
        (3, "too short"),
        (4, None),
        (5, "1 2 3 4 5 6 7 8 9"),
    ]
    rows = [
        (1, " ".join(long_item[10:23])),
        (2, " ".join(long_item[10:22])),
        (3, f"{generate_text('long', 200_000)} {short_item}"),
        (4, short_item.rpartition(" ")[0]),
        (5, "too short"),
        (6, None),
        (7, ""),
        (8, "9 8 7 6 5 4 3 2 1"),
        *[(None, short_item)] * 2,
        (9, short_item),
        (9, "clean"),
    ]
    docs = texts(spark, rows)
    leaks_df = find_leaks(docs, make_df(spark, items, BENCHMARK_SCHEMA)).cache()
    expected = [(1, 1, 13), (3, None, 6), (None, None, 6), (9, None, 6)]
    assert_same_rows(leaks_df.select("doc_id", "item_id", "matched_words"), expected)
    flagged_df = flag_contamination(docs, leaks_df)
    assert flagged_df.count() == len(rows)
    assert_same_rows(
        flagged_df.filter("contaminated").select("doc_id"),
        [(1,), (3,), (None,), (None,), (9,)],
    )


def test_empty_input(spark):
    assert (
        find_leaks(
            texts(spark, []), make_df(spark, [(1, ORIGINAL_QUESTION)], BENCHMARK_SCHEMA)
        ).collect()
        == []
    )
    assert (
        find_leaks(
            texts(spark, [(1, ORIGINAL_QUESTION)]), make_df(spark, [], BENCHMARK_SCHEMA)
        ).collect()
        == []
    )


def test_query_is_native_and_matches_substring_search(spark, sample_dir, assert_native):
    result_df = queries.benchmark_contamination(spark, sample_dir)
    assert_native(result_df)
    items = [
        row.text.lower()
        for row in spark.read.parquet(f"{sample_dir}/benchmark.parquet").collect()
    ]
    doc_rows = spark.read.parquet(f"{sample_dir}/documents.parquet").collect()
    expected_ids = {
        row.doc_id
        for row in doc_rows
        if any(item in row.text.lower() for item in items)
    }
    flagged_ids = {row.doc_id for row in result_df.filter("contaminated").collect()}
    assert (
        expected_ids
        and expected_ids <= flagged_ids
        and len(flagged_ids - expected_ids) <= 1
    )
