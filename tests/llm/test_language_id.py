import math
from collections import Counter, defaultdict

import pytest

from tests.llm.corpus import make_df, texts
from trailmart.llm import queries
from trailmart.llm.language_id import fit_language_model, identify_languages

LABELLED_SCHEMA = "text string, lang string"
EXAMPLES = [
    ("the cat and dog", "en"),
    ("with other", "en"),
    ("der hund und die tür", "de"),
    ("кот и пёс", "ru"),
]


def test_posteriors_match_reference_naive_bayes(spark):
    def get_ngrams(text):
        padded = f" {text}    "
        return [padded[i : i + n] for i in range(len(text) + 1) for n in range(1, 5)]

    counts_by_lang = defaultdict(Counter)
    for text, lang in EXAMPLES:
        counts_by_lang[lang].update(get_ngrams(text))
    vocab = set().union(*counts_by_lang.values())
    priors = Counter(lang for _, lang in EXAMPLES)
    known_ngrams = [ngram for ngram in get_ngrams("nd") if ngram in vocab]
    joint_scores = {
        lang: priors[lang]
        * math.prod(
            (counts[ngram] + 0.1) / (counts.total() + 0.1 * len(vocab))
            for ngram in known_ngrams
        )
        for lang, counts in counts_by_lang.items()
    }
    row = identify_languages(
        texts(spark, [(1, "ND")]),
        fit_language_model(make_df(spark, EXAMPLES, LABELLED_SCHEMA)),
    ).first()
    assert row.lang_pred == max(joint_scores, key=joint_scores.get)
    assert row.score == pytest.approx(
        max(joint_scores.values()) / sum(joint_scores.values()), rel=1e-4
    )


def test_edge_cases(spark):
    model = fit_language_model(
        make_df(spark, [*EXAMPLES, (None, "fr"), ("le chat", None)], LABELLED_SCHEMA)
    )
    mostly_german = "the cat " * 1000 + "der hund " * 300_000
    rows = [
        (1, None),
        (2, ""),
        (3, "12 — ²!"),
        (None, "КОТ"),
        (4, "The DOG"),
        (4, "The DOG"),
        (5, mostly_german),
    ]
    predictions = identify_languages(
        texts(spark, rows), model, ["doc_id", "score"]
    ).collect()
    assert [row.lang_pred for row in predictions] == [
        "und",
        "und",
        "und",
        "ru",
        "en",
        "en",
        "de",
    ]
    assert [row.score for row in predictions[:3]] == [0, 0, 0] and predictions[
        4
    ] == predictions[5]


def test_ties_break_alphabetically_by_language(spark):
    model = fit_language_model(
        make_df(spark, [("same", "nn"), ("same", "nb")], LABELLED_SCHEMA)
    )
    assert tuple(identify_languages(texts(spark, [(1, "same")]), model).first()) == (
        1,
        "nb",
        0.5,
    )


def test_empty_input(spark):
    model = fit_language_model(make_df(spark, [], LABELLED_SCHEMA))
    assert (
        identify_languages(texts(spark, [(1, "text")]), model).first().lang_pred
        == "und"
    )
    assert identify_languages(texts(spark, []), model).collect() == []


def test_held_out_accuracy(spark, sample_dir):
    labelled_df = spark.read.parquet(f"{sample_dir}/documents.parquet")
    held_out_df = (
        queries.predicted_languages(spark, sample_dir)
        .filter("held_out")
        .join(labelled_df, "doc_id")
    )
    assert held_out_df.selectExpr("avg(int(lang_pred = lang))").first()[0] >= 0.95
