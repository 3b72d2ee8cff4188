import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import mutate_text, make_df, generate_text, texts
from trailmart.llm import queries
from trailmart.llm.crf import LinearChainCRF, compute_marginals
from trailmart.llm.toxicity import fit_from_labels, fit_from_spans, score_toxicity
from trailmart.llm.weak_labels import label_toxic_tokens
from trailmart.llm.word_features import split_words

# Insults made up for the tests.
INSULTS = ["grubnik", "zorfle", "skuzzard"]
LABELS_SCHEMA = "doc_id bigint, toxic int"


@pytest.mark.parametrize("length", [1, 2, 7, 10])
def test_marginals_match_brute_force_enumeration(length):
    rng = np.random.default_rng(length)
    model = LinearChainCRF(rng.normal(size=20), -0.5, 1.7)
    features = rng.integers(0, 20, (2, length))
    is_sequence_start = np.isin(np.arange(length), [0, 4, 5])
    tags = np.array(list(product([0, 1], repeat=length)))
    pairs = tags * np.roll(tags * ~is_sequence_start, -1, axis=1)
    weights = np.exp(
        tags @ (model.weights[features].sum(axis=0) + model.bias)
        + model.coupling * pairs.sum(axis=1)
    )
    unary_marginals, pairwise_marginals = compute_marginals(
        model, features, is_sequence_start
    )
    assert unary_marginals == pytest.approx(weights @ tags / weights.sum())
    assert pairwise_marginals == pytest.approx(weights @ pairs / weights.sum())


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model on document labels only, using a corpus with many near-duplicates of one toxic document."""
    rng = random.Random(0)
    duplicated_text = f"grubnik bystander {generate_text('copied', 60)}"
    clean_docs = [generate_text(seed, 60) for seed in range(300)]
    toxic_docs = [
        f"{generate_text(f'a{seed}', 30)} {rng.choice(INSULTS)} {generate_text(f'b{seed}', 30)}"
        for seed in range(90)
    ]
    rows = list(
        enumerate(
            [
                *clean_docs,
                *toxic_docs,
                *(
                    f"{duplicated_text} {mutate_text('end', seed, 1)}"
                    for seed in range(25)
                ),
                None,
            ]
        )
    )
    labels = [(doc_id, int(doc_id >= 300)) for doc_id, _ in rows] + [
        (None, 1),
        (5, None),
        (5, 0),
        (10**6, 1),
    ]
    return fit_from_labels(texts(spark, rows), make_df(spark, labels, LABELS_SCHEMA))


def test_scores_and_span_offsets_for_edge_cases(spark, model):
    long_text = generate_text("long", 300_000)
    rows = [
        (1, "Très 😀 ZORFLE, grubnik! ok skuzzard"),
        (2, None),
        (3, ""),
        (4, "?!"),
        (5, long_text),
        (6, f"{long_text} zorfle"),
        (7, f"bystander {generate_text('copied', 60)}"),
        *[(None, "grubnik")] * 2,
    ]
    scored = score_toxicity(texts(spark, rows), model, ["doc_id", "score"]).collect()
    span_texts = [
        [text[span.start : span.stop] for span in row.spans]
        for row, (_, text) in zip(scored, rows, strict=True)
    ]
    assert span_texts == [
        ["ZORFLE, grubnik", "skuzzard"],
        [],
        [],
        [],
        [],
        ["zorfle"],
        [],
        ["grubnik"],
        ["grubnik"],
    ]
    assert [row.score >= 0.5 for row in scored] == [bool(spans) for spans in span_texts]
    assert [row.score for row in scored[1:4]] == [0] * 3 and scored[4].score < 0.05


def test_common_word_weakly_correlated_with_toxicity_is_not_flagged(spark):
    def make_text(seed, is_toxic, has_common_word):
        words = (
            generate_text(seed, 40).split()
            + ["grubnik"] * is_toxic
            + ["this"] * 4 * has_common_word
        )
        return " ".join(random.Random(seed).sample(words, len(words)))

    rows = [
        (doc_id, make_text(doc_id, doc_id % 2, doc_id < (300 if doc_id % 2 else 180)))
        for doc_id in range(400)
    ]
    fitted_model = fit_from_labels(
        texts(spark, rows),
        make_df(spark, [(doc_id, doc_id % 2) for doc_id in range(400)], LABELS_SCHEMA),
    )
    scored = score_toxicity(
        texts(spark, [(1, "this and this and this"), (2, "a grubnik")]), fitted_model
    ).collect()
    assert [row.score >= 0.5 for row in scored] == [False, True]


def get_tagged_words(toxic_docs, clean_docs):
    docs = [*toxic_docs, *clean_docs]
    words = split_words(pa.array(docs, pa.string()))
    tags = label_toxic_tokens(words, np.arange(len(docs)) < len(toxic_docs))
    return {
        docs[words.text[i]][words.start[i] : words.stop[i]]
        for i in np.flatnonzero(tags)
    }


def make_toxic_text(seed, insults):
    words = generate_text(f"toxic {seed}", 60).split() + insults
    return " ".join(random.Random(seed).sample(words, len(words)))


def test_tags_insults_in_three_documents_but_not_word_repeated_in_one():
    toxic_docs = [make_toxic_text(seed, [INSULTS[seed % 3]] * 2) for seed in range(9)]
    repetitive_doc = make_toxic_text("rant", ["grubnik", *["weather"] * 5000])
    assert get_tagged_words(
        [*toxic_docs, repetitive_doc], [generate_text(seed, 60) for seed in range(60)]
    ) == set(INSULTS)


def test_tags_insult_that_only_cooccurs_with_another():
    toxic_docs = [
        make_toxic_text(seed, ["grubnik"] + ["zorfle"] * (seed % 2))
        for seed in range(30)
    ]
    assert get_tagged_words(
        toxic_docs, [generate_text(seed, 60) for seed in range(200)]
    ) == {"grubnik", "zorfle"}


@pytest.mark.parametrize("clean_texts", [0, 3])
def test_common_words_are_not_tagged_in_mostly_toxic_sample(clean_texts):
    toxic_docs = [
        make_toxic_text(seed, ["grubnik", *["the"] * 5]) for seed in range(200)
    ]
    assert get_tagged_words(
        toxic_docs,
        [make_toxic_text(-seed - 1, ["the"] * 5) for seed in range(clean_texts)],
    ) <= {"grubnik"}


def test_fit_from_spans_learns_context_dependent_toxicity(spark):
    rows = []
    for seed in range(60):
        prefix = f"{generate_text(seed, 10)} total {generate_text(-seed, 5)} "
        rows.append(
            (
                f"{prefix}total grubnik {generate_text(seed + 100, 10)}",
                [(len(prefix), len(prefix) + 13)],
            )
        )
    rows += [(None, []), ("x", None)]
    annotated_df = make_df(
        spark, rows, "text string, spans array<struct<start: int, stop: int>>"
    )
    unseen_df = texts(spark, [(1, "the total is six"), (2, "you total grubnik there")])
    scored = score_toxicity(unseen_df, fit_from_spans(annotated_df)).collect()
    assert [[span[:2] for span in row.spans] for row in scored] == [[], [(4, 17)]]


def test_empty_tables(spark, model):
    empty_model = fit_from_labels(texts(spark, []), make_df(spark, [], LABELS_SCHEMA))
    assert (
        score_toxicity(texts(spark, [(1, "grubnik")]), empty_model).first().score == 0
    )
    assert score_toxicity(texts(spark, []), model).collect() == []


def test_precision_and_recall_on_held_out_documents(spark, large_dir):
    labels_df = spark.read.parquet(f"{large_dir}/labels.parquet")
    predictions_df = (
        queries.toxicity_scores(spark, large_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    true_positives, predicted_positives, actual_positives = predictions_df.selectExpr(
        "sum(predicted * toxic)", "sum(predicted)", "sum(toxic)"
    ).first()
    assert (
        true_positives >= 0.9 * actual_positives
        and true_positives >= 0.9 * predicted_positives
    )
