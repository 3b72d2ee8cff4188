import math
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import documents, generate_text
from trailmart.llm import queries
from trailmart.llm.packing import assemble_sequences, pack_documents, plan_windows
from trailmart.llm.tokens import Encoder, to_tiktoken_ranks

EDGE_CASE_FRAGMENTS = [
    *"   \n\n\t\u00a0\u3000\x1ca7.,!éя—",
    "the",
    "'s",
    "<|endoftext|>",
]
QUEUED_SCHEMA = "row bigint, source string, draw bigint, doc_tokens bigint"


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def both_encoders(request):
    tokenizer_json = (
        Path(queries.default_tokenizer())
        .with_name(request.param)
        .read_text(encoding="utf-8")
    )
    return Encoder(
        tokenizer_json, to_tiktoken_ranks(tokenizer_json)
    ), Tokenizer.from_str(tokenizer_json)


def assert_same_encoding(encoder, tokenizer, texts):
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [ids.tolist() for ids in encoder.encode(texts)] == expected


@settings(deadline=None, max_examples=500, database=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from(EDGE_CASE_FRAGMENTS)
            | st.characters(codec="utf-8", max_codepoint=0x3FF)
        ).map("".join)
    )
)
@example(
    [" " * 100_000 + "x" * 100_000, generate_text(0, 5000), "new letter \U0001e290's"]
)
def test_encoding_matches_tokenizers_library(both_encoders, texts):
    assert_same_encoding(*both_encoders, texts)


def test_encoding_matches_tokenizers_library_across_unicode_ranges():
    tokenizer_json = Path(queries.default_tokenizer()).read_text(encoding="utf-8")
    encoder = Encoder(tokenizer_json, to_tiktoken_ranks(tokenizer_json))
    tokenizer = Tokenizer.from_str(tokenizer_json)
    assert to_tiktoken_ranks(tokenizer_json)
    chars = map(
        chr, [*range(0x3400), *range(0xF900, 0x10000), *range(0x1F300, 0x1F700)]
    )
    assert_same_encoding(
        encoder, tokenizer, [f"a{char}'s  {char}1{char}'t" for char in chars]
    )


def make_queued_rows(doc_sizes_by_source):
    doc_sizes = [
        (source, size)
        for source, sizes in doc_sizes_by_source.items()
        for size in sizes
    ]
    sort_keys = (
        np.random.default_rng(0).integers(-(2**63), 2**63, len(doc_sizes)).tolist()
    )
    return [
        (row_id, source, sort_keys[row_id], size)
        for row_id, (source, size) in enumerate(doc_sizes)
    ]


def token_stream(pieces, window_size):
    """Return (row id, position in document) for each token in window order, asserting that there are no gaps."""
    stream = []
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        assert (piece.sequence_id, piece.offset) == divmod(len(stream), window_size)
        assert 0 < piece.length <= window_size - piece.offset
        stream += [(piece[0], piece.start + pos) for pos in range(piece.length)]
    return stream


def test_plan_matches_sequential_deficit_round_robin(spark, as_if_large):
    rows = make_queued_rows({"a": [5, 700, 1, 90] * 5, "b": [33] * 40, None: [250, 2]})
    weights = {"a": 9, "b": 5, None: 2}
    window_size = 50
    queues = defaultdict(list)
    deficits = Counter()
    expected = []
    for row_id, source, _, size in sorted(rows, key=lambda row: row[2]):
        queues[source] += [(row_id, pos) for pos in range(size)]
    while any(queues.values()):
        for source in (None, "a", "b"):
            deficits[source] += window_size * weights[source] / 16
            token_budget = math.floor(deficits[source])
            deficits[source] -= token_budget
            expected += queues[source][:token_budget]
            del queues[source][:token_budget]
    plan_df = plan_windows(
        spark.createDataFrame(rows, QUEUED_SCHEMA), window_size, weights, min_turn=1
    )
    assert token_stream(plan_df.collect(), window_size) == expected


def test_each_window_preserves_overall_source_mix(spark):
    rows = make_queued_rows({"hot": [97] * 300, "mid": [1000] * 11, "low": [13] * 500})
    stream = token_stream(
        plan_windows(spark.createDataFrame(rows, QUEUED_SCHEMA), 256).collect(), 256
    )
    totals = Counter(rows[row_id][1] for row_id, _ in stream)
    for start in range(0, len(stream) - 256, 256):
        counts = Counter(rows[row_id][1] for row_id, _ in stream[start : start + 256])
        assert all(
            abs(counts[source] - 256 * total / len(stream)) <= 2
            for source, total in totals.items()
        )


def test_low_weight_sources_are_batched_and_unweighted_sources_come_last(spark):
    rows = make_queued_rows({"large": [5000], "small": [48], "other": [70]})
    pieces = plan_windows(
        spark.createDataFrame(rows, QUEUED_SCHEMA), 64, {"large": 99, "small": 1}
    ).collect()
    assert token_stream(pieces, 64)[-70:] == [(2, pos) for pos in range(70)]
    assert sum(piece.row == 1 for piece in pieces) <= 6


def test_token_ids_round_trip(spark):
    rows = [
        (1, None, "a"),
        (2, "", None),
        (None, "no id", ""),
        *[(3, "twice <|endoftext|> over", "b")] * 2,
        (4, generate_text(0, 60_000), "a"),
        *((doc_id, generate_text(doc_id, doc_id), "b") for doc_id in range(5, 40)),
    ]
    tokenizer = Tokenizer.from_file(queries.default_tokenizer())
    expected = Counter()
    for doc_id, text, _ in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected.update(
            (doc_id, len(ids), pos, token_id) for pos, token_id in enumerate(ids)
        )

    packed_df = pack_documents(
        documents(spark, rows), queries.default_tokenizer(), end_id=1, window=512
    )
    pieces = packed_df.orderBy("sequence_id", "offset").collect()
    assert len(token_stream(pieces, 512)) == expected.total()
    assert expected == Counter(
        (piece.doc_id, piece.doc_tokens, pos, token_id)
        for piece in pieces
        for pos, token_id in enumerate(
            np.frombuffer(piece.ids, "<u4").tolist(), piece.start
        )
    )
    sequences = (
        assemble_sequences(packed_df, 512, pad_id=0).orderBy("sequence_id").collect()
    )
    assert {len(sequence.ids) for sequence in sequences} == {4 * 512}
    assert b"".join(row.ids[: 4 * row.n_tokens] for row in sequences) == b"".join(
        piece.ids for piece in pieces
    )

    repacked_df = pack_documents(
        documents(spark, rows[::-1]).repartition(2), queries.default_tokenizer(), 1, 512
    )
    assert repacked_df.orderBy("sequence_id", "offset").collect() == pieces


def test_empty_input(spark):
    assert (
        pack_documents(
            documents(spark, []), queries.default_tokenizer(), end_id=1
        ).collect()
        == []
    )


def test_query_fills_all_windows_except_last(spark, sample_dir):
    pieces = queries.packed_pieces(spark, sample_dir).collect()
    stream = token_stream(pieces, 2048)
    doc_sizes = {piece.doc_id: piece.doc_tokens for piece in pieces}
    assert (
        len(doc_sizes) == spark.read.parquet(f"{sample_dir}/documents.parquet").count()
    )
    assert len(set(stream)) == len(stream) == sum(doc_sizes.values())
