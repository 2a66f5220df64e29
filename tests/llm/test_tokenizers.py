"""Tests for token counts and SentencePiece ids against the upstream libraries and reference implementations."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers.models import WordPiece

from starloom.llm import sentence_pieces
from starloom.llm.corpus import resolve_tokenizer_path
from starloom.llm.piece_model import DEFAULT_MODEL, PieceModel
from starloom.llm.sentence_pieces import BpeDropout, PieceCodec, decode, encode
from starloom.llm.token_counts import PieceCounter, token_report
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_text,
    table,
)

REPETITIVE_TEXTS = [
    "  two  spaces ",
    " " * 70,
    "=" * 333,
    "ab" * 100,
    "internationalisation" * 5,
    "<s>\t</s> <0x0A>",
]


@pytest.fixture(scope="module")
def model() -> PieceModel:
    return PieceModel.load(resolve_tokenizer_path(DEFAULT_MODEL))


@pytest.fixture(scope="module")
def codec(model) -> PieceCodec:
    return PieceCodec(model)


@pytest.fixture(scope="module")
def library() -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=resolve_tokenizer_path(DEFAULT_MODEL))


def count_tokens_greedy(
    word: str, initial_pieces: set[str], continuation_pieces: set[str]
) -> int:
    count = 0
    while word:
        length = max(
            (
                len(piece)
                for piece in (continuation_pieces if count else initial_pieces)
                if word.startswith(piece)
            ),
            default=0,
        )
        if not length:
            return 0
        word, count = word[length:], count + 1
    return count


@settings(max_examples=500, deadline=None, database=None)
@given(
    *[st.sets(st.text("ab", max_size=5), max_size=12)] * 2,
    st.lists(st.text("ab", min_size=1, max_size=12)),
)
def test_piece_counter_agrees_with_greedy_longest_match(
    initial_pieces, continuation_pieces, words
):
    counter = PieceCounter(initial_pieces, continuation_pieces)
    assert [counter.count(word) for word in words] == [
        count_tokens_greedy(word, initial_pieces, continuation_pieces) for word in words
    ]


def test_counter_loads_wordpiece_vocab_and_handles_backtracking_worst_case(tmp_path):
    (tmp_path / "vocab.txt").write_text(f"a\n##a\n##{'a' * 2000}b\n")
    counter = PieceCounter.from_word_pieces(str(tmp_path / "vocab.txt"))
    assert [counter.count("a" * 300_000 + suffix) for suffix in ("", "b", "c")] == [
        300_000,
        298_001,
        0,
    ]


def test_counts_match_wordpiece_tokenizer(spark, corpus_of, model, sample_texts):
    continuation_pieces = [piece for piece in model.ids if " " not in piece]
    initial_pieces = {piece[1:] for piece in model.ids if piece[0] == " "} | {
        piece for piece in continuation_pieces if len(piece) == 1
    }
    vocab = [
        "\nunknown",
        *initial_pieces,
        *(f"\t{piece}" for piece in continuation_pieces),
    ]
    tokenizer = WordPiece(
        {piece: piece_id for piece_id, piece in enumerate(vocab)},
        unk_token=vocab[0],
        continuing_subword_prefix="\t",
        max_input_chars_per_word=1000,
    )
    texts = [
        *EDGE_CASE_TEXTS,
        *REPETITIVE_TEXTS,
        "known \U000e0100unknown",
        *sample_texts,
    ]
    for row, text in zip(
        collect_sorted_by_id(token_report(spark, corpus_of(texts))), texts, strict=True
    ):
        words = (text or "").encode().split()
        ids = [
            token.id for word in words for token in tokenizer.tokenize(word.decode())
        ]
        assert (row["n_words"], row["n_tokens"], row["n_unknown"]) == (
            len(words),
            len(ids),
            ids.count(0),
        )


def test_ids_match_sentencepiece_without_dropout(spark, codec, library, sample_texts):
    texts = [
        *(text.replace("▁", "") for text in EDGE_CASE_TEXTS[1:]),
        *REPETITIVE_TEXTS,
        *sample_texts,
    ]
    actual = collect_sorted_by_id(
        encode(documents(spark, texts), codec, BpeDropout(rate=0))
    )
    assert [row["ids"] for row in actual] == library.encode(texts)


def reference_bpe_encode(
    text: str, key: int, model: PieceModel, dropout: BpeDropout
) -> list[int]:
    pieces = dict(enumerate(" " + text))
    while True:
        merges = [
            (-model.scores[piece_id], left, right)
            for left, right in (
                (left, left + len(piece)) for left, piece in pieces.items()
            )
            if right in pieces
            and (piece_id := model.ids.get(pieces[left] + pieces[right]))
            if not dropout.skips(np.array([key + right]), np.array([piece_id]))[0]
        ]
        if not merges:
            return [model.ids[piece] for piece in pieces.values()]
        _, left, right = min(merges)
        pieces[left] += pieces.pop(right)


@pytest.mark.parametrize("rate", [0.1, 0.5, 1])
def test_dropout_matches_reference_bpe_encoder(model, codec, rate):
    texts = [generate_text(1, 20), *(text[:100] for text in REPETITIVE_TEXTS[:-1])]
    keys = [random.Random(seed).getrandbits(62) for seed in range(len(texts))]
    actual = codec.encode(pa.array(texts), np.array(keys), BpeDropout(rate)).to_pylist()
    assert actual == [
        reference_bpe_encode(text, key, model, BpeDropout(rate))
        for text, key in zip(texts, keys)
    ]
    assert BpeDropout(rate).skips(
        np.arange(100_000), np.full(100_000, 7)
    ).mean() == pytest.approx(rate, abs=0.005)


@pytest.mark.parametrize("rate", [0, 0.3])
def test_heap_and_array_implementations_produce_same_ids_for_any_key(
    codec, monkeypatch, rate
):
    texts = [
        generate_text(1, 200),
        "".join(random.Random(1).choices("acgt", k=900)),
        *REPETITIVE_TEXTS,
    ]
    keys = np.resize([-(2**63), 2**63 - 20, -7], len(texts))
    results = []
    for short_run_limit in (1, 1000):
        monkeypatch.setattr(sentence_pieces, "_SHORT_RUN", short_run_limit)
        results.append(
            codec.encode(pa.array(texts), keys, BpeDropout(rate)).to_pylist()
        )
    assert results[0] == results[1]


def test_ids_match_sentencepiece_for_very_long_word(codec, library):
    text = "".join(random.Random(1).choices("acgt", k=300_000))
    assert codec.encode(
        pa.array([text]), np.array([0]), BpeDropout(rate=0)
    ).to_pylist() == [library.encode(text)]


@settings(max_examples=100, deadline=None, database=None)
@given(st.lists(st.text() | st.text("▁ the\n"), min_size=1), st.floats(0, 1))
def test_codec_round_trips_arbitrary_text(codec, texts, rate):
    ids = codec.encode(pa.array(texts), np.arange(len(texts)), BpeDropout(rate))
    assert codec.decode(ids).to_pylist() == [text.encode() for text in texts]


def test_documents_round_trip_losslessly(spark, codec, library, sample_texts):
    texts = [
        *sample_texts,
        *EDGE_CASE_TEXTS,
        *REPETITIVE_TEXTS,
        generate_text(1, 250_000),
        "la" * 10_000,
    ]
    encoded = encode(documents(spark, texts), codec)
    rows = collect_sorted_by_id(encoded)
    assert [
        row["text"] for row in collect_sorted_by_id(decode(encoded, codec))
    ] == texts
    assert all(
        row["lossless"] and row["n_tokens"] == len(row["ids"] or ()) for row in rows
    )
    assert (
        library.decode([row["ids"] for row in rows[: len(sample_texts)]])
        == sample_texts
    )


def test_segmentations_vary_by_seed_and_document_but_not_by_partitioning(spark, codec):
    def collect_token_ids(docs, seed: int) -> list[list[int]]:
        return [
            row["ids"]
            for row in collect_sorted_by_id(encode(docs, codec, BpeDropout(seed=seed)))
        ]

    docs = table(spark, [(doc_id, generate_text(1, 50)) for doc_id in (1, 1, 2)])
    first_ids, duplicate_ids, other_ids = collect_token_ids(docs.coalesce(1), 0)
    assert first_ids == duplicate_ids != other_ids
    assert (
        collect_token_ids(docs.repartition(3), 0)
        == [first_ids, duplicate_ids, other_ids]
        != collect_token_ids(docs, 1)
    )


def test_decode_skips_nulls_and_control_ids_and_replaces_invalid_utf8(
    spark, model, codec
):
    ids = [1, model.ids[" the"], None, model.byte_ids[0xE2], 2]
    encoded = spark.createDataFrame(
        [(0, ids, "clashing")], "doc_id long, ids array<int>, text string"
    )
    assert decode(encoded, codec).collect() == [(0, "the\N{REPLACEMENT CHARACTER}")]
