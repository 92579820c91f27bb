import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tallymart.llm.arrays import mix64
from tallymart.llm.pieces import SPACE_MARK, PieceModel, decode_pieces, encode_pieces
from tallymart.llm.queries import PIECE_VOCABULARY, sampled_pieces
from tallymart.llm.tokens import resolve_tokenizer_path
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    make_corpus,
    generate_prose,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support.spark import make_df

TEXTS = [
    generate_prose(1, 300),
    "  two  spaces" + " " * 70 + "=" * 90 + "\n\tinternationalisation, 2024",
    "".join(random.Random(1).choices(["the", "in", "ter", "a"], k=200)),
]


@pytest.fixture(scope="module")
def model() -> PieceModel:
    return PieceModel(resolve_tokenizer_path(PIECE_VOCABULARY))


@pytest.fixture(scope="module")
def library() -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=resolve_tokenizer_path(PIECE_VOCABULARY))


def encode_texts(
    model: PieceModel, texts: list[str], dropout: float, key: int = 7
) -> list[list[int]]:
    data = pa.array([text.encode() for text in texts], pa.binary())
    return model.encode(data, pa.array([key] * len(texts)), dropout).to_pylist()


def brute_force_bpe_encode(
    processor, text: str, dropout: float, key: int = 7
) -> list[int]:
    """Encode with BPE-dropout, rescanning the whole text for the best unskipped pair at each step."""
    symbols = list(enumerate((" " + text).replace(" ", SPACE_MARK)))
    skipped = set()
    while True:
        pairs = [
            (-processor.get_score(piece_id), position, piece_id, index)
            for index, ((position, left), (_, right)) in enumerate(
                zip(symbols, symbols[1:])
            )
            if (piece_id := processor.piece_to_id(left + right))
            and (position, piece_id) not in skipped
        ]
        if not pairs:
            to_id = processor.piece_to_id
            return [
                to_id(symbol) or to_id(f"<0x{ord(symbol):02X}>")
                for _, symbol in symbols
            ]
        _, position, piece_id, index = min(pairs)
        if mix64((mix64(key) + position) ^ piece_id << 40) >> 32 < round(
            dropout * 2**32
        ):
            skipped.add((position, piece_id))
        else:
            symbols[index : index + 2] = [(position, processor.id_to_piece(piece_id))]


def test_ids_match_sentencepiece_without_dropout(model, library, sample):
    texts = [
        text
        for _, text in read_sample_rows(sample) + EDGE_CASE_ROWS
        if text and SPACE_MARK not in text
    ]
    assert encode_texts(model, TEXTS + texts, 0) == library.encode(TEXTS + texts)


@pytest.mark.parametrize("dropout", [0.1, 0.5, 1])
def test_bpe_dropout_matches_brute_force(model, library, dropout):
    texts = [text[:400] for text in TEXTS]
    expected = [brute_force_bpe_encode(library, text, dropout) for text in texts]
    assert encode_texts(model, texts, dropout) == expected


def test_merges_are_skipped_at_dropout_rate(model):
    (ids,) = encode_texts(model, [" ".join(["a"] * 20_000)], 0.1)
    assert len(ids) == pytest.approx(22_000, abs=150)


@settings(max_examples=100, deadline=None, database=None)
@given(
    st.lists(st.text(max_size=50), min_size=1, max_size=4), st.sampled_from([0, 0.3])
)
def test_encode_decode_round_trip(model, library, texts, dropout):
    ids = encode_texts(model, texts, dropout)
    decoded = model.decode(pa.array(ids, pa.list_(pa.int32())))
    assert [text.decode() for text in decoded.to_pylist()] == texts
    assert [library.decode(text_ids) for text_ids in ids] == texts


def test_edge_case_rows_round_trip_and_are_independent_of_partitioning(model, odd):
    first_df, second_df = (
        encode_pieces(
            with_conflicting_columns(odd, "ids").repartition(num_partitions), model
        )
        for num_partitions in (1, 5)
    )
    assert first_df.exceptAll(second_df).isEmpty()
    rows = decode_pieces(first_df, model, into="decoded").collect()
    assert len(rows) == len(EDGE_CASE_ROWS)
    assert all(
        row.decoded == (row.text or "") and bool(row.ids) == bool(row.text)
        for row in rows
    )
    assert_conflicting_columns_preserved(first_df)


def test_segmentation_varies_by_doc_id_and_seed(spark, model):
    duplicates_df = make_corpus(spark, [(1, TEXTS[0]), (2, TEXTS[0])])
    results = [
        encode_pieces(duplicates_df, model, seed=seed).collect() for seed in (0, 1)
    ]
    assert len({tuple(row.ids) for rows in results for row in rows}) == 4


def test_decode_skips_null_control_and_out_of_range_ids(spark, model, library, nothing):
    id_rows = [(None,), ([],), ([1, *library.encode("a b"), None, -1, 10**6, 2],)]
    decoded_df = decode_pieces(make_df(spark, "ids array<int>", id_rows), model)
    assert [row.text for row in decoded_df.collect()] == ["", "", "a b"]
    assert decode_pieces(encode_pieces(nothing, model), model).collect() == []


def test_sample_encoding_is_lossless(spark, library, sample):
    rows = sampled_pieces(spark, sample).collect()
    assert {row.doc_id: library.decode(row.ids) for row in rows} == dict(
        read_sample_rows(sample)
    )
    assert all(row.round_trip and row.n_tokens == len(row.ids) for row in rows)
