import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tallymart.llm.packing import (
    BestFitConfig,
    assemble_sequences,
    tokenize_and_split,
    pack,
)
from tallymart.llm.queries import (
    PACKING_VOCABULARY,
    packed_pieces,
    build_training_pieces,
)
from tallymart.llm.tokens import pack_ids, resolve_tokenizer_path
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    count_value_combinations,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support.spark import make_df


def expected_pieces(rows, vocabulary: str, max_length: int):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(vocabulary))
    for doc_id, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        for piece_index, start in enumerate(range(0, len(ids), max_length)):
            piece_ids = ids[start : start + max_length]
            yield doc_id, piece_index, start, len(piece_ids), pack_ids(piece_ids)


def get_sequence_lengths(packed_df, config: BestFitConfig) -> list[list[int]]:
    """Return the piece lengths per sequence, asserting they are contiguous and within capacity."""
    sequences = defaultdict(list)
    for piece in sorted(packed_df.collect(), key=lambda piece: piece.offset):
        assert piece.offset == sum(sequences[piece.sequence_id])
        sequences[piece.sequence_id].append(piece.length)
    for lengths in sequences.values():
        usage = [sum(lengths), len(lengths), sum(length**2 for length in lengths)]
        assert (usage <= config.capacities()).all()
    return list(sequences.values())


@pytest.mark.parametrize("vocabulary", [PACKING_VOCABULARY, "byte_bpe_50k.json"])
def test_piece_ids_match_reference_tokenizer(odd, vocabulary):
    pieces_df = tokenize_and_split(
        with_conflicting_columns(odd, "piece", "ids"),
        resolve_tokenizer_path(vocabulary),
        1,
        500,
    )
    assert count_value_combinations(pieces_df) == Counter(
        expected_pieces(EDGE_CASE_ROWS, vocabulary, 500)
    )


def test_sample_packing_is_near_optimal(spark, sample):
    packed_df = packed_pieces(spark, sample)
    expected = expected_pieces(read_sample_rows(sample), PACKING_VOCABULARY, 4096)
    assert count_value_combinations(packed_df.drop("sequence_id", "offset")) == Counter(
        (*piece, zlib.crc32(ids)) for *piece, ids in expected
    )
    sequences = get_sequence_lengths(packed_df, BestFitConfig())
    assert len(sequences) <= sum(map(sum, sequences)) // 4096 + 2


@pytest.mark.parametrize("rule", ["norm", "dot"])
def test_pack_respects_all_capacities_across_groups(spark, rule):
    config = BestFitConfig(
        tokens=100, documents=4, attention=3000, weights=(1, 1, 1), rule=rule
    )
    lengths = (
        np.random.default_rng(1).integers(1, config.longest_piece() + 1, 400).tolist()
    )
    lengths += [1] * 200
    packed_df = pack(make_df(spark, "length int", zip(lengths)), config, group_size=150)
    assert sorted(sum(get_sequence_lengths(packed_df, config), [])) == sorted(lengths)


@pytest.mark.parametrize("rule", ["norm", "dot"])
def test_weights_determine_best_fit_sequence(rule):
    def assign_sequences(weights):
        config = BestFitConfig(tokens=10, documents=3, weights=weights, rule=rule)
        return config.place(np.array([9, 4, 4, 1]))[0].tolist()

    assert assign_sequences((1, 0, 0)) == [0, 1, 1, 0]
    assert assign_sequences((0, 1, 0)) == [0, 1, 1, 1]


def test_assembled_sequences_contain_each_piece_at_its_offset(odd):
    packed_df = pack(build_training_pieces(odd))
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    for piece in packed_df.collect():
        assert (
            sequences[piece.sequence_id].ids[4 * piece.offset :].startswith(piece.ids)
        )
    assert all(len(row.ids) == 4 * sum(row.lengths) for row in sequences.values())


def test_pack_preserves_columns_and_handles_empty_input(spark, nothing):
    assert_conflicting_columns_preserved(
        pack(
            with_conflicting_columns(
                make_df(spark, "length int", [(5,), (5,)]), "offset"
            )
        )
    )
    assert pack(build_training_pieces(nothing)).collect() == []


@pytest.mark.parametrize("length", [None, 4097])
def test_pack_rejects_null_or_oversized_length(spark, length):
    with pytest.raises(Exception, match="length from 1 to 4096"):
        pack(make_df(spark, "length int", [(length,)])).collect()
