import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
from tokenizers import Tokenizer

from tallyloom.llm.genetic import Island
from tallyloom.llm.packing import EvolutionConfig, assemble_sequences, pack_sequences
from tallyloom.llm.queries import packed_pieces
from tallyloom.llm.tokens import TOKEN_ID_DTYPE, ids_to_array, tokenizer_file
from tests.llm.corpus import read_document_rows
from tests.support.spark import values

# With a capacity of 100, best-fit decreasing uses 33 bins for these lengths; the optimum is 27.
ADVERSARIAL_LENGTHS = [51] * 18 + [27] * 18 + [26] * 18 + [23] * 36


def create_tokenized_df(spark, tokenized_docs):
    rows = [
        (doc_id, None if ids is None else np.array(ids, TOKEN_ID_DTYPE).tobytes(), 7, 7)
        for doc_id, ids in tokenized_docs
    ]
    return spark.createDataFrame(
        rows, "doc_id long, ids binary, length int, number int"
    )


def validate_and_count_sequences(pieces_df, capacity):
    """Assert that each sequence starts at offset 0 with no gaps, overlaps or overflow, and return the sequence count."""
    sequences = defaultdict(list)
    for sequence_id, offset, length in sorted(
        values(pieces_df, "sequence_id", "offset", "length")
    ):
        sequences[sequence_id].append((offset, length))
    for spans in sequences.values():
        *offsets, end = accumulate((length for _, length in spans), initial=0)
        assert offsets == [offset for offset, _ in spans] and end <= capacity
    return len(sequences)


def test_crossover_produces_valid_packings_that_inherit_a_donor_bin():
    sizes = np.random.default_rng(1).integers(10, 70, 200)
    island = Island(sizes, 100)
    recipient, *_, donor = island.founders(4)
    donor_bins = [
        set(np.flatnonzero(donor == bin_id)) for bin_id in range(donor.max() + 1)
    ]
    for _ in range(50):
        child = island.crossover(recipient, donor)
        bin_loads = np.bincount(child, sizes)
        assert 0 < bin_loads.min() and bin_loads.max() <= 100
        assert any(
            len({child[item] for item in items}) == 1
            for items in donor_bins
            if len(items) > 1
        )


def test_evolution_improves_on_initial_population():
    island = Island(np.array(ADVERSARIAL_LENGTHS), 100)
    population = island.founders(6)
    assert island.cost(population[0])[0] == 33
    assert (
        island.cost(island.evolve(population, 6, 400)[0])[0]
        < min(map(island.cost, population))[0]
    )


def test_genetic_packing_uses_fewer_sequences_than_best_fit_decreasing(spark):
    docs_df = create_tokenized_df(
        spark, [(n, [1] * (size - 1)) for n, size in enumerate(ADVERSARIAL_LENGTHS)]
    )
    assert validate_and_count_sequences(pack_sequences(docs_df, 100), 100) <= 29


def test_multi_region_packing_is_efficient_with_heavily_duplicated_row(spark):
    rng = random.Random(1)
    rows = [(n, [1] * int(rng.lognormvariate(3, 1))) for n in range(2000)] + [
        (7, [1] * 20)
    ] * 1000
    pieces_df = pack_sequences(
        create_tokenized_df(spark, rows),
        128,
        evolution=EvolutionConfig(region_pieces=400),
    )
    assert (
        validate_and_count_sequences(pieces_df, 128)
        <= 1.02 * sum(len(ids) + 1 for _, ids in rows) / 128
    )


def test_splits_only_oversized_documents_and_packs_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, []),
        (3, [5] * 7),
        (4, [6] * 8),
        (5, range(1, 5001)),
        (None, [9]),
        (None, [9]),
        (3, [4]),
    ]
    pieces_df = pack_sequences(create_tokenized_df(spark, rows), 8, end_id=77)
    rows_with_eos = [(doc_id, [*(ids or []), 77]) for doc_id, ids in rows]
    expected = [
        (doc_id, start // 8, start, *ids[start : start + 8])
        for doc_id, ids in rows_with_eos
        for start in range(0, len(ids), 8)
    ]
    actual = values(pieces_df, "doc_id", "piece", "start", ids_to_array("ids"))
    assert Counter((*position, *ids) for *position, ids in actual) == Counter(expected)
    assert validate_and_count_sequences(pieces_df, 8) == 629


def test_assembled_sequences_contain_each_piece_at_its_offset(spark):
    pieces_df = pack_sequences(
        create_tokenized_df(spark, [(n, [n] * n) for n in range(1, 9)]), 11
    )
    sequences = values(
        assemble_sequences(pieces_df), ids_to_array("ids"), "offsets", "doc_ids"
    )
    assert len(sequences) == 4
    for ids, offsets, doc_ids in sequences:
        assert ids == [
            token for n in doc_ids for token in (*[n] * n, 0)
        ] and offsets == [0, doc_ids[0] + 1]


def test_empty_input_returns_no_pieces(spark):
    assert values(pack_sequences(create_tokenized_df(spark, []))) == []


def test_sample_export_is_packed_losslessly_and_efficiently(spark, sample_export):
    tokenizer, expected = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json")), []
    for doc_id, text in read_document_rows(sample_export):
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 0], TOKEN_ID_DTYPE
        )
        chunks = np.split(ids, range(2048, len(ids), 2048))
        expected += [
            (doc_id, n, n * 2048, len(chunk), zlib.crc32(chunk))
            for n, chunk in enumerate(chunks)
        ]
    pieces_df = packed_pieces(spark, sample_export)
    assert sorted(
        values(pieces_df, "doc_id", "piece", "start", "length", "ids_crc32")
    ) == sorted(expected)
    assert (
        validate_and_count_sequences(pieces_df, 2048)
        <= 1.005 * sum(piece[3] for piece in expected) / 2048
    )
