"""Tests that packed sequences contain exactly the tokenizer's IDs, with no gaps and little unused capacity."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from backlot.llm import packing, words
from backlot.llm.jobs import packed_pieces
from backlot.llm.packing import (
    OpenBins,
    assemble_sequences,
    pack_documents,
    repack_sequences,
)
from backlot.llm.vocabularies import vocabulary_path
from tests.llm.support import EDGE_CASE_TEXTS, documents, create_df, generate_text
from tests.support import (
    collect_multiset,
    get_physical_plan,
    collect_records,
    get_sample_folder,
    stored,
)


def reference_best_fit(lengths, capacity, max_open_bins):
    """Run best-fit bin packing with a linear search of the open bins, breaking ties by most recent use."""
    open_bins, bin_count, placements = [], 0, []
    for length in lengths:
        if candidates := [
            open_bin for open_bin in open_bins if open_bin[1] + length <= capacity
        ]:
            best_bin = max(candidates, key=lambda open_bin: open_bin[1])
            open_bins.remove(best_bin)
        else:
            if len(open_bins) == max_open_bins and length < capacity:
                open_bins.remove(max(open_bins, key=lambda open_bin: open_bin[1]))
            best_bin = (bin_count, 0)
            bin_count = bin_count + 1
        placements.append(best_bin)
        if best_bin[1] + length < capacity:
            open_bins.insert(0, (best_bin[0], best_bin[1] + length))
    return placements


def reference_pieces(rows, vocabulary_name, capacity):
    tokenizer = Tokenizer.from_file(vocabulary_path(vocabulary_name))
    for doc_id, text in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for piece_index, start in enumerate(range(0, len(token_ids), capacity)):
            yield doc_id, piece_index, start, min(
                capacity, len(token_ids) - start
            ), token_ids[start : start + capacity].tobytes()


def get_sequence_lengths(pieces):
    length_by_sequence = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == length_by_sequence[piece["sequence_id"]]
        length_by_sequence[piece["sequence_id"]] += piece["length"]
    return list(length_by_sequence.values())


@pytest.mark.parametrize("limit", [1, 2, 7, 1000])
def test_bitset_best_fit_matches_linear_search(limit):
    lengths = random.Random(limit).choices(range(1, 101), k=3000)
    assert list(map(OpenBins(100, limit).place, lengths)) == reference_best_fit(
        lengths, 100, limit
    )


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_edge_case_rows_round_trip_through_sequences(spark, monkeypatch, name):
    monkeypatch.setattr(words, "BATCH_BYTES", 500)
    monkeypatch.setattr(words, "CACHE_BYTES", 2000)
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 63,
        "a " * 64,
        "it 's ΟΔΟΣ \u0301x\u2003y \u2003",
        generate_text(0, 20_000),
        "x" * 5000,
    ]
    rows = [
        *enumerate(texts + [generate_text(seed, seed) for seed in range(60)]),
        (3, "one"),
        (None, "no id"),
    ]
    packed_df = pack_documents(
        documents(spark, rows), vocabulary_path(name), capacity=64, open_bins=4
    )
    pieces = collect_records(packed_df)
    assert Counter(tuple(piece.values())[:5] for piece in pieces) == Counter(
        reference_pieces(rows, name, 64)
    )
    assert max(get_sequence_lengths(pieces)) == 64
    sequences = {
        row["sequence_id"]: row["ids"]
        for row in collect_records(assemble_sequences(packed_df))
    }
    assert all(
        sequences[piece["sequence_id"]].startswith(piece["ids"], 4 * piece["offset"])
        for piece in pieces
    )


def test_job_fills_over_99_percent_of_capacity_without_shuffle(spark):
    folder = get_sample_folder("sf0.01")
    result_df = packed_pieces(spark, folder)
    pieces = collect_records(result_df)
    rows = [(row["doc_id"], row["text"]) for row in stored(folder, "documents")]
    expected = Counter(
        (*piece[:4], zlib.crc32(piece[4]))
        for piece in reference_pieces(rows, "word_bpe_49k.json", 2048)
    )
    assert Counter(tuple(piece.values())[:5] for piece in pieces) == expected
    lengths = get_sequence_lengths(pieces)
    assert max(lengths) <= 2048 and np.mean(lengths) > 0.99 * 2048
    assert "Exchange" not in get_physical_plan(result_df)


@pytest.mark.parametrize(("pool_sequences", "least_fill"), [(4096, 0.99), (30, 0.97)])
def test_repacks_underfilled_sequences_across_partitions(
    spark, monkeypatch, tmp_path, pool_sequences, least_fill
):
    monkeypatch.setattr(packing, "POOL_SEQUENCES", pool_sequences)
    texts = [
        *EDGE_CASE_TEXTS,
        *[generate_text(seed, 1 + seed * 7 % 60) for seed in range(400)],
        generate_text(0, 2000),
    ]
    input_df = documents(
        spark, [*enumerate(texts), (3, "one"), (None, "no id")]
    ).repartition(24)
    pack_documents(
        input_df, vocabulary_path("word_bpe_49k.json"), capacity=256
    ).write.parquet(f"{tmp_path}/pieces")
    packed_df = spark.read.parquet(f"{tmp_path}/pieces").selectExpr(
        "*", "'mine' AS pool", "'mine' AS free"
    )
    before = collect_records(packed_df)
    after = collect_records(repack_sequences(packed_df, capacity=256))

    def count_ignoring_placement(pieces):
        return Counter(
            tuple((piece | {"sequence_id": 0, "offset": 0}).items()) for piece in pieces
        )

    assert count_ignoring_placement(after) == count_ignoring_placement(before)
    assert max(get_sequence_lengths(after)) <= 256
    assert (
        np.mean(get_sequence_lengths(before))
        < 0.95 * 256
        < least_fill * 256
        < np.mean(get_sequence_lengths(after))
    )


def test_repack_is_noop_when_best_fit_decreasing_needs_more_sequences(spark):
    # Best-fit decreasing packs the two 40s together, so the four 29s need two more sequences.
    placements = [(40, 0), (29, 40), (29, 69)]
    rows = [
        (partition << 33, length, offset)
        for partition in range(2)
        for length, offset in placements
    ]
    pieces_df = create_df(
        spark, "sequence_id bigint, length bigint, offset bigint", rows
    )
    assert collect_multiset(repack_sequences(pieces_df, capacity=100)) == Counter(rows)


def test_handles_empty_input(spark):
    packed_df = pack_documents(
        documents(spark, []), vocabulary_path("word_bpe_49k.json")
    )
    assert packed_df.isEmpty() and repack_sequences(packed_df).isEmpty()
