"""Tests comparing bin packing with exhaustive search and per-item best fit, and token IDs with the tokenizer."""

from __future__ import annotations

import math
import os
import random
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from spokehouse.llm import queries
from spokehouse.llm.bin_plan import best_fit_decreasing, plan_bins, reduce_by_dominance
from spokehouse.llm.packing import assemble_sequences, pack_pieces
from spokehouse.llm.tokens import WordEncoder, tokenize_into_pieces
from tests.llm.support import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    read_stored_rows,
    write_corpus,
)
from tests.support import assert_same_rows

CAPACITY = 40


def get_tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def fewest_bins(items, loads=()):
    if not items:
        return len(loads)
    options = [
        (*loads[:i], load + items[0], *loads[i + 1 :])
        for i, load in enumerate((*loads, 0))
    ]
    return min(
        fewest_bins(items[1:], tuple(sorted(option)))
        for option in options
        if max(option) <= CAPACITY
    )


def get_contiguous_bin_loads(placements):
    loads = defaultdict(int)
    for bin_id, offset, length in sorted(placements):
        assert offset == loads[bin_id]
        loads[bin_id] += length
    return sorted(loads.values())


def expand_runs_to_placements(runs):
    return [
        (run.first_bin + bin_index, run.offset + slot * run.length, run.length)
        for run in runs
        for bin_index in range(run.bins)
        for slot in range(run.per_bin)
    ]


def test_dominance_reduction_preserves_optimal_bin_count():
    rng, items_per_bin = random.Random(0), set()
    for _ in range(1500):
        items = sorted(
            (rng.randint(rng.choice([1, 8]), 32) for _ in range(rng.randint(1, 8))),
            reverse=True,
        )
        fixed_bins, remaining_counts = reduce_by_dominance(Counter(items), CAPACITY)
        remaining_items = tuple(
            sorted(Counter(remaining_counts).elements(), reverse=True)
        )
        assert sum(bin_count for _, bin_count in fixed_bins) + fewest_bins(
            remaining_items
        ) == fewest_bins(tuple(items))
        items_per_bin |= {len(lengths) for lengths, _ in fixed_bins}
    assert items_per_bin == {1, 2, 3}


@settings(deadline=None)
@given(st.lists(st.integers(1, CAPACITY), max_size=60))
def test_histogram_packing_matches_per_item_best_fit(items):
    loads = []
    for item in sorted(items, reverse=True):
        best_fit_load = max(
            (load for load in loads if load + item <= CAPACITY), default=0
        )
        if best_fit_load:
            loads.remove(best_fit_load)
        loads.append(best_fit_load + item)
    assert get_contiguous_bin_loads(
        expand_runs_to_placements(best_fit_decreasing(Counter(items), CAPACITY))
    ) == sorted(loads)
    placements = expand_runs_to_placements(plan_bins(Counter(items), CAPACITY))
    assert sorted(length for *_, length in placements) == sorted(items)
    assert max(get_contiguous_bin_loads(placements), default=0) <= CAPACITY


def test_plan_for_billions_of_pieces_is_compact_and_near_optimal():
    histogram = {length: 10**11 // (300 + length) for length in range(1, 4097)}
    runs = plan_bins(histogram, 4096)
    total_tokens = sum(length * count for length, count in histogram.items())
    assert len(runs) < 50_000
    assert max(run.first_bin + run.bins for run in runs) < 1.001 * total_tokens / 4096


def test_manifest_matches_tokenizer_ids_with_near_optimal_sequence_count(
    spark, small_dir, tmp_path
):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(queries.TOKENIZER_FILE))
    texts = [
        "a \x01 b\x01 It's ΟΔΟΣ e\u0301 \u0301x J\u030c\u2003y\x1cz",
        "x<|endoftext|> y",
        "a " * 4095,
        "a " * 4096,
    ]
    rows = [
        *read_stored_rows(small_dir, "documents", "doc_id", "text"),
        *enumerate(texts, 5000),
        *make_edge_case_rows(),
    ]
    expected = []
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for piece, start in enumerate(range(0, len(ids), 4096)):
            expected.append(
                (
                    doc_id,
                    piece,
                    start,
                    len(ids[start : start + 4096]),
                    zlib.crc32(ids[start : start + 4096]),
                )
            )
    actual = queries.packing_manifest(
        spark, write_corpus(tmp_path, documents=rows)
    ).collect()
    assert_same_rows([row[:5] for row in actual], expected)
    loads = get_contiguous_bin_loads(
        [(row.sequence_id, row.offset, row.length) for row in actual]
    )
    assert max(loads) <= 4096
    assert len(loads) <= math.ceil(sum(loads) / 4096) + 1


def test_word_encoder_matches_tokenizer_when_cache_overflows(monkeypatch):
    monkeypatch.setattr("spokehouse.llm.tokens.CACHE_BYTES", 100_000)
    tokenizer = Tokenizer.from_file(get_tokenizer_path(queries.TOKENIZER_FILE))
    rng = random.Random(5)
    encoder = WordEncoder(tokenizer)
    characters = [*map(chr, range(256)), *"stAJ'. " * 30, *"\u0301\u030cİΣ漢😀" * 3]
    for _ in range(20):
        texts = [
            "".join(rng.choices(characters, k=rng.randrange(200))) for _ in range(100)
        ]
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        ids, sizes = encoder.encode(pa.array(texts))
        assert [
            token_ids.tolist() for token_ids in np.split(ids, np.cumsum(sizes)[:-1])
        ] == expected


def test_documents_round_trip_through_assembled_sequences(spark):
    path = get_tokenizer_path("byte_bpe_50k.json")
    texts = {i: f"É  {generate_text(i, i)}\n" for i in range(40)}
    packed_df = pack_pieces(
        tokenize_into_pieces(
            create_documents_df(spark, texts.items()), path, CAPACITY, end_id=50256
        ),
        CAPACITY,
    )
    pieces_by_doc = defaultdict(dict)
    for sequence in assemble_sequences(packed_df).collect():
        ids = np.frombuffer(sequence.ids, "<u4").tolist()
        assert len(ids) == sequence.length <= CAPACITY
        for offset, length, doc_id, piece in sequence.pieces:
            pieces_by_doc[doc_id][piece] = ids[offset : offset + length]
    decode = Tokenizer.from_file(path).decode
    assert {
        doc_id: decode([token for i in sorted(pieces) for token in pieces[i]])
        for doc_id, pieces in pieces_by_doc.items()
    } == texts


@pytest.mark.parametrize("length", [None, 0, CAPACITY + 1])
def test_plan_bins_rejects_invalid_piece_length(length):
    with pytest.raises(ValueError, match="does not fit"):
        plan_bins({length: 1}, CAPACITY)
