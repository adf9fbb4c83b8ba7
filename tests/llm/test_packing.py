import math
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from driftline.llm.best_fit import VectorBestFit
from driftline.llm.packing import assemble_sequences, pack_documents
from driftline.llm.queries import packed_pieces, tokenizer_file
from driftline.llm.token_ids import Encoder
from tests.llm.corpus import generate_text, stored, table

TOKENIZER_FILE = "byte_bpe_50k.json"
SCHEMA = "doc_id bigint, text string"
EDGE_CASE_FRAGMENTS = [
    *"  \n\n\t\x1c\x85\xa0\u2003\u3000a1é—😀'.,",
    "'s",
    "<|endoftext|>",
]


@pytest.fixture(scope="module", params=[TOKENIZER_FILE, "word_bpe_49k.json"])
def tokenizer_and_encoder(request):
    tokenizer_json = Path(tokenizer_file(request.param)).read_text("utf-8")
    return Tokenizer.from_str(tokenizer_json), Encoder(tokenizer_json)


def expected_pieces(docs: list[tuple], max_tokens: int) -> Counter:
    tokenizer = Tokenizer.from_file(tokenizer_file(TOKENIZER_FILE))
    pieces = Counter()
    for doc_id, text in docs:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        for piece_index, (start, end) in enumerate(
            pairwise([0, *reversed(range(len(ids), 0, -max_tokens))])
        ):
            pieces[
                doc_id, piece_index, start, end - start, zlib.crc32(ids[start:end])
            ] += 1
    return pieces


def contiguous_sequences(pieces: list) -> dict[int, list]:
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        sequences[piece.sequence_id].append(piece)
    for sequence in sequences.values():
        assert [piece.offset for piece in sequence] == [
            0,
            *accumulate(piece.length for piece in sequence[:-1]),
        ]
    return sequences


def assert_best_fit_placement(fit: VectorBestFit, lengths: list[int]) -> None:
    def compute_cost(sequence: list[int], length: int) -> float:
        usage = (sum(sequence), len(sequence), sum(n * n for n in sequence))
        demands = (length, 1, length**2)
        fractions = [
            (1 - used / cap, demand / cap)
            for used, demand, cap in zip(usage, demands, fit.capacities)
        ]
        if any(
            used + demand > cap
            for used, demand, cap in zip(usage, demands, fit.capacities)
        ):
            return math.inf
        terms = [
            (free - demand) ** 2 if fit.score == "norm" else -free * demand
            for free, demand in fractions
        ]
        return np.dot(fit.weights, terms)

    sequences = []
    for length, sequence_id in zip(lengths, fit.place(np.array(lengths, np.int64))[0]):
        costs = [compute_cost(sequence, length) for sequence in sequences]
        if min(costs, default=math.inf) == math.inf:
            assert sequence_id == len(sequences)
            sequences.append([])
        else:
            assert costs[sequence_id] == pytest.approx(min(costs))
        sequences[sequence_id].append(length)


@settings(deadline=None, max_examples=500)
@example([["a\n\n"], ["b\n\n "], ["c\n\n", "<|endoftext|>"]])
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=2)), max_size=4
    )
)
def test_token_ids_match_reference_tokenizer(tokenizer_and_encoder, fragment_lists):
    tokenizer, encoder = tokenizer_and_encoder
    texts = ["".join(fragments) for fragments in fragment_lists]
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == expected


@given(
    st.lists(st.integers(1, 20), max_size=40),
    st.sampled_from(["norm", "dot"]),
    st.sampled_from([None, 120]),
)
def test_best_fit_selects_lowest_cost_sequence_within_all_capacities(
    lengths, score, max_attention
):
    fit = VectorBestFit(20, 4, max_attention, score, weights=(1.0, 0.5, 0.7))
    assert_best_fit_placement(fit, sorted(lengths, reverse=True))


def test_query_packs_all_tokens_with_high_utilization(spark, medium_dir):
    pieces = packed_pieces(spark, medium_dir).collect()
    docs = [(doc["doc_id"], doc["text"]) for doc in stored(medium_dir, "documents")]
    assert Counter(piece[:5] for piece in pieces) == expected_pieces(docs, 1024)
    sizes = [
        sum(piece.length for piece in sequence)
        for sequence in contiguous_sequences(pieces).values()
    ]
    assert max(sizes) == 1024 and len(sizes) <= 1.01 * sum(sizes) / 1024


def test_packs_edge_case_rows_across_tasks_within_all_limits(any_spark):
    docs = [(doc_id, generate_text(doc_id, doc_id % 23)) for doc_id in range(200)]
    docs += [
        (200, None),
        (None, ""),
        (201, " a" * 31),
        (202, " a" * 32),
        (203, generate_text("long", 5000)),
        *docs[5:9],
    ]
    fit = VectorBestFit(max_tokens=32, max_documents=3, max_attention=500)
    packed_df = pack_documents(
        table(any_spark, SCHEMA, docs),
        tokenizer_file(TOKENIZER_FILE),
        2,
        fit,
        pieces_per_task=50,
    )
    pieces = packed_df.collect()
    assert Counter(
        (*piece[:4], zlib.crc32(piece.ids)) for piece in pieces
    ) == expected_pieces(docs, 32)

    sequences = contiguous_sequences(pieces)
    assembled_rows = assemble_sequences(packed_df).collect()
    assert len(assembled_rows) == len(sequences)
    for row in assembled_rows:
        assert row.ids == b"".join(piece.ids for piece in sequences[row.sequence_id])
        assert sum(row.lengths) <= 32 and len(row.doc_ids) <= 3
        assert len(row.lengths) == 1 or sum(length**2 for length in row.lengths) <= 500


def test_empty_input(spark):
    assert (
        pack_documents(
            table(spark, SCHEMA, []), tokenizer_file(TOKENIZER_FILE), 2
        ).collect()
        == []
    )
