from pathlib import Path

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given
from hypothesis import strategies as st
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec
from tokenizers.models import Unigram

from driftline.llm.queries import read_table, token_counts, tokenizer_file
from driftline.llm.token_counts import UnigramCounter, count_tokens
from tests.comparing import assert_rows_equal
from tests.llm.corpus import generate_text, stored, table

MODEL_FILE = "piece_bpe_32k.model"


def full_tokenizer(scores: dict[str, float], byte_fallback: bool) -> Unigram:
    reserved_pieces = ["<unk>", *(f"<0x{byte:02X}>" for byte in range(256))]
    return Unigram(
        [*((piece, 0.0) for piece in reserved_pieces), *scores.items()],
        0,
        byte_fallback,
    )


@pytest.fixture(scope="module")
def model() -> ModelProto:
    return ModelProto.FromString(Path(tokenizer_file(MODEL_FILE)).read_bytes())


@pytest.fixture(scope="module")
def count_by_tokenizing(model):
    scores = {
        piece.piece: piece.score for piece in model.pieces if piece.type == piece.NORMAL
    }
    tokenizer = full_tokenizer(scores, byte_fallback=True)
    return lambda text: (
        len(tokenizer.tokenize(f" {text}".replace(" ", "▁"))) if text else 0
    )


# Sample scores from a few integer values so that paths of different lengths often tie.
@given(
    st.dictionaries(
        st.text("ab ", min_size=1, max_size=3),
        st.sampled_from([-1.0, -2.0, -3.0]),
        min_size=1,
    ),
    st.lists(st.text("aabb é😀", max_size=16), min_size=1, max_size=6),
    st.booleans(),
)
def test_counts_match_reference_tokenizer_on_ties_and_unknown_characters(
    scores, texts, byte_fallback
):
    tokenizer = full_tokenizer(scores, byte_fallback)
    counts = UnigramCounter(scores, byte_fallback).count_all(pa.array(texts))
    assert counts.tolist() == [len(tokenizer.tokenize(text)) for text in texts]


def test_tie_break_prefers_longest_last_piece_over_fewest_pieces():
    scores = {"a": -1.0, "b": -1.0, "cde": -2.0, "abcd": -2.0, "e": -2.0}
    assert UnigramCounter(scores, byte_fallback=True).count("abcde") == 3


def test_counts_match_sentencepiece_unigram_encoder(spark, model, small_dir, tmp_path):
    unigram_model = ModelProto.FromString(model.SerializeToString())
    unigram_model.trainer_spec.model_type = TrainerSpec.UNIGRAM
    # Small integer scores tie often, and their sums stay exact in SentencePiece's single-precision arithmetic.
    for rank, piece in enumerate(unigram_model.pieces):
        piece.score = -rank.bit_length()
    model_path = tmp_path / "unigram.model"
    model_path.write_bytes(unigram_model.SerializeToString())
    encoder = sentencepiece.SentencePieceProcessor(model_file=str(model_path))
    expected = [
        (doc["doc_id"], len(encoder.encode(doc["text"])))
        for doc in stored(small_dir, "documents")
    ]
    assert_rows_equal(
        count_tokens(read_table(spark, small_dir, "documents"), str(model_path)),
        expected,
    )


def test_query_counts_all_tokens_in_every_document(
    spark, small_dir, count_by_tokenizing
):
    expected = [
        (doc["doc_id"], count_by_tokenizing(doc["text"]))
        for doc in stored(small_dir, "documents")
    ]
    assert_rows_equal(token_counts(spark, small_dir), expected)


def test_edge_case_rows_and_empty_input(spark, count_by_tokenizing):
    texts = [
        None,
        "",
        " ",
        "a   b▁▁c ",
        "</s> <s>\n\t\x00🫠",
        "x" * 30_000,
        generate_text("long", 100_000),
    ]
    for rows in ([*enumerate(texts), (None, "twice"), (None, "twice")], []):
        counts_df = count_tokens(
            table(spark, "doc_id bigint, text string", rows), tokenizer_file(MODEL_FILE)
        )
        assert_rows_equal(
            counts_df, [(doc_id, count_by_tokenizing(text)) for doc_id, text in rows]
        )
