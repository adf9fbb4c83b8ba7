"""Tests for correctness and memory use on long texts. All texts and credentials are synthetic."""

import subprocess
import sys
import tracemalloc
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import corpus_pipeline
from driftline.llm.batch_limits import batch_limits_scope, limit_batch_bytes
from driftline.llm.quality import compute_text_statistics
from driftline.llm.secrets import redacted
from tests.comparing import assert_rows_equal
from tests.llm.corpus import generate_text, table
from tests.llm.test_quality import base_statistics


def run_in_small_heap(work_dir: Path, df_expression: str) -> None:
    script = f"""
import sys
sys.path.insert(0, {str(Path(corpus_pipeline.__file__).parent)!r})
import corpus_pipeline
from driftline.llm.secrets import redacted
from driftline.session import build_session

spark = build_session("small heap", "local[1]", {{"spark.driver.memory": "512m", "spark.sql.shuffle.partitions": "2"}})
docs = spark.read.parquet("documents.parquet")
{df_expression}.write.parquet("result")
"""
    subprocess.run(
        [sys.executable, "-c", script], cwd=work_dir, check=True, timeout=600
    )


def test_quality_filter_handles_large_documents_in_small_heap(tmp_path):
    long_text = f"{generate_text('first', 50)}{' ' * 2**20}{generate_text('last', 50)}"
    batch = pa.table(
        {"text": [long_text] * 10, "lang": ["en"] * 10, "source": ["books"] * 10}
    )
    docs = pa.concat_tables([batch] * 30).append_column("doc_id", pa.array(range(300)))
    pq.write_table(
        docs, tmp_path / "documents.parquet", use_dictionary=False, write_batch_size=1
    )
    run_in_small_heap(
        tmp_path, "corpus_pipeline.drop_low_quality(spark, docs, 'unused')"
    )
    result = pq.read_table(tmp_path / "result", read_dictionary=["text"])
    assert sorted(result["doc_id"].to_pylist()) == list(range(300))
    assert result["text"].unique().to_pylist() == [long_text]


def test_redacts_long_text_in_small_heap(tmp_path):
    filler = "word " * 10**6
    docs = pa.table(
        {
            "text": [f"{filler}made-up {filler}"],
            "findings": [[{"start": len(filler), "end": len(filler) + 7}]],
        }
    )
    pq.write_table(docs, tmp_path / "documents.parquet")
    run_in_small_heap(
        tmp_path, "docs.select(redacted(docs.text, docs.findings, '#').alias('text'))"
    )
    assert pq.read_table(tmp_path / "result")["text"].to_pylist() == [
        f"{filler}# {filler}"
    ]


def test_redaction_uses_code_point_offsets_at_every_position(spark):
    text = "".join(f"{i}é😀\r\n" for i in range(130))
    spans = [
        (start, min(start + length, len(text)))
        for start in range(len(text))
        for length in (1, 300)
    ]
    schema = "text string, findings array<struct<start: bigint, end: bigint>>"
    docs_df = table(spark, schema, [(text, [span]) for span in spans])
    expected = [(f"{text[:start]}#{text[end:]}",) for start, end in spans]
    assert_rows_equal(
        docs_df.select(redacted(F.col("text"), F.col("findings"), "#")), expected
    )


def test_long_text_statistics_are_exact_with_bounded_memory_overhead():
    text = f"{generate_text('echo', 999)} {generate_text('book', 200_000)} {generate_text('echo', 999)}"
    encoded = text.encode()
    assert compute_text_statistics(encoded)[:5] == base_statistics(text)
    tracemalloc.start()
    try:
        compute_text_statistics(encoded)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 8 * len(encoded)


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(
            ["a ", "a ", "b ", "\n", "\r", "\x0b", "\x1c", "\x85", "\x00", "😀"]
        ),
        max_size=60,
    )
)
def test_long_text_statistics_match_reference(parts):
    text = "".join(parts) + " " * 2**18
    assert compute_text_statistics(text.encode())[:5] == base_statistics(text)


@pytest.mark.parametrize(
    ("texts", "n_rows"),
    [
        ([], 4096),
        ([None, "", "short"], 4096),
        (["é" * 50] * 30, 10),
        (["x" * 10] * 500 + ["x" * 400] * 2, 22),
        (["x" * 5000, "short"], 1),
    ],
)
def test_batch_size_fits_longest_texts_and_is_restored_on_scope_exit(
    spark, texts, n_rows
):
    session = spark.newSession()
    docs_df = table(session, "text string", [(text,) for text in texts])
    original_conf = session.conf.getAll
    with batch_limits_scope(session):
        assert limit_batch_bytes(docs_df, max_bytes=1000) is docs_df
        assert (
            int(session.conf.get("spark.sql.parquet.columnarReaderBatchSize")) == n_rows
        )
    assert session.conf.getAll == original_conf
