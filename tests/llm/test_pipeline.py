from collections import Counter

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

import corpus_pipeline
from driftline.llm import columns, near_duplicates, secrets
from driftline.storage.scratch import materialize
from tests.llm.corpus import CLASHING_NAMES, DOCUMENT_SCHEMA, generate_text, table


def stage_results(spark, rows: list[tuple]) -> list[list]:
    docs_df = table(spark, DOCUMENT_SCHEMA, rows).withColumns(
        {"n_chars": F.length("text").cast("long"), "findings": F.lit(1)}
    )
    input_dtypes, results = docs_df.dtypes, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = materialize(stage(spark, docs_df, "unused"))
        results.append(docs_df.collect())
    return results


@pytest.mark.parametrize(
    "max_broadcast_rows",
    [columns.MAX_BROADCAST_ROWS, -1],
    ids=["broadcast", "shuffled"],
)
def test_each_stage_transforms_previous_stage_output(
    spark, monkeypatch, max_broadcast_rows
):
    for module in (columns, near_duplicates, secrets):
        monkeypatch.setattr(module, "MAX_BROADCAST_ROWS", max_broadcast_rows)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    clean_texts = {i: generate_text(i, 150 + i) for i in range(60)} | {
        None: generate_text("no id", 99),
        60: generate_text("long", 30_000),
    }
    # Dummy password, not a real credential.
    text_with_secret = f"{generate_text('leak', 200)} password=made-up-for-a-test end."
    rows = [
        (doc_id, text, "en", ("a", "b", None)[len(text) % 3])
        for doc_id, text in clean_texts.items()
    ]
    rows += [
        (70, text_with_secret, "en", "a"),
        (71, None, None, None),
        (72, "", "en", "a"),
    ]
    rows += [(73, generate_text("junk", 200).replace(" ", "$$$ "), "en", "a")]
    rows += [
        rows[1],
        (80, clean_texts[2], "en", "b"),
        (81, f"{clean_texts[3]} More.", "en", "b"),
    ]
    filtered, deduplicated, redacted, mixed, packed = stage_results(session, rows)

    assert Counter(row.doc_id for row in filtered) == Counter(
        [*clean_texts, 70, 1, 80, 81]
    )
    assert Counter(row.doc_id for row in deduplicated) == Counter([*clean_texts, 70])
    expected_texts = clean_texts | {
        70: text_with_secret.replace("made-up-for-a-test", "[REDACTED]")
    }
    assert {row.doc_id: row.text for row in redacted} == expected_texts
    assert all(row.n_chars == len(row.text) and row.findings == 1 for row in redacted)
    assert all(row[name] == f"my {name}" for row in redacted for name in CLASHING_NAMES)

    copy_counts = Counter(row.doc_id for row in mixed)
    assert set(mixed) <= set(redacted) and max(copy_counts.values()) == 2
    assert Counter(row.doc_id for row in packed if row.piece == 0) == copy_counts


def test_empty_input(spark):
    assert stage_results(spark, []) == [[]] * len(corpus_pipeline.STAGES)


def test_end_to_end_run_produces_full_sequences(spark, small_dir):
    sizes_df = (
        corpus_pipeline.run(spark, small_dir)
        .groupBy("sequence_id")
        .agg(F.sum("length").alias("size"))
    )
    max_size, mean_size = sizes_df.agg(F.max("size"), F.avg("size")).first()
    assert max_size == 1024 and mean_size > 1000


@pytest.mark.parametrize(
    "stage", [corpus_pipeline.redact_secrets, corpus_pipeline.mix_sources]
)
def test_redaction_and_mixing_run_no_python_on_executors(
    spark, small_dir, monkeypatch, capsys, stage
):
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, *args, **options):
        writer._df.explain()
        original_write(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    materialize(
        stage(spark, spark.read.parquet(f"{small_dir}/documents.parquet"), small_dir)
    )
    plans = capsys.readouterr().out
    assert plans.count("Physical Plan") > 3
    assert not any(
        name in plans
        for name in (
            "Python",
            "Pandas",
            "Arrow",
            "ExistingRDD",
            "Cartesian",
            "NestedLoop",
        )
    )
