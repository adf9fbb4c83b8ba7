"""Turn raw documents into packed training sequences: filter, deduplicate, redact, mix and pack.

Each stage takes the session, the previous stage's output and the input table directory. Every stage
except the last preserves its input columns, whatever their names, and empty input always produces
empty output. Each stage first adjusts the session's batch limits to the size of its texts.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftline.llm.batch_limits import batch_limits_scope, limit_batch_bytes
from driftline.llm.near_duplicates import deduplicate_by_similarity
from driftline.llm.quality import QualityRules
from driftline.llm.queries import read_table, training_mixture, training_sequences
from driftline.llm.secrets import SecretLedger, redacted
from driftline.operators.partitions import repartition_if_few_splits
from driftline.session import build_session
from driftline.storage.scratch import scratch_path, scratch_scope
from driftline.storage.tables import write_table


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that fail the quality rules, including null and empty texts. Duplicates get the same result."""
    return QualityRules().keep_sound(repartition_if_few_splits(limit_batch_bytes(docs)))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id in each near-duplicate cluster. Rows with a null id are all kept."""
    return deduplicate_by_similarity(limit_batch_bytes(docs))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and update `n_chars`. All rows are kept; those with no findings or text are unchanged."""
    other_columns = F.struct("*").dropFields("text").alias("others")
    scanned_df = SecretLedger(spark).scan(
        limit_batch_bytes(docs).select("text", other_columns)
    )
    redacted_df = scanned_df.withColumn(
        "text", redacted(F.col("text"), F.col("findings"))
    )
    n_chars = F.when(F.size("findings") > 0, F.length("text")).otherwise(
        F.col("others.n_chars")
    )
    overrides = {"text": F.col("text"), "n_chars": n_chars}
    return redacted_df.select(
        *(
            overrides.get(name, F.col("others")[name]).alias(name)
            for name in docs.columns
        )
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source to its target. Null counts as a source; texts with no words are dropped."""
    return training_mixture().mix(limit_batch_bytes(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack every row, including duplicates. A null or empty text yields only the end token."""
    return training_sequences(limit_batch_bytes(docs))


STAGES = [
    ("quality_rules", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`.

    Each result is materialized as Parquet under the stage's name, in the new directory `output_dir`
    or in scratch space by default. After each stage, its intermediate tables are released and the
    session's batch limits are restored.
    """
    output_dir = output_dir or scratch_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with scratch_scope(), batch_limits_scope(spark):
            docs = write_table(stage(spark, docs, sf_dir), f"{output_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data",
        required=True,
        metavar="PATH",
        help="the folder that holds documents.parquet",
    )
    parser.add_argument(
        "--output",
        required=True,
        metavar="PATH",
        help="a new folder for the stages' results",
    )
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.data, args.output)
