"""Word counts for text columns and line counts for files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftline.functions.text import tokens
from driftline.operators.partitions import repartition_if_few_splits
from driftline.sources.folders import count_lines_per_split


def count_words(documents: DataFrame) -> DataFrame:
    """Count occurrences of each word in the `text` column. See `functions.text.tokens` for tokenization rules."""
    words = repartition_if_few_splits(documents.select("text")).select(
        F.explode(tokens(F.col("text"))).alias("word")
    )
    return words.groupBy("word").agg(F.count("*").alias("n_occurrences"))


def count_lines(spark: SparkSession, path: str) -> DataFrame:
    """Return one row with the `line_count` of a file, or of all files under a directory regardless of name."""
    return count_lines_per_split(spark, path).agg(
        F.coalesce(F.sum("n_lines"), F.lit(0)).alias("line_count")
    )


def format_line_count(count_df: DataFrame) -> str:
    """Format the result of `count_lines` as a line of text."""
    return f"lineCount = {count_df.first().line_count}"
