"""Repartitioning helpers for when Spark's size-based partitioning would leave cores idle."""

from pyspark.sql import DataFrame, SparkSession


def partition_count(spark: SparkSession) -> int:
    """Return the target number of partitions for a shuffle stage in this session."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def repartition_by(rows: DataFrame, *columns: str) -> DataFrame:
    """Repartition small but compute-heavy data that Spark would otherwise coalesce."""
    return rows.repartition(rows.sparkSession.sparkContext.defaultParallelism, *columns)


def repartition_if_few_splits(rows: DataFrame) -> DataFrame:
    """Repartition a scan that has fewer input splits than cores. Larger scans are returned unchanged."""
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(n_cores) if rows.rdd.getNumPartitions() < n_cores else rows
