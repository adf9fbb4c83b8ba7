"""Run the address job on a folder of recorded feeds. Output and state are written to scratch space."""

from pyspark.sql import DataFrame, SparkSession

from driftline.plans.persons.streams import AddressJob
from driftline.storage.scratch import scratch_path
from driftline.streaming.replay import replay


def ip_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person's IPv4 address in text and numeric form."""
    return replay(
        AddressJob(spark, scratch_path(spark, "addresses")), data_dir
    ).result()
