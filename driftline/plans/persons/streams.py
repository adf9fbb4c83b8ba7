"""Streaming job that extracts each person's IP address."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftline.functions.network import ipv4_number, format_ipv4
from driftline.sources.feeds import PERSONS, index_by_name
from driftline.streaming.job import AppendJob


def addresses(persons: DataFrame) -> DataFrame:
    """Return each row's IPv4 address in canonical text and numeric form; both are null if it is invalid."""
    parsed_ips = persons.select(
        "person_id", ipv4_number(F.col("ip_text")).alias("ip_number")
    )
    return parsed_ips.select(
        "person_id", format_ipv4(F.col("ip_number")).alias("ip"), "ip_number"
    )


@dataclass(kw_only=True)
class AddressJob(AppendJob):
    """Write the IPv4 address of every person in the stream."""

    inputs = index_by_name(PERSONS)

    def transform(self, streams: Mapping[str, DataFrame]) -> DataFrame:
        return addresses(streams[PERSONS.name])
