"""Helpers for building synthetic documents and test DataFrames."""

import random
import re
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"

# Column names that the operators use internally.
CLASHING_NAMES = (
    "row key content blob size rank copies target kept cohort count class_id n_links text_id bucket origin "
    "host path rule verdict name weight part payload first vector norm shard floor length ids piece others"
).split()

_SYLLABLES = "ba co di fu ga he ji ko lu ma ne pi ro su ta ve wi xo yu zé".split()


def table(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from `rows`, adding columns that collide with the operators' internal column names."""
    row_type = pa.struct(to_arrow_schema(StructType.fromDDL(schema)))
    batch = pa.RecordBatch.from_struct_array(pa.array(list(rows), row_type))
    df = spark.createDataFrame(pa.Table.from_batches([batch]))
    return df.withColumns(
        {name: F.lit(f"my {name}") for name in CLASHING_NAMES if name not in df.columns}
    )


def stored(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_words(
    seed: object, n_words: int, syllable_range: tuple[int, int] = (1, 4)
) -> list[str]:
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(*syllable_range)))
        for _ in range(n_words)
    ]


def generate_text(
    seed: object, n_words: int, syllable_range: tuple[int, int] = (1, 4)
) -> str:
    """Generate synthetic text with one sentence of up to 40 words per line."""
    words = generate_words(seed, n_words, syllable_range)
    return "\n".join(
        " ".join(words[start : start + 40]).capitalize() + "."
        for start in range(0, n_words, 40)
    )
