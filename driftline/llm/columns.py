"""Column expressions and join hints shared by the corpus operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A hash table with this many narrow rows, such as IDs or digests, takes tens of megabytes.
MAX_BROADCAST_ROWS = 200_000

# Words are delimited by ASCII whitespace only, matching `bytes.split`.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def word_count(text: Column | str) -> Column:
    """Count the words in the text, returning 0 for null."""
    return F.regexp_count(null_to_empty(text), F.lit(WORD_PATTERN)).cast("long")


def content_hash(text: Column | str) -> Column:
    """Return the 32-byte SHA-256 digest of the text, treating null as empty.

    The column is made non-nullable because a join would otherwise hash each text a second time
    just to filter out null keys.
    """
    return F.coalesce(F.unhex(F.sha2(null_to_empty(text), 256)), F.lit(b""))


def broadcast_if_small(rows: DataFrame, n_rows: int) -> DataFrame:
    """Add a broadcast hint if `n_rows` is small enough. Larger tables are shuffled, and Spark splits skewed keys."""
    return F.broadcast(rows) if n_rows <= MAX_BROADCAST_ROWS else rows
