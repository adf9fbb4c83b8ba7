"""Column expressions for splitting text into words and lines."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def words(text: Column) -> Column:
    """Lowercase the text and extract runs of ASCII letters, digits and underscores."""
    return F.array_remove(F.split(F.lower(text), r"\W+"), "")


def tokens(text: Column) -> Column:
    """Lowercase the text and split it on non-word characters, matching Java's `String.split`.

    The result is the same as `words`, plus a leading empty token if the text is empty or has
    separators before its first word.
    """
    has_empty_token = F.lower(text).rlike(r"\A(?:\W++\w|\z)")
    return F.concat(F.array_repeat(F.lit(""), has_empty_token.cast("int")), words(text))


def lines(text: Column) -> Column:
    """Split the text into lines, removing LF or CRLF line endings. Return null for an empty string."""
    return F.when(text != "", F.split(F.regexp_replace(text, r"\r?\n\z", ""), r"\r?\n"))


def join_with_commas(values: Column) -> Column:
    """Join an array's elements into a comma-separated string."""
    return F.array_join(values.cast("array<string>"), ",")
