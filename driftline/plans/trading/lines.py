"""Parsing the two trading feeds. A bad line never fails a job: it is marked and can be set aside.

Position lines are `symbol,quantity,price,expiry` and bid lines `symbol,quantity,price`. They are
cut at every comma, so quotes mean nothing, and further fields are ignored.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftline.functions.numbers import parse_float, parse_long, wrapping_add

POSITIONS = "positions"
BIDS = "bids"

QUARANTINE_COLUMNS = ("feed_name", "msg_id", "raw_line", "bad_field", "problem")

# The fields that follow the symbol, with their parsers.
_BID_FIELD_PARSERS = {"quantity": parse_long, "price": parse_float}
_POSITION_FIELD_PARSERS = {**_BID_FIELD_PARSERS, "expiry": parse_long}


def parse_bids(lines: DataFrame) -> DataFrame:
    """Add a bid's fields, and `bad_field`: the number of the first absent or invalid one, or null."""
    return _parse(lines, BIDS, _BID_FIELD_PARSERS)


def parse_positions(lines: DataFrame) -> DataFrame:
    """Like `parse_bids`. The expiry counts from arrival and becomes `expiration_ms`; 0 stays 0."""
    expiry = F.col("expiry")
    expiration = F.when(expiry == 0, expiry).otherwise(
        wrapping_add(F.unix_millis("arrived_at"), expiry)
    )
    return (
        _parse(lines, POSITIONS, _POSITION_FIELD_PARSERS)
        .withColumn("expiration_ms", expiration)
        .drop("expiry")
    )


def parse_lines(position_lines: DataFrame, bid_lines: DataFrame) -> DataFrame:
    """Both feeds parsed into one table, told apart by `feed_name`. Only bad lines keep their text."""
    parsed = parse_positions(position_lines).unionByName(
        parse_bids(bid_lines), allowMissingColumns=True
    )
    return parsed.withColumn("raw_line", F.when(is_malformed(), F.col("raw_line")))


def is_malformed() -> Column:
    return F.col("bad_field").isNotNull()


def is_position() -> Column:
    return F.col("feed_name") == POSITIONS


def filter_valid_lines(parsed: DataFrame) -> DataFrame:
    """The parsed lines that have all their fields."""
    return parsed.filter(~is_malformed()).drop("raw_line", "bad_field")


def quarantine(parsed: DataFrame) -> DataFrame:
    """The other lines, with what is wrong. Empty fields at the end of a line count as missing."""
    n_fields = F.size(F.split(F.expr("trim(TRAILING ',' FROM raw_line)"), ","))
    problem = F.when(n_fields < F.col("bad_field"), "missing").otherwise("malformed")
    return (
        parsed.filter(is_malformed())
        .withColumn("problem", problem)
        .select(*QUARANTINE_COLUMNS)
    )


def typed_bids(lines: DataFrame) -> DataFrame:
    """The valid bids, with their value in 32-bit floating point."""
    return filter_valid_lines(parse_bids(lines)).select(
        "msg_id",
        "arrived_at",
        "symbol",
        "quantity",
        "price",
        _value().alias("bid_value"),
    )


def typed_positions(lines: DataFrame) -> DataFrame:
    """The valid positions as they are before any trade, with their value."""
    return filter_valid_lines(parse_positions(lines)).select(
        "msg_id",
        "arrived_at",
        "symbol",
        "quantity",
        *(
            F.col("price").alias(name)
            for name in ("buy_price", "ask_price", "trade_price")
        ),
        F.lit(0).cast("float").alias("profit"),
        "expiration_ms",
        _value().alias("position_value"),
    )


def _value() -> Column:
    return F.col("quantity").cast("float") * F.col("price")


def _parse(lines: DataFrame, feed_name: str, parsers: dict) -> DataFrame:
    fields = F.col("_fields")
    numbered = list(enumerate(parsers.items(), start=2))
    values = (
        parse(F.get(fields, number - 1)).alias(name)
        for number, (name, parse) in numbered
    )
    # Out of a generator, the values can't be copied into later filters, which would parse each line again.
    parsed_once = F.inline(F.array(F.struct(F.get(fields, 0).alias("symbol"), *values)))
    bad_field = F.coalesce(
        *(F.when(F.col(name).isNull(), number) for number, (name, _) in numbered)
    )
    return (
        lines.withColumn("_fields", F.split("raw_line", ",", len(parsers) + 2))
        .select("*", F.lit(feed_name).alias("feed_name"), parsed_once)
        .withColumn("bad_field", bad_field)
        .drop("_fields")
    )
