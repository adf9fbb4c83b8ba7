"""IPv4 addresses represented as plain integers and strings, so that serialization cannot alter them."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_OCTET = r"(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
_DOTTED_QUAD = rf"\A{_OCTET}(?:\.{_OCTET}){{3}}\z"
_OCTET_SHIFTS = (24, 16, 8, 0)


def ipv4_number(text: Column) -> Column:
    """Parse a dotted-quad address as an unsigned integer, or null if invalid. Hostnames are not resolved."""
    octets = F.split(text, r"\.")
    address = sum(
        F.shiftleft(F.get(octets, index).try_cast("bigint"), shift)
        for index, shift in enumerate(_OCTET_SHIFTS)
    )
    return F.when(text.rlike(_DOTTED_QUAD), address)


def format_ipv4(address: Column) -> Column:
    """Format an integer address in dotted-quad notation, without leading zeros."""
    octets = [F.shiftright(address, shift).bitwiseAND(255) for shift in _OCTET_SHIFTS]
    return F.when(address.isNotNull(), F.concat_ws(".", *octets))
