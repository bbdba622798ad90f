"""Column expressions for IPv4 addresses and CIDR blocks, as strings and 32-bit integers."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    concat_ws,
    lit,
    shiftleft,
    shiftright,
    substring_index,
    when,
)

ADDRESS_BITS = 32

_OCTET_PATTERN = "(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]{1,2})"
_ADDRESS_PATTERN = rf"(?:{_OCTET_PATTERN}\.){{3}}{_OCTET_PATTERN}"
_PREFIX_LENGTH_PATTERN = "(?:3[0-2]|[0-2]?[0-9])"
_OCTET_SHIFTS = (24, 16, 8, 0)


def is_address(text: Column) -> Column:
    """Check for four dot-separated octets of up to three digits, each at most 255."""
    return text.rlike(rf"^{_ADDRESS_PATTERN}\z")


def is_cidr(text: Column) -> Column:
    """Check for CIDR notation: a valid address, a slash and a prefix length from 0 to 32."""
    return text.rlike(rf"^{_ADDRESS_PATTERN}/{_PREFIX_LENGTH_PATTERN}\z")


def ip_to_long(ip: Column) -> Column:
    """Convert an IPv4 address to a BIGINT, or null if it is invalid."""
    octets = [
        shiftleft(
            substring_index(substring_index(ip, ".", n), ".", -1).cast("long"), shift
        )
        for n, shift in enumerate(_OCTET_SHIFTS, start=1)
    ]
    return when(is_address(ip), sum(octets))


def long_to_ip(ip_long: Column) -> Column:
    """Format a numeric address in dotted-decimal notation, without leading zeros."""
    return concat_ws(
        ".", *(shiftright(ip_long, n).bitwiseAND(255) for n in _OCTET_SHIFTS)
    )


def block_size(length: Column | int) -> Column:
    """Return the number of addresses in a CIDR block with the given prefix length."""
    return call_function("shiftleft", lit(1).cast("long"), ADDRESS_BITS - lit(length))


def network(ip_long: Column, length: Column | int) -> Column:
    """Mask a numeric address to its network address for the given prefix length."""
    return ip_long.bitwiseAND(-block_size(length))


def to_cidr(ip_long: Column, length: Column | int) -> Column:
    """Return the CIDR block containing the address, formatted as ``a.b.c.d/length``."""
    return concat(
        long_to_ip(network(ip_long, length)), lit("/"), lit(length).cast("string")
    )
