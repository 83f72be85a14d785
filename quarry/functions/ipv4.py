"""IPv4 addresses and CIDR blocks as 64-bit integers."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

_DOTTED = r"^([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})$"


def ipv4_to_long(text: Column) -> Column:
    """The address ``a.b.c.d`` as an integer, or NULL if it is not a valid dotted IPv4."""
    parts = [F.regexp_extract(text, _DOTTED, i).cast("bigint") for i in range(1, 5)]
    valid = text.rlike(_DOTTED)
    for p in parts:
        valid = valid & (p <= 255)
    value = parts[0] * (1 << 24) + parts[1] * (1 << 16) + parts[2] * (1 << 8) + parts[3]
    return F.when(valid, value)


def cidr_address(network: Column) -> Column:
    """The address part of ``a.b.c.d/L`` as an integer."""
    return ipv4_to_long(F.substring_index(network, "/", 1))


def cidr_length(network: Column) -> Column:
    """The prefix length ``L`` of ``a.b.c.d/L``."""
    return F.substring_index(network, "/", -1).cast("int")


def prefix_of(address: Column, length: Column) -> Column:
    """The first ``length`` bits of a 32-bit address, as an integer."""
    return F.call_function("shiftright", address, F.lit(32) - length)
