"""One spelling for network addresses."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def ipv6_groups(address: Column) -> Column:
    """The eight groups of an IPv6 address in lower case without leading zeros; null for any other text."""
    empty = F.array().cast("array<string>")
    groups = lambda half: F.when(half == "", empty).otherwise(F.split(half, ":", -1))
    short = lambda parts: F.transform(parts, lambda g: F.regexp_replace(g, "^0+(?=.)", ""))
    valid = lambda parts: F.forall(parts, lambda g: g.rlike("^[0-9a-f]{1,4}$"))

    def joined(halves: Column) -> Column:
        left, right = groups(halves[0]), groups(halves[1])
        missing = 8 - F.size(left) - F.size(right)
        return F.when((missing > 0) & valid(left) & valid(right), F.concat(short(left), F.array_repeat(F.lit("0"), missing), short(right)))

    def read(halves: Column) -> Column:
        whole = F.when((F.size(groups(halves[0])) == 8) & valid(groups(halves[0])), short(groups(halves[0])))
        return F.when(F.size(halves) == 1, whole).when(F.size(halves) == 2, joined(halves))

    return F.when(address.contains(":"), _once(F.split(F.lower(address), "::", -1), read))


def ipv6_text(groups: Column) -> Column:
    """Eight groups as an address in the standard short form.

    The longest run of two or more zero groups, the first on a tie, is written as ``::``.
    """
    def shorten(text: Column) -> Column:
        short = None
        for run in range(8, 1, -1):
            zeros = "(?:^|:)0" + f"(?::0){{{run - 1}}}" + "(?::|$)"
            short = (F if short is None else short).when(text.rlike(zeros), F.regexp_replace(text, f"^(.*?){zeros}", "$1::"))
        return short.otherwise(text)

    return _once(F.array_join(groups, ":"), shorten)


def short_ipv6(address: Column) -> Column:
    """An IPv6 address in its standard short form; any other text as it is."""
    return F.when(address.contains(":"), F.coalesce(ipv6_text(ipv6_groups(address)), address)).otherwise(address)


def address_blocks(address: Column) -> Column:
    """The networks that hold an address, the smallest first; null for text that is no address.

    IPv4 gives those of 32, 24, 16, 8 and 0 leading bits, IPv6 those of 128, 64, 48, 32 and 0.
    """
    kept = lambda parts, n, whole: F.concat(F.slice(parts, 1, n), F.array_repeat(F.lit("0"), whole - n))

    def ipv4(numbers: Column) -> Column:
        texts = F.transform(numbers, lambda n: n.cast("string"))
        valid = (F.size(numbers) == 4) & F.forall(numbers, lambda n: n.isNotNull() & (n <= 255))
        return F.when(valid, F.array(*(F.concat(F.array_join(kept(texts, n, 4), "."), F.lit(f"/{8 * n}")) for n in (4, 3, 2, 1, 0))))

    def ipv6(groups: Column) -> Column:
        return F.when(groups.isNotNull(), F.array(*(F.concat(ipv6_text(kept(groups, n, 8)), F.lit(f"/{16 * n}")) for n in (8, 4, 3, 2, 0))))

    numbers = F.transform(F.split(address, r"\.", -1), lambda n: F.when(n.rlike("^[0-9]+$"), n.try_cast("int")))
    return F.when(address.contains(":"), _once(ipv6_groups(address), ipv6)).otherwise(_once(numbers, ipv4))
