"""Exact wei arithmetic and display text.

Amounts are kept as ``decimal(38,0)`` wei. Conversion to ether or Gwei never
divides in Spark (decimal division loses scale); the digits get an exponent
suffix and are cast to a decimal of the right scale, which is exact.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from chainlens.functions.hexid import strip_whitespace

# Largest number of significant decimal digits a decimal(38,0) holds.
MAX_WEI_DIGITS = 38
ETH_DECIMALS = 8
GWEI_DECIMALS = 4


def _significant(digits: Column) -> Column:
    return F.regexp_replace(digits, "\\A0+(?=[0-9])", "")


def wei_text_status(value: Column) -> Column:
    """'missing', 'ok' or 'invalid' for decimal wei text."""
    t = strip_whitespace(value)
    return (
        F.when(value.isNull() | (t == ""), F.lit("missing"))
        .when(t.rlike("\\A[0-9]+\\z") & (F.length(_significant(t)) <= MAX_WEI_DIGITS), F.lit("ok"))
        .otherwise(F.lit("invalid"))
    )


def wei_text_to_decimal(value: Column) -> Column:
    """Exact wei of decimal text as decimal(38,0); NULL unless the status is 'ok'."""
    t = strip_whitespace(value)
    return F.when(wei_text_status(value) == "ok", _significant(t).cast("decimal(38,0)"))


def wei_to_eth(wei: Column) -> Column:
    """Exact ether of a decimal(38,0) wei amount as decimal(38,18)."""
    return F.concat(wei.cast("string"), F.lit("E-18")).cast("decimal(38,18)")


def wei_to_gwei(wei: Column) -> Column:
    """Exact Gwei of an integer wei amount as decimal(38,9)."""
    return F.concat(wei.cast("string"), F.lit("E-9")).cast("decimal(38,9)")


def display_number(amount: Column, decimals: int) -> Column:
    """Half-to-even rounding at ``decimals`` places, comma thousands separators,
    trailing zeros and a bare point removed ('0' when it rounds to zero)."""
    text = F.format_number(F.bround(amount, decimals), decimals)
    return F.regexp_replace(text, "\\.?0+\\z", "") if decimals > 0 else text


def eth_text(wei: Column) -> Column:
    """Wei as ether display text with an ' ETH' suffix; NULL stays NULL."""
    return F.concat(display_number(wei_to_eth(wei), ETH_DECIMALS), F.lit(" ETH"))


def gwei_text(wei: Column) -> Column:
    """Wei as Gwei display text with a ' Gwei' suffix; NULL stays NULL."""
    return F.concat(display_number(wei_to_gwei(wei), GWEI_DECIMALS), F.lit(" Gwei"))


def exact_product(a: Column, b: Column) -> Column:
    """Product of two bigint columns as decimal(38,0); never overflows."""
    return (a.cast("decimal(19,0)") * b.cast("decimal(19,0)")).cast("decimal(38,0)")


# 2^64, the weight of the high 16 hex digits of a 32-digit amount.
_TWO_POW_64 = "18446744073709551616"


def _hex_body(value: Column) -> Column:
    return F.regexp_replace(strip_whitespace(value), "\\A0[xX]", "")


def _hex_digits(value: Column) -> Column:
    return F.regexp_replace(_hex_body(value), "\\A0+", "")


def hex_wei_to_decimal(value: Column) -> Column:
    """Exact wei of hexadecimal text as decimal(38,0), NULL when the text is not
    one or more hex digits (after trimming and one 0x) or the value reaches 10^38.
    Two 64-bit ``conv`` halves are combined with checked decimal arithmetic."""
    body = _hex_body(value)
    digits = _hex_digits(value)
    padded = F.lpad(digits, 32, "0")
    high = F.conv(F.substring(padded, 1, 16), 16, 10).cast("decimal(20,0)")
    low = F.conv(F.substring(padded, 17, 16), 16, 10).cast("decimal(20,0)")
    combined = F.try_add(F.try_multiply(high, F.lit(_TWO_POW_64).cast("decimal(20,0)")), low)
    ok_text = body.rlike("\\A[0-9a-fA-F]+\\z") & (F.length(digits) <= 32)
    return F.when(ok_text, combined.cast("decimal(38,0)"))


def hex_wei_status(value: Column) -> Column:
    """'missing', 'ok' or 'invalid' for hexadecimal wei text."""
    return (
        F.when(value.isNull() | (value == ""), F.lit("missing"))
        .when(hex_wei_to_decimal(value).isNotNull(), F.lit("ok"))
        .otherwise(F.lit("invalid"))
    )


# 10^20, the weight of the upper of the two parts in which sums are kept.
_UPPER = "cast('100000000000000000000' as decimal(21,0))"


def wei_parts(wei: Column) -> tuple[Column, Column]:
    """Upper and lower part of a decimal(38,0) amount. Sums of either part stay exact over
    10^10 rows at least, also while the sum of the amounts is beyond 38 digits."""
    upper = F.call_function("div", wei, F.expr(_UPPER))
    return upper.cast("decimal(18,0)"), (wei % F.expr(_UPPER)).cast("decimal(20,0)")


def wei_of_parts(upper: Column, lower: Column) -> Column:
    """The amount of two summed parts as decimal(38,0), NULL from 10^38 on."""
    whole = F.expr(_UPPER)
    high = upper.cast("decimal(38,0)") + F.call_function("div", lower, whole)
    low = (lower % whole).cast("decimal(38,0)")
    # Both parts get the same sign, so that the upper one alone shows the size.
    shift = F.when((high > 0) & (low < 0), -1).when((high < 0) & (low > 0), 1).otherwise(0)
    high, low = high + shift, low - shift * whole
    small = F.when(F.abs(high) < 10 ** 18, high.cast("decimal(18,0)"))
    return (small * whole).cast("decimal(38,0)") + low.cast("decimal(21,0)")
