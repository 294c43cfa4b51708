"""Column functions on small hand-built rows: amounts, hex identifiers, CET time."""

from __future__ import annotations

from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from chainlens.functions import amounts, cet, hexid
from chainlens.plans import gas


def one_col(spark, values, type_="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {type_}")


ETH_CASES = [
    (None, None), ("", None), ("   ", None),
    ("0", "0 ETH"), ("1", "0 ETH"), ("5000000000", "0 ETH"),
    ("15000000000", "0.00000002 ETH"), ("25000000000", "0.00000002 ETH"),
    ("25000000001", "0.00000003 ETH"), ("999999995000000000", "1 ETH"),
    ("10000000000000000000", "10 ETH"), ("1234567890123456789012", "1,234.56789012 ETH"),
    (" 0012 ", "0 ETH"), ("1.5", None), ("abc", None), ("1e3", None), ("-5", None),
    (str(2 ** 256 - 1), None), ("9" * 38, "100,000,000,000,000,000,000 ETH"),
]


@pytest.mark.parametrize("text,expected", ETH_CASES)
def test_eth_text_of_decimal_wei(spark, text, expected):
    row = one_col(spark, [text]).select(amounts.eth_text(amounts.wei_text_to_decimal(F.col("v"))).alias("t")).first()
    assert row["t"] == expected


def test_wei_status_and_limits(spark):
    values = [None, "", " ", "0", "1" * 38, "1" * 39, "0" * 10 + "1" * 38, "1.5", "+1", "１２"]
    got = [r["s"] for r in one_col(spark, values).select(amounts.wei_text_status(F.col("v")).alias("s")).collect()]
    assert got == ["missing", "missing", "missing", "ok", "ok", "invalid", "ok", "invalid", "invalid", "invalid"]


def test_largest_amount_is_exact(spark):
    text = "9" * 38
    row = one_col(spark, [text]).select(amounts.wei_text_to_decimal(F.col("v")).alias("w")).first()
    assert row["w"] == Decimal(text)
    eth = one_col(spark, [text]).select(amounts.wei_to_eth(amounts.wei_text_to_decimal(F.col("v"))).alias("e")).first()
    assert eth["e"] == Decimal(text[:-18] + "." + text[-18:])


@settings(max_examples=25, deadline=None)
@given(st.integers(min_value=0, max_value=10 ** 38 - 1))
def test_eth_text_matches_integer_rounding(spark, wei):
    # Half-to-even rounding at 8 decimals, computed with integers for the test.
    q, m = divmod(wei, 10 ** 10)
    if m > 5 * 10 ** 9 or (m == 5 * 10 ** 9 and q % 2 == 1):
        q += 1
    whole, frac = divmod(q, 10 ** 8)
    expected = f"{whole:,}" + (("." + f"{frac:08d}".rstrip("0")) if frac else "") + " ETH"
    row = one_col(spark, [str(wei)]).select(amounts.eth_text(amounts.wei_text_to_decimal(F.col("v"))).alias("t")).first()
    assert row["t"] == expected


@pytest.mark.parametrize("text,wei,shown", [
    ("0xde0b6b3a7640000", 10 ** 18, "1"), ("1bc16d674ec800000", 32 * 10 ** 18, "32"),
    ("0x0", 0, "0"), ("0X" + "0" * 62 + "ff", 255, "0"), ("  0xA  ", 10, "0"),
])
def test_hex_amounts(spark, text, wei, shown):
    df = one_col(spark, [text]).select(amounts.hex_wei_status(F.col("v")).alias("s"),
                                       amounts.hex_wei_to_decimal(F.col("v")).alias("w"),
                                       amounts.display_number(amounts.wei_to_eth(amounts.hex_wei_to_decimal(F.col("v"))), 8).alias("e"))
    row = df.first()
    assert (row["s"], row["w"], row["e"]) == ("ok", Decimal(wei), shown)


@pytest.mark.parametrize("text,status", [
    (None, "missing"), ("", "missing"), ("0x", "invalid"), ("-0x1", "invalid"), ("1.0", "invalid"),
    ("1_000", "invalid"), ("12 34", "invalid"), ("xyz", "invalid"), ("f" * 64, "invalid"),
    (hex(10 ** 38)[2:], "invalid"), (hex(10 ** 38 - 1), "ok"),
])
def test_hex_amount_status(spark, text, status):
    assert one_col(spark, [text]).select(amounts.hex_wei_status(F.col("v")).alias("s")).first()["s"] == status


@settings(max_examples=25, deadline=None)
@given(st.integers(min_value=0, max_value=10 ** 38 - 1), st.booleans())
def test_hex_amount_round_trip(spark, wei, prefix):
    text = ("0x" if prefix else "") + format(wei, "x")
    assert one_col(spark, [text]).select(amounts.hex_wei_to_decimal(F.col("v")).alias("w")).first()["w"] == Decimal(wei)


@pytest.mark.parametrize("price,gas_used,gwei,eth", [
    (1500000000, 21000, "1.5 Gwei", "0.0000315 ETH"),
    (10 ** 12, 30000000, "1,000 Gwei", "30 ETH"),
    (150000, None, "0.0002 Gwei", None),
    (None, 21000, None, None),
    (2 ** 62, 2 ** 62, "4,611,686,018.4274 Gwei", None),
])
def test_fees(spark, price, gas_used, gwei, eth):
    df = spark.createDataFrame([(price, gas_used)], "p long, g long")
    fee = amounts.exact_product(F.col("p"), F.col("g"))
    row = df.select(amounts.gwei_text(F.col("p")).alias("gw"), fee.alias("fee"), amounts.eth_text(fee).alias("eth")).first()
    assert row["gw"] == gwei
    if price is not None and gas_used is not None:
        assert row["fee"] == Decimal(price * gas_used)
        if eth is not None:
            assert row["eth"] == eth


@pytest.mark.parametrize("secs,text", [
    (1704067200, "2024-01-01 01:00:00 CET"),
    (1710034200, "2024-03-10 02:30:00 CET"),
    (1711846799, "2024-03-31 01:59:59 CET"),
    (1711846800, "2024-03-31 03:00:00 CEST"),
    (1729989000, "2024-10-27 02:30:00 CEST"),
    (1729992600, "2024-10-27 02:30:00 CET"),
    (None, None),
])
def test_cet_text_independent_of_session_zone(spark, secs, text):
    assert spark.conf.get("spark.sql.session.timeZone") != "UTC"
    assert one_col(spark, [secs], "long").select(cet.cet_text(F.col("v")).alias("t")).first()["t"] == text


@pytest.mark.parametrize("day,start,end", [
    ("2024-01-15", 1705273200, 1705359599),
    ("2024-03-31", 1711839600, 1711922399),
    ("2024-10-27", 1729980000, 1730069999),
])
def test_cet_day_bounds(spark, day, start, end):
    s, e = gas.cet_day_bounds(day)
    row = spark.range(1).select(s.alias("s"), e.alias("e")).first()
    assert (row["s"], row["e"]) == (start, end)


@pytest.mark.parametrize("span,width", [
    (21600, 60), (86400, 300), (604800, 900), (2592000, 3600),
    (21601, 300), (86401, 900), (604801, 3600), (2592001, 10800),
])
def test_bucket_width_by_span(span, width):
    assert gas.bucket_width(0, span) == width


def test_timeframes():
    assert gas.timeframe_bounds("Last 7 days", 1712534400) == (1712534400 - 604800, 1712534400)
    assert gas.timeframe_bounds("Custom", 0, 10, 20) == (10, 20)
    with pytest.raises(ValueError):
        gas.timeframe_bounds("Custom", 0, 10, None)
    with pytest.raises(ValueError):
        gas.timeframe_bounds("Custom", 0, 20, 10)


def test_normalize_hex_trims_unicode_space_and_one_prefix(spark):
    values = ["　 0XAbC\t\n", "0x0xab", None, " ab "]
    got = [r["n"] for r in one_col(spark, values).select(hexid.normalize_hex(F.col("v")).alias("n")).collect()]
    assert got == ["abc", "0xab", None, "ab"]


def test_typed_id_bytes():
    assert hexid.typed_id_bytes(" 0X" + "AB" * 20 + "\t", 40) == bytes.fromhex("ab" * 20)
    assert hexid.typed_id_bytes("ab" * 19 + "a_", 40) is None
    assert hexid.typed_id_bytes(None, 40) is None


def test_hex_export_of_empty_and_null(spark):
    df = spark.createDataFrame([(b"", None)], "a binary, b binary")
    row = df.select(hexid.to_hex(F.col("a")).alias("a"), hexid.to_hex(F.col("b")).alias("b")).first()
    assert (row["a"], row["b"]) == ("", None)


def test_unsigned_value_beyond_bigint_fails_the_job(spark):
    from decimal import Decimal as Dec

    from chainlens.operators.conform import checked_long

    ok = spark.createDataFrame([(Dec(2 ** 63 - 1),), (None,)], "v decimal(20,0)")
    assert [r[0] for r in ok.select(checked_long("v", "v")).collect()] == [2 ** 63 - 1, None]
    too_big = spark.createDataFrame([(Dec(2 ** 63),)], "v decimal(20,0)")
    with pytest.raises(Exception, match="does not fit a bigint"):
        too_big.select(checked_long("v", "v")).collect()
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        with pytest.raises(Exception, match="does not fit a bigint"):
            too_big.select(checked_long("v", "v")).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")
