"""DuckDB SQL fragments that state, independently of Spark, what the column
functions compute: white space, wei amounts and their display text, and CET
time. The queries' expected-result statements are assembled from these."""

from __future__ import annotations

# The white-space set of ``chainlens.functions.hexid.WHITESPACE_CLASS`` in RE2 syntax.
WS = ("[\\t\\n\\x0b\\x0c\\r\\x1c-\\x1f \\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}"
      "\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]")


def strip_ws(expr: str) -> str:
    return f"regexp_replace({expr}, '^{WS}+|{WS}+$', '', 'g')"


def wei_status(expr: str) -> str:
    t = strip_ws(expr)
    return (f"(CASE WHEN {expr} IS NULL OR {t} = '' THEN 'missing' "
            f"WHEN regexp_full_match({t}, '[0-9]+') "
            f"AND length(regexp_replace({t}, '^0+([0-9])', '\\1')) <= 38 THEN 'ok' "
            f"ELSE 'invalid' END)")


def wei_value(expr: str) -> str:
    """decimal(38,0) wei of decimal text, NULL unless its status is 'ok'."""
    t = strip_ws(expr)
    return (f"(CASE WHEN {wei_status(expr)} = 'ok' THEN "
            f"CAST(regexp_replace({t}, '^0+([0-9])', '\\1') AS DECIMAL(38,0)) END)")


def _display(value: str, shift: int, places: int, unit: str) -> str:
    """Half-to-even display of integer ``value`` / 10^shift at ``places`` decimals,
    via integer arithmetic in HUGEINT."""
    cut = 10 ** (shift - places)
    half = cut // 2
    v = f"CAST({value} AS HUGEINT)"
    q = (f"({v} // {cut} + CASE WHEN {v} % {cut} > {half} "
         f"OR ({v} % {cut} = {half} AND ({v} // {cut}) % 2 = 1) THEN 1 ELSE 0 END)")
    whole = f"({q} // {10 ** places})"
    frac = f"({q} % {10 ** places})"
    text = (f"(CASE WHEN {frac} = 0 THEN format('{{:,}}', {whole}) ELSE format('{{:,}}', {whole}) "
            f"|| '.' || rtrim(lpad(CAST({frac} AS VARCHAR), {places}, '0'), '0') END)")
    suffix = f" || ' {unit}'" if unit else ""
    return f"(CASE WHEN {value} IS NULL THEN NULL ELSE {text}{suffix} END)"


def eth_text(wei: str, unit: str = "ETH") -> str:
    return _display(wei, 18, 8, unit)


def gwei_text(wei: str) -> str:
    return _display(wei, 9, 4, "Gwei")


def cet_local(secs: str) -> str:
    return f"timezone('CET', to_timestamp({secs}))"


def cet_text(secs: str) -> str:
    local = cet_local(secs)
    return (f"(CASE WHEN {secs} IS NULL THEN NULL ELSE strftime({local}, '%Y-%m-%d %H:%M:%S') || "
            f"CASE WHEN epoch({local}) - {secs} = 7200 THEN ' CEST' ELSE ' CET' END END)")


def cet_day(secs: str) -> str:
    return f"CAST({cet_local(secs)} AS DATE)"


def cet_day_start(day: str) -> str:
    return f"CAST(epoch(timezone('CET', CAST({day} AS TIMESTAMP))) AS BIGINT)"


def cet_day_end(day: str) -> str:
    return f"(CAST(epoch(timezone('CET', CAST({day} + INTERVAL 1 DAY AS TIMESTAMP))) AS BIGINT) - 1)"


def hex_of(expr: str) -> str:
    return f"lower(hex({expr}))"


def loader_checkpoint() -> str:
    return ("(SELECT coalesce(max(last_ingested_block), 0) FROM ingest_checkpoints "
            "WHERE pipeline_name = 'serving_tables_v1')")


def wei_to_eth(wei: str) -> str:
    """Exact decimal(38,18) ether of an integer wei amount, built from its digits."""
    v = f"CAST({wei} AS HUGEINT)"
    return (f"CAST(CAST({v} // 1000000000000000000 AS VARCHAR) || '.' || "
            f"lpad(CAST({v} % 1000000000000000000 AS VARCHAR), 18, '0') AS DECIMAL(38,18))")
