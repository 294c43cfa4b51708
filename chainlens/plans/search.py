"""Search-box resolution: classify typed text as a block number, transaction
hash or address and resolve it against the serving tables, for a whole table
of searches at once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainlens.functions.amounts import eth_text, wei_text_to_decimal
from chainlens.functions.cet import cet_text
from chainlens.functions.hexid import (ADDRESS_HEX_DIGITS, HASH_HEX_DIGITS, is_hex_of_length,
                                       normalize_hex, to_hex)
from chainlens.functions import duckdb_sql as D
from chainlens.operators.serving import SERVED_TABLES_SQL
from chainlens.sources.sizes import broadcast_if_small


def normalize_identifiers(searches: DataFrame) -> DataFrame:
    """Cleaned identifier text, its kind by length, validity and decoded bytes."""
    norm = normalize_hex(F.col("query"))
    kind = (F.when(F.length(norm) == HASH_HEX_DIGITS, F.lit("transaction"))
            .when(F.length(norm) == ADDRESS_HEX_DIGITS, F.lit("address")))
    valid = kind.isNotNull() & (is_hex_of_length(norm, HASH_HEX_DIGITS)
                                | is_hex_of_length(norm, ADDRESS_HEX_DIGITS))
    return searches.select(
        "query_id", norm.alias("normalized"), kind.alias("id_kind"),
        F.coalesce(valid, F.lit(False)).alias("is_valid"),
        F.when(valid, F.unhex(norm)).alias("id_bytes"))


def classify_searches(searches: DataFrame) -> DataFrame:
    """query_id, kind, a provisional status and the lookup key of every search.

    Precedence: empty input; raw text of ASCII digits only (untrimmed) is a
    block number; otherwise the cleaned text's length picks a transaction (64)
    or an address (40), which must be ASCII hex.
    """
    q = F.col("query")
    norm = normalize_hex(q)
    is_empty = q.isNull() | (q == "")
    is_block = q.rlike("\\A[0-9]+\\z")
    kind = (F.when(is_empty, F.lit(None))
            .when(is_block, F.lit("block"))
            .when(F.length(norm) == HASH_HEX_DIGITS, F.lit("transaction"))
            .when(F.length(norm) == ADDRESS_HEX_DIGITS, F.lit("address")))
    valid_hex = (is_hex_of_length(norm, HASH_HEX_DIGITS) | is_hex_of_length(norm, ADDRESS_HEX_DIGITS))
    status = (F.when(is_empty, F.lit("empty"))
              .when(kind.isNull(), F.lit("unsupported"))
              .when((kind != "block") & ~valid_hex, F.lit("invalid_hex")))
    return searches.select(
        "query_id", kind.cast("string").alias("kind"), status.alias("_status"),
        F.when(kind == "block", q.try_cast("bigint")).alias("_block_key"),
        F.when((kind == "transaction") & status.isNull(), F.unhex(norm)).alias("_tx_key"),
        F.when((kind == "address") & status.isNull(), F.unhex(norm)).alias("_address_key"))


def _searched(classified: DataFrame, key: str) -> DataFrame:
    """Distinct searched keys of one kind. The stored tables are narrowed to them before
    any join with the searches, so the serving tables are scanned, but not shuffled for a
    search set of a few million keys."""
    return broadcast_if_small(classified.where(F.col(key).isNotNull()).select(key).distinct())


def _resolve(searches: DataFrame, blocks: DataFrame, tx: DataFrame, ledger: DataFrame) -> DataFrame:
    """Resolution of every search, carrying the found block's time and the found
    transaction's time and value for the page view.

    Each kind is resolved by a semi-join of its serving table to the searched
    keys, then a join of the (small) found rows back to the searches. Addresses
    are aggregated after the semi-join, with map-side partial aggregation for
    hot addresses.
    """
    c = classify_searches(searches)
    block_keys = _searched(c, "_block_key")
    tx_keys = _searched(c, "_tx_key")
    address_keys = _searched(c, "_address_key")
    found_blocks = (blocks.join(block_keys, F.col("block_number") == F.col("_block_key"), "left_semi")
                    .select(F.col("block_number").alias("_block_key"),
                            F.col("block_number").alias("_found_block"),
                            F.col("timestamp").alias("_block_ts")))
    found_tx = (tx.join(tx_keys, F.col("transaction_hash") == F.col("_tx_key"), "left_semi")
                .select(F.col("transaction_hash").alias("_tx_key"),
                        F.col("block_number").alias("_tx_block"),
                        F.col("block_timestamp").alias("_tx_ts"),
                        F.col("value_string").alias("_tx_value")))
    found_addresses = (ledger.join(address_keys, F.col("address") == F.col("_address_key"), "left_semi")
                       .groupBy("address")
                       .agg(F.count(F.lit(1)).alias("tx_count"), F.max("block_number").alias("latest_block"))
                       .withColumnRenamed("address", "_address_key"))
    joined = (c.join(found_blocks, "_block_key", "left")
              .join(found_tx, "_tx_key", "left")
              .join(found_addresses, "_address_key", "left"))
    found = (F.col("_found_block").isNotNull() | F.col("_tx_block").isNotNull()
             | F.col("tx_count").isNotNull())
    status = F.coalesce(F.col("_status"), F.when(found, F.lit("found")).otherwise(F.lit("not_found")))
    return joined.select(
        "query_id", "kind", status.alias("status"),
        F.coalesce(F.col("_found_block"), F.col("_tx_block")).alias("block_number"),
        F.when(F.col("_tx_block").isNotNull(), to_hex(F.col("_tx_key"))).alias("transaction_hash_hex"),
        F.when(F.col("tx_count").isNotNull(), to_hex(F.col("_address_key"))).alias("address_hex"),
        "tx_count", "latest_block",
        F.coalesce(F.col("_block_ts"), F.col("_tx_ts")).alias("_time"),
        F.when(F.col("_tx_block").isNotNull(), F.col("_tx_value")).alias("_value"),
        F.col("_found_block").isNotNull().alias("_is_block"),
        F.col("_tx_block").isNotNull().alias("_is_tx"))


RESOLVED_COLUMNS = ["query_id", "kind", "status", "block_number", "transaction_hash_hex",
                    "address_hex", "tx_count", "latest_block"]


def resolve_searches(searches: DataFrame, blocks: DataFrame, tx: DataFrame,
                     ledger: DataFrame) -> DataFrame:
    """One row per search with kind, status and the resolved ids and counts."""
    return _resolve(searches, blocks, tx, ledger).select(*RESOLVED_COLUMNS)


def search_page_results(searches: DataFrame, blocks: DataFrame, tx: DataFrame,
                        ledger: DataFrame) -> DataFrame:
    """Resolved searches plus the CET time of a found block or transaction and the
    ether text of a found transaction's value."""
    r = _resolve(searches, blocks, tx, ledger)
    return r.select(*RESOLVED_COLUMNS,
                    F.when(F.col("_is_block") | F.col("_is_tx"), cet_text(F.col("_time"))).alias("time_cet"),
                    eth_text(wei_text_to_decimal(F.col("_value"))).alias("value_eth_text"))


# Expected-result statements (DuckDB over the raw dump views, after the serving rules).
_NORMALIZED = f"regexp_replace(lower({D.strip_ws('query')}), '^0x', '')"

NORMALIZE_IDENTIFIERS_SQL = f"""
SELECT query_id, n AS normalized,
       CASE length(n) WHEN 64 THEN 'transaction' WHEN 40 THEN 'address' END AS id_kind,
       coalesce(length(n) IN (64, 40) AND regexp_full_match(n, '[0-9a-f]+'), false) AS is_valid,
       CASE WHEN length(n) IN (64, 40) AND regexp_full_match(n, '[0-9a-f]+') THEN unhex(n) END AS id_bytes
FROM (SELECT query_id, {_NORMALIZED} AS n FROM search_requests)
"""

_RESOLVED = f"""
, s AS (SELECT query_id, query, {_NORMALIZED} AS n FROM search_requests),
c AS (SELECT query_id, query, n,
             CASE WHEN query IS NULL OR query = '' THEN NULL
                  WHEN regexp_full_match(query, '[0-9]+') THEN 'block'
                  WHEN length(n) = 64 THEN 'transaction'
                  WHEN length(n) = 40 THEN 'address' END AS kind,
             coalesce(regexp_full_match(n, '[0-9a-f]+') AND length(n) IN (64, 40), false) AS hex_ok
      FROM s),
k AS (SELECT *, CASE WHEN kind = 'block' THEN TRY_CAST(query AS BIGINT) END AS block_key,
             CASE WHEN kind IN ('transaction', 'address') AND hex_ok THEN unhex(n) END AS id_key
      FROM c),
a AS (SELECT address, count(*) AS tx_count, max(block_number) AS latest_block
      FROM address_tx GROUP BY address),
r AS (
SELECT k.query_id, k.kind,
       CASE WHEN k.query IS NULL OR k.query = '' THEN 'empty'
            WHEN k.kind IS NULL THEN 'unsupported'
            WHEN k.kind <> 'block' AND NOT k.hex_ok THEN 'invalid_hex'
            WHEN b.block_number IS NOT NULL OR t.block_number IS NOT NULL OR a.tx_count IS NOT NULL THEN 'found'
            ELSE 'not_found' END AS status,
       coalesce(b.block_number, t.block_number) AS block_number,
       CASE WHEN t.block_number IS NOT NULL THEN {D.hex_of("t.transaction_hash")} END AS transaction_hash_hex,
       CASE WHEN a.tx_count IS NOT NULL THEN {D.hex_of("a.address")} END AS address_hex,
       a.tx_count, a.latest_block,
       coalesce(b."timestamp", t.block_timestamp) AS _time, t.value_string AS _value
FROM k
LEFT JOIN blocks b ON k.kind = 'block' AND b.block_number = k.block_key
LEFT JOIN tx t ON k.kind = 'transaction' AND t.transaction_hash = k.id_key
LEFT JOIN a ON k.kind = 'address' AND a.address = k.id_key)
"""

RESOLVE_SEARCHES_SQL = SERVED_TABLES_SQL + _RESOLVED + """
SELECT query_id, kind, status, block_number, transaction_hash_hex, address_hex, tx_count, latest_block FROM r
"""

SEARCH_PAGE_RESULTS_SQL = SERVED_TABLES_SQL + _RESOLVED + f"""
SELECT query_id, kind, status, block_number, transaction_hash_hex, address_hex, tx_count, latest_block,
       {D.cet_text("_time")} AS time_cet, {D.eth_text(D.wei_value("_value"))} AS value_eth_text
FROM r
"""
