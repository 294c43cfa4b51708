"""Audits and load planning counts over the raw dumps and candidate tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainlens import schemas
from chainlens.functions.duckdb_sql import loader_checkpoint as _ckpt
from chainlens.operators.conform import checked_long
from chainlens.operators.serving import SERVED_TABLES_SQL


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def constraint_violations(tables: dict[str, DataFrame],
                          rules=schemas.TABLE_RULES) -> DataFrame:
    """One row per rule: (table_name, rule, columns, violations).

    Key rules count distinct key values held by more than one row (a grouped
    count, partially aggregated map-side); NOT NULL rules count NULL rows, all
    NOT NULL rules of a table in a single pass.
    """
    parts = []
    for table, df in tables.items():
        not_null = [cols[0] for t, rule, cols in rules if t == table and rule == "not_null"]
        if not_null:
            counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in not_null])
            stack = ", ".join(f"'{c}', `{c}`" for c in not_null)
            parts.append(counts.select(
                F.lit(table).alias("table_name"), F.lit("not_null").alias("rule"),
                F.expr(f"stack({len(not_null)}, {stack}) as (columns, violations)")))
        for t, rule, cols in rules:
            if t != table or rule == "not_null":
                continue
            dup = (df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
                   .agg(F.count_if(F.col("_n") > 1).alias("violations")))
            parts.append(dup.select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"),
                                    F.lit(",".join(cols)).alias("columns"), "violations"))
    return _union(parts).select("table_name", "rule", "columns",
                                F.col("violations").cast("bigint").alias("violations"))


def head_block(raw_blocks: DataFrame) -> DataFrame:
    """Highest block number of the block dump, 0 when it is empty."""
    return raw_blocks.agg(
        F.coalesce(F.max(checked_long(F.col("block_number"), "block_number")), F.lit(0))
        .cast("bigint").alias("head_block"))


def _block_numbers(raw_blocks: DataFrame) -> DataFrame:
    return raw_blocks.select("block_number").distinct()


def _offered(raw_blocks: DataFrame, raw_transactions: DataFrame, after: int):
    blocks = raw_blocks.where(F.col("block_number") >= F.lit(after + 1))
    txs = (raw_transactions.where(F.col("block_number") >= F.lit(after + 1))
           .join(_block_numbers(blocks), "block_number", "left_semi"))
    has_recipient = F.col("to_address").isNotNull() & (F.length("to_address") > 0)
    return blocks, txs, has_recipient


def pending_row_counts(raw_blocks: DataFrame, raw_transactions: DataFrame, checkpoint: int) -> DataFrame:
    """Rows offered above the checkpoint for each serving table (before conflict
    handling): block rows, transaction rows of present blocks, and ledger rows
    (transactions plus those with a recipient)."""
    blocks, txs, has_recipient = _offered(raw_blocks, raw_transactions, checkpoint)
    b = blocks.agg(F.count(F.lit(1)).alias("blocks"), F.lit(0).cast("bigint").alias("tx"),
                   F.lit(0).cast("bigint").alias("_recipients"))
    t = txs.agg(F.lit(0).cast("bigint").alias("blocks"), F.count(F.lit(1)).alias("tx"),
                F.count_if(has_recipient).alias("_recipients"))
    both = b.unionByName(t).agg(F.sum("blocks").alias("blocks"), F.sum("tx").alias("tx"),
                                F.sum("_recipients").alias("_recipients"))
    return both.select(F.col("blocks").cast("bigint").alias("blocks"), F.col("tx").cast("bigint").alias("tx"),
                       (F.col("tx") + F.col("_recipients")).cast("bigint").alias("address_tx"))


def range_row_counts(raw_blocks: DataFrame, raw_transactions: DataFrame, checkpoint: int,
                     width: int = schemas.DEFAULT_BATCH_WIDTH) -> DataFrame:
    """Offered rows per fixed-width block range [c+1+k*w, c+(k+1)*w], the last
    clipped at the raw head; empty ranges report 0 and there is no range when
    the head is not above the checkpoint."""
    first = checkpoint + 1
    blocks, txs, has_recipient = _offered(raw_blocks, raw_transactions, checkpoint)
    rid = F.floor((F.col("block_number") - F.lit(first)) / F.lit(width)).cast("bigint")
    b = blocks.groupBy(rid.alias("rid")).agg(F.count(F.lit(1)).alias("blocks"))
    t = txs.groupBy(rid.alias("rid")).agg(F.count(F.lit(1)).alias("tx"),
                                         F.count_if(has_recipient).alias("_recipients"))
    head = raw_blocks.agg(F.max(F.col("block_number").cast("bigint")).alias("h"))
    ranges = (head.where(F.col("h") > F.lit(checkpoint))
              .select("h", F.explode(F.sequence(F.lit(first).cast("bigint"), F.col("h"),
                                                 F.lit(width).cast("bigint"))).alias("range_start"))
              .select("range_start", F.least(F.col("range_start") + F.lit(width - 1), F.col("h")).alias("range_end"),
                      F.floor((F.col("range_start") - F.lit(first)) / F.lit(width)).cast("bigint").alias("rid")))
    out = ranges.join(b, "rid", "left").join(t, "rid", "left")
    z = F.lit(0).cast("bigint")
    return out.select(
        "range_start", "range_end",
        F.coalesce(F.col("blocks"), z).alias("blocks"),
        F.coalesce(F.col("tx"), z).alias("tx"),
        (F.coalesce(F.col("tx"), z) + F.coalesce(F.col("_recipients"), z)).alias("address_tx"))


def orphan_transactions(raw_blocks: DataFrame, raw_transactions: DataFrame) -> DataFrame:
    """Per block number present in the transaction dump but absent from the block
    dump: raw rows (repeats counted) and distinct hashes."""
    return (raw_transactions.join(_block_numbers(raw_blocks), "block_number", "left_anti")
            .groupBy(F.col("block_number").cast("bigint").alias("block_number"))
            .agg(F.count(F.lit(1)).alias("tx_rows"),
                 F.count_distinct("transaction_hash").alias("distinct_hashes")))


def dropped_source_rows(raw_blocks: DataFrame, raw_transactions: DataFrame,
                        served_tx: DataFrame, checkpoint: int = 0) -> DataFrame:
    """Raw transaction positions a load does not keep, with the reason: 'orphan'
    (block absent), 'known_hash' (the hash is kept at a lower position), and
    kept positions that occur more than once ('repeat'), with their copies."""
    # copies share their hash, so grouping by it too keeps one row per position
    # while every aggregate buffer stays fixed-width (a hash aggregate)
    positions = (raw_transactions.where(F.col("block_number") > F.lit(checkpoint))
                 .groupBy(F.col("block_number").cast("bigint").alias("block_number"),
                          checked_long("transaction_index", "transaction_index"), "transaction_hash")
                 .agg(F.count(F.lit(1)).alias("copies")))
    present = _block_numbers(raw_blocks).select(
        F.col("block_number").cast("bigint").alias("block_number"), F.lit(True).alias("_present"))
    kept = served_tx.select("block_number", "transaction_index", F.lit(True).alias("_kept"))
    joined = (positions.join(present, "block_number", "left")
              .join(kept, ["block_number", "transaction_index"], "left"))
    reason = (F.when(F.col("_present").isNull(), F.lit("orphan"))
              .when(F.col("_kept").isNull(), F.lit("known_hash"))
              .when(F.col("copies") > 1, F.lit("repeat")))
    return (joined.select("block_number", "transaction_index", "transaction_hash",
                          reason.alias("reason"), "copies")
            .where(F.col("reason").isNotNull()))


# Expected-result statements (DuckDB over the raw dump views).
HEAD_BLOCK_SQL = "SELECT CAST(coalesce(max(block_number), 0) AS BIGINT) AS head_block FROM raw_blocks"

PENDING_ROW_COUNTS_SQL = f"""
WITH c AS (SELECT {_ckpt()} AS c),
b AS (SELECT * FROM raw_blocks WHERE block_number >= (SELECT c FROM c) + 1),
t AS (SELECT * FROM raw_transactions WHERE block_number >= (SELECT c FROM c) + 1
      AND block_number IN (SELECT block_number FROM b))
SELECT (SELECT count(*) FROM b) AS blocks, (SELECT count(*) FROM t) AS tx,
       (SELECT count(*) + count(*) FILTER (WHERE to_address IS NOT NULL AND octet_length(to_address) > 0)
        FROM t) AS address_tx
"""

RANGE_ROW_COUNTS_SQL = f"""
WITH c AS (SELECT {_ckpt()} AS c),
h AS (SELECT max(block_number) AS h FROM raw_blocks),
r AS (SELECT range_start, least(range_start + 49999, (SELECT h FROM h)) AS range_end
      FROM range((SELECT c FROM c) + 1, (SELECT h FROM h) + 1, 50000) t(range_start)),
b AS (SELECT block_number FROM raw_blocks WHERE block_number > (SELECT c FROM c)),
t AS (SELECT block_number, to_address FROM raw_transactions
      WHERE block_number > (SELECT c FROM c) AND block_number IN (SELECT block_number FROM b))
SELECT range_start, range_end,
       (SELECT count(*) FROM b WHERE block_number BETWEEN range_start AND range_end) AS blocks,
       (SELECT count(*) FROM t WHERE block_number BETWEEN range_start AND range_end) AS tx,
       (SELECT count(*) + count(*) FILTER (WHERE to_address IS NOT NULL AND octet_length(to_address) > 0)
        FROM t WHERE block_number BETWEEN range_start AND range_end) AS address_tx
FROM r
"""

ORPHAN_TRANSACTIONS_SQL = """
SELECT CAST(block_number AS BIGINT) AS block_number, count(*) AS tx_rows,
       count(DISTINCT transaction_hash) AS distinct_hashes
FROM raw_transactions WHERE block_number NOT IN (SELECT block_number FROM raw_blocks)
GROUP BY block_number
"""


CONSTRAINT_VIOLATIONS_SQL = """
WITH b AS (SELECT DISTINCT ON (block_number) block_number, "timestamp" FROM raw_blocks),
e AS (SELECT t.*, CASE WHEN octet_length(t.to_address) = 0 THEN NULL ELSE t.to_address END AS to_addr
      FROM raw_transactions t JOIN b ON t.block_number = b.block_number),
l AS (SELECT from_address AS address, transaction_hash, block_number, transaction_index, 0 AS direction FROM e
      UNION ALL
      SELECT to_addr, transaction_hash, block_number, transaction_index, 1 FROM e WHERE to_addr IS NOT NULL)
SELECT 'blocks' AS table_name, 'primary_key' AS rule, 'block_number' AS columns,
       (SELECT count(*) FROM (SELECT block_number FROM raw_blocks GROUP BY 1 HAVING count(*) > 1)) AS violations
UNION ALL SELECT 'blocks', 'not_null', 'block_hash', (SELECT count(*) FROM raw_blocks WHERE block_hash IS NULL)
UNION ALL SELECT 'tx', 'primary_key', 'transaction_hash',
       (SELECT count(*) FROM (SELECT transaction_hash FROM e GROUP BY 1 HAVING count(*) > 1))
UNION ALL SELECT 'tx', 'unique', 'block_number,transaction_index',
       (SELECT count(*) FROM (SELECT block_number, transaction_index FROM e GROUP BY 1, 2 HAVING count(*) > 1))
UNION ALL SELECT 'tx', 'not_null', 'block_number', (SELECT count(*) FROM e WHERE block_number IS NULL)
UNION ALL SELECT 'tx', 'not_null', 'transaction_index', (SELECT count(*) FROM e WHERE transaction_index IS NULL)
UNION ALL SELECT 'tx', 'not_null', 'from_address', (SELECT count(*) FROM e WHERE from_address IS NULL)
UNION ALL SELECT 'address_tx', 'primary_key', 'address,block_number,transaction_index,transaction_hash,direction',
       (SELECT count(*) FROM (SELECT address, block_number, transaction_index, transaction_hash, direction
                              FROM l GROUP BY ALL HAVING count(*) > 1))
UNION ALL SELECT 'address_tx', 'not_null', 'address', (SELECT count(*) FROM l WHERE address IS NULL)
"""

DROPPED_SOURCE_ROWS_SQL = SERVED_TABLES_SQL + """
, p AS (SELECT CAST(block_number AS BIGINT) AS block_number, CAST(transaction_index AS BIGINT) AS transaction_index,
               any_value(transaction_hash) AS transaction_hash, count(*) AS copies
        FROM raw_transactions WHERE block_number > 0 GROUP BY 1, 2)
SELECT * FROM (
  SELECT p.block_number, p.transaction_index, p.transaction_hash,
         CASE WHEN p.block_number NOT IN (SELECT block_number FROM raw_blocks) THEN 'orphan'
              WHEN k.block_number IS NULL THEN 'known_hash'
              WHEN p.copies > 1 THEN 'repeat' END AS reason, p.copies
  FROM p LEFT JOIN tx k USING (block_number, transaction_index))
WHERE reason IS NOT NULL
"""
