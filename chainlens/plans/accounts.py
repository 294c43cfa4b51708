"""Addresses' dealings with each other: statements, counterparties and traced funds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainlens.functions.amounts import wei_of_parts, wei_parts, wei_text_to_decimal
from chainlens.functions.hexid import to_hex
from chainlens.operators.running import running_totals
from chainlens.operators.serving import SERVED_TABLES_SQL
from chainlens.plans.fees import fee_wei
from chainlens.functions.duckdb_sql import hex_of as _hex
from chainlens.sources.scratch import new_folder, stored
from chainlens.sources.sizes import broadcast_if_small

#: Block numbers whose rows of one address are summed in one task.
STATEMENT_BLOCKS = 1000


def moved_wei() -> Column:
    """Wei that a transaction moved: 0 if it failed or its amount cannot be read."""
    return F.coalesce(F.when(F.col("success"), wei_text_to_decimal(F.col("value_string"))),
                      F.lit(0).cast("decimal(38,0)"))


def address_statement(tx: DataFrame, chunk_blocks: int = STATEMENT_BLOCKS) -> DataFrame:
    """Each address's transactions with amount, fee and running net change in wei.

    The sender's row carries the fee, also of a failed transaction. A net change of 10^38
    or more is NULL, but later ones are exact again. The rows of a busy address are summed
    by ranges of ``chunk_blocks`` blocks, each in a task of its own.
    """
    # A minus sign would round to 34 digits, a subtraction is exact.
    zero = F.lit(0).cast("decimal(38,0)")
    sides = F.array(
        F.struct(F.col("from_address").alias("address"), F.lit(0).cast("smallint").alias("direction"),
                 F.col("to_address").alias("counterparty"), (zero - moved_wei()).alias("amount_wei"),
                 F.coalesce(fee_wei(), zero).alias("fee_wei")),
        F.struct(F.col("to_address").alias("address"), F.lit(1).cast("smallint").alias("direction"),
                 F.col("from_address").alias("counterparty"), moved_wei().alias("amount_wei"), zero.alias("fee_wei")))
    rows = (tx.select("block_number", "transaction_index", "transaction_hash", F.inline(sides))
            .where(F.col("address").isNotNull())
            .withColumn("chunk", F.floor(F.col("block_number") / chunk_blocks)))
    amount, fee = wei_parts(F.col("amount_wei")), wei_parts(F.col("fee_wei"))
    summed = running_totals(rows, ["address"], {"chunk": True}, ["block_number", "transaction_index", "direction"],
                            {"upper": amount[0] - fee[0], "lower": amount[1] - fee[1]})
    return summed.select(
        to_hex(F.col("address")).alias("address_hex"), "block_number", "transaction_index", "direction",
        to_hex(F.col("transaction_hash")).alias("transaction_hash_hex"),
        to_hex(F.col("counterparty")).alias("counterparty_hex"), "amount_wei", "fee_wei",
        wei_of_parts(F.col("upper"), F.col("lower")).alias("net_change_wei"))


def address_counterparties(ledger: DataFrame) -> DataFrame:
    """For each address the others it shares ledger rows with, ranked by their number.

    Counterparties of a busy address are ranked in parts, by the number of shared rows
    and the counterparty's first byte, so no task holds them all.
    """
    pairs = (ledger.where(F.col("counterparty").isNotNull()).groupBy("address", "counterparty")
             .agg(F.count(F.lit(1)).alias("tx_count"), F.count_if(F.col("direction") == 0).alias("sent_count"),
                  F.count_if(F.col("direction") == 1).alias("received_count"), F.max("block_number").alias("latest_block"))
             .withColumn("first_byte", F.substring(F.hex("counterparty"), 1, 2)))
    ranked = running_totals(pairs, ["address"], {"tx_count": False, "first_byte": True}, ["counterparty"],
                            {"rank": F.lit(1).cast("bigint")})
    return ranked.select(to_hex(F.col("address")).alias("address_hex"), to_hex(F.col("counterparty")).alias("counterparty_hex"),
                         "rank", "tx_count", "sent_count", "received_count", "latest_block")


def busiest_sender(tx: DataFrame) -> bytes | None:
    """The sender of the most transactions, ties to the lowest address."""
    row = tx.groupBy("from_address").count().orderBy(F.desc("count"), "from_address").first()
    return None if row is None else bytes(row["from_address"])


def trace_funds(tx: DataFrame, start: bytes | None) -> DataFrame:
    """Every address that ether from ``start`` can have reached, with its first arrival.

    A search for the earliest arrival in a graph ordered by time. Each round follows the
    transfers of those addresses only whose arrival has improved, and of these only the
    ones that have become possible by it, so a transfer is followed once. Rounds are
    written to the shared folder; the hops are counted afterwards along the transfers that
    arrived first, in steps that double.
    """
    spark = tx.sparkSession
    position = F.struct("block_number", "transaction_index")
    moves = stored(tx.where(F.col("to_address").isNotNull() & (moved_wei() > 0))
                   .select(F.col("from_address").alias("sender"), F.col("to_address").alias("address"),
                           position.alias("at"), "transaction_hash"), "transfers")
    arrival = "address binary, at struct<block_number: bigint, transaction_index: bigint>, transaction_hash binary, sender binary"
    # until: the arrival known before, from which on transfers have been followed.
    schema = f"{arrival}, until struct<block_number: bigint, transaction_index: bigint>"
    root = new_folder(spark, "arrivals")
    first = [] if start is None else [(start, (-1, -1), None, None, None)]
    spark.createDataFrame(first, schema).write.parquet(f"{root}/round=0")
    rounds = 0
    while True:
        improved = spark.read.schema(schema).parquet(f"{root}/round={rounds}")
        if improved.isEmpty():
            break
        reached = spark.read.schema(f"{schema}, round int").parquet(root)
        front = broadcast_if_small(improved.select(F.col("address").alias("sender"), F.col("at").alias("since"), "until"))
        offers = (moves.join(front, "sender").where("at > since and (until is null or at <= until)")
                  .groupBy("address").agg(F.min(F.struct("at", "transaction_hash", "sender")).alias("best"))
                  .select("address", "best.*"))
        offers = stored(offers, "offers")
        known = (reached.join(broadcast_if_small(offers.select("address")), "address", "left_semi")
                 .groupBy("address").agg(F.min("at").alias("until")))
        rounds += 1
        (offers.join(known, "address", "left").where("until is null or at < until")
         .select(*improved.columns).write.parquet(f"{root}/round={rounds}"))
    arrived = stored(spark.read.schema(f"{schema}, round int").parquet(root).groupBy("address")
                     .agg(F.min(F.struct("at", "transaction_hash", "sender")).alias("best")).select("address", "best.*"), "arrived")
    return (arrived.join(_hops(arrived, start), "address", "left")
            .select(to_hex(F.col("address")).alias("address_hex"), F.coalesce("hops", F.lit(0)).cast("bigint").alias("hops"),
                    F.when(F.col("sender").isNotNull(), F.col("at.block_number")).alias("arrival_block"),
                    F.when(F.col("sender").isNotNull(), F.col("at.transaction_index")).alias("arrival_index"),
                    to_hex(F.col("transaction_hash")).alias("transaction_hash_hex"),
                    to_hex(F.col("sender")).alias("from_address_hex")))


def _hops(arrived: DataFrame, start: bytes | None) -> DataFrame:
    """(address, hops) of every address but ``start``: its distance along the senders."""
    steps = arrived.where(F.col("sender").isNotNull()).select("address", F.col("sender").alias("above"), F.lit(1).alias("hops"))
    while True:
        steps = stored(steps, "hops")
        on_the_way = F.col("above") != F.lit(start)
        if start is None or steps.where(on_the_way).isEmpty():
            return steps.select("address", "hops")
        further = steps.select(F.col("address").alias("above"), F.col("above").alias("top"), F.col("hops").alias("more"))
        steps = steps.where(~on_the_way).union(
            steps.where(on_the_way).join(further, "above").select("address", F.col("top").alias("above"), F.col("hops") + F.col("more")))


# Expected-result statements (DuckDB over the raw dump views, after the serving rules).
ADDRESS_COUNTERPARTIES_SQL = SERVED_TABLES_SQL + f"""
, pairs AS (
  SELECT {_hex("address")} AS address_hex, {_hex("counterparty")} AS counterparty_hex, count(*) AS tx_count,
         count(*) FILTER (WHERE direction = 0) AS sent_count, count(*) FILTER (WHERE direction = 1) AS received_count,
         max(block_number) AS latest_block
  FROM address_tx WHERE counterparty IS NOT NULL GROUP BY address, counterparty)
SELECT address_hex, counterparty_hex,
       row_number() OVER (PARTITION BY address_hex ORDER BY tx_count DESC, counterparty_hex) AS rank,
       tx_count, sent_count, received_count, latest_block
FROM pairs
"""
