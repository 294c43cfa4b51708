"""The network that transfers form between addresses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainlens.functions.hexid import to_hex
from chainlens.sources.scratch import stored
from chainlens.sources.sizes import broadcast_if_small

#: The part of its score that an address passes on; the rest is dealt evenly to all.
PASSED_ON = 0.85
#: Scores are final when none changes by more than this part of itself.
SETTLED = 1e-4
#: Scores that are sent to every executor in each round at most; there are dozens of rounds.
SENT_EACH_ROUND = 100_000


def address_rank(tx: DataFrame, settled: float = SETTLED) -> DataFrame:
    """Every address's standing in the network of successful transfers.

    An address passes its score on to those it sends to, in proportion to the transfers;
    one that sends nothing passes it on to all. Transfers to oneself do not count. Repeated
    transfers are summed up once, so a round joins and sums distinct pairs of addresses, in
    parts before the shuffle: a hub's income never meets in one task row by row. The pairs
    stay dealt by sender, so that a round moves scores to them and not the pairs. Rounds
    are written to the shared folder. Without transfers there are no rows.
    """
    parts = int(tx.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pairs = stored(tx.where("success and to_address is not null and from_address != to_address")
                   .groupBy(F.col("from_address").alias("sender"), F.col("to_address").alias("address"))
                   .agg(F.count(F.lit(1)).alias("transfers")), "transfer-pairs")
    none = F.lit(0).cast("bigint")
    sides = F.array(F.struct(F.col("sender").alias("address"), F.col("transfers").alias("sent"), none.alias("received")),
                    F.struct("address", none.alias("sent"), F.col("transfers").alias("received")))
    nodes = stored(pairs.select(F.inline(sides)).groupBy("address").agg(
        F.sum("sent").alias("transfers_out"), F.sum("received").alias("transfers_in")), "addresses")
    count = nodes.count()
    senders = nodes.where("transfers_out > 0").select(F.col("address").alias("sender"), "transfers_out")
    links = (pairs.join(broadcast_if_small(senders), "sender")
             .select("sender", "address", (F.col("transfers") / F.col("transfers_out")).alias("share"))
             .repartition(parts, "sender").persist())
    ranked = nodes.withColumns({"score": F.lit(1 / max(count, 1)), "change": F.lit(1.0)})
    while True:
        change, idle = ranked.agg(F.max(F.abs("change") / F.col("score")),
                                  F.sum(F.when(F.col("transfers_out") == 0, F.col("score")).otherwise(0.0))).first()
        if change is None or change <= settled:
            links.unpersist()
            return ranked.select(to_hex(F.col("address")).alias("address_hex"), "score", "transfers_out", "transfers_in")
        giving = ranked.where("transfers_out > 0").select(F.col("address").alias("sender"), "score")
        income = (links.join(broadcast_if_small(giving, SENT_EACH_ROUND), "sender").groupBy("address")
                  .agg(F.sum(F.col("share") * F.col("score")).alias("income")))
        score = (1 - PASSED_ON) / count + PASSED_ON * (F.coalesce("income", F.lit(0.0)) + idle / count)
        ranked = stored(ranked.join(income, "address", "left").select(
            "address", "transfers_out", "transfers_in", score.alias("score"), (score - F.col("score")).alias("change")), "scores")
