"""Which urls to crawl or keep: listed rules first, a learned verdict for the rest.

A rule is a host with a path prefix. It holds for the host and its subdomains; of
several that fit, the longest decides. Urls that a rule decides are labelled examples.
Gradient-boosted trees learn from a bounded sample of them, each url once, what blocked
urls look like: length, depth, shares of digits and entropy of the url, its parameters,
and how often urls under the same host suffixes are blocked, which is counted over all
labelled urls. They decide all other urls.

Null urls and those without ``://`` have an empty host and path. If the rules decide
no url, or all alike, the rest gets that one verdict, else ``allow``. Repeated rows are
judged alike.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainlens.sources.scratch import stored

ALLOW, BLOCK = "allow", "block"
#: Labelled urls that the trees are fit on.
SAMPLE = 20_000
FEATURES = ["length", "depth", "labels", "digits", "entropy", "parameters", "hyphens", "suffix_1", "suffix_2"]
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def with_host_and_path(pages: DataFrame) -> DataFrame:
    """Adds host (A-Z in lower case) and path, without query and fragment."""
    at = F.locate("://", F.col("url"))
    rest = F.when(at > 0, F.expr("substring(url, locate('://', url) + 3)")).otherwise(F.lit(""))
    return pages.withColumns({
        "host": F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), _UPPER, _LOWER),
        "path": F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)})


def matching_rule(rules: dict[str, str]) -> Column:
    """The longest rule that fits host and path, else null. rules: verdicts by rule."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        host, slash, path = rule.partition("/")
        fits = (F.concat(F.lit("."), "host").endswith("." + host)) & F.col("path").startswith(slash + path)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def _entropy(text: Column) -> Column:
    """Bits per character."""
    size = F.length(text)

    def share(c: Column) -> Column:
        return (size - F.length(F.replace(text, c))) / size

    return F.coalesce(F.aggregate(F.array_distinct(F.split(text, "")), F.lit(0.0),
                                  lambda sum_, c: sum_ - F.when((c != "") & (share(c) > 0), share(c) * F.log2(share(c)))
                                  .otherwise(0.0)), F.lit(0.0))


def lexical_features(urls: DataFrame) -> DataFrame:
    """Adds what the trees see, but for the statistics of suffixes."""
    url = F.coalesce("url", F.lit(""))
    size = F.greatest(F.length(url), F.lit(1))
    return urls.withColumns({
        "length": F.length(url).cast("double"),
        "depth": F.size(F.filter(F.split("path", "/"), lambda p: p != "")).cast("double"),
        "labels": F.size(F.split("host", r"\.")).cast("double"),
        "digits": F.length(F.regexp_replace(url, "[^0-9]", "")) / size,
        "entropy": _entropy(url),
        "parameters": F.regexp_count(url, F.lit("[?&][^=&#]+=")).cast("double"),
        "hyphens": F.regexp_count("host", F.lit("[-_]")).cast("double"),
        "top_1": F.substring_index("host", ".", -1), "top_2": F.substring_index("host", ".", -2)})


@dataclass
class UrlModel:
    trees: GBTClassificationModel | None
    suffixes: dict[int, DataFrame]
    share: float
    verdict: str


def train(judged: DataFrame, rules: dict[str, str], sample: int = SAMPLE) -> UrlModel:
    """Learn from urls with a rule. judged: url, host, path and rule."""
    verdict = F.lit(0.0)
    for rule, decision in rules.items():
        verdict = F.when(F.col("rule") == rule, F.lit(float(decision == BLOCK))).otherwise(verdict)
    labelled = stored(judged.where("rule is not null").select("url", "host", "path", verdict.alias("label")).distinct(),
                      "labelled-urls")
    blocked, n = labelled.agg(F.coalesce(F.sum("label"), F.lit(0.0)), F.count(F.lit(1))).first()
    share = blocked / n if n else 0.0
    if not 0 < share < 1:
        return UrlModel(None, {}, share, BLOCK if n and share else ALLOW)
    spark = judged.sparkSession
    picked = labelled.orderBy(F.xxhash64("url"), "url").limit(sample).toArrow()
    rows = lexical_features(spark.createDataFrame(picked)).coalesce(1).cache()
    suffixes = {}
    for k in (1, 2):
        counts = stored(labelled.groupBy(F.substring_index("host", ".", -k).alias(f"top_{k}")).agg(
            F.sum("label").alias("bad"), F.count(F.lit(1)).alias("n")), f"suffixes-{k}")
        # A url's own label must not show in its suffix's statistic.
        rows = rows.join(counts, f"top_{k}").withColumn(
            f"suffix_{k}", (F.col("bad") - F.col("label") + share) / F.col("n")).drop("bad", "n")
        suffixes[k] = counts.select(f"top_{k}", ((F.col("bad") + share) / (F.col("n") + 1)).alias(f"suffix_{k}"))
    ready = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows).select("features", "label")
    trees = GBTClassifier(maxIter=15, maxDepth=4, seed=1, checkpointInterval=-1).fit(ready.coalesce(1))
    return UrlModel(trees, suffixes, share, ALLOW)


def judge_urls(pages: DataFrame, rules: dict[str, str], sample: int = SAMPLE) -> DataFrame:
    """page_id, host, path, rule and verdict of every page's url, and blocked_odds, the
    trees' estimate that a url is of the blocked kind (null without trees)."""
    judged = with_host_and_path(pages.select("page_id", "url")).withColumn("rule", matching_rule(rules))
    model = train(judged, rules, sample)
    decided = F.lit(None).cast("string")
    for rule, verdict in rules.items():
        decided = F.when(F.col("rule") == rule, F.lit(verdict)).otherwise(decided)
    if model.trees is None:
        return judged.select("page_id", "host", "path", "rule", F.coalesce(decided, F.lit(model.verdict)).alias("verdict"),
                             F.lit(None).cast("double").alias("blocked_odds"))
    rows = lexical_features(judged)
    for k, table in model.suffixes.items():
        rows = rows.join(table, f"top_{k}", "left").fillna(model.share, [f"suffix_{k}"])
    scored = model.trees.transform(VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows))
    learned = F.when(F.col("prediction") == 1.0, F.lit(BLOCK)).otherwise(F.lit(ALLOW))
    from pyspark.ml.functions import vector_to_array

    return scored.select("page_id", "host", "path", "rule", F.coalesce(decided, learned).alias("verdict"),
                         vector_to_array("probability")[1].alias("blocked_odds"))
