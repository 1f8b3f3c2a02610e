"""Allow or block pages by their address: host rules first, mined associations for the rest.

A host rule such as ``block example.com/en/`` holds for the host and all its
subdomains where the path starts as the rule's does; the longest rule wins.

The number that ends a path is that of the document which the page shows, so
the quality labels of documents are labels of pages too.  FP-growth mines the
labelled pages, whatever host rules say of them, for combinations of tokens
(host parts, first folder, file type, query keys) that nearly always go with
bad documents.  Combinations that a shorter one makes superfluous are dropped.

An address meets a combination through an inverted index: each combination is
filed under its rarest token, so few are looked at for any address.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadstar.llm.tables import read_table, store

ALLOW, BLOCK = "allow", "block"
HOST_RULES = [(ALLOW, "com/"), (BLOCK, "example.com/en/"), (ALLOW, "www.example.com/en/"), (BLOCK, "net/es/"), (BLOCK, "net/fr/")]
MIN_SUPPORT, MIN_CONFIDENCE = 0.01, 0.95
MIN_PAGES = 5
"""Fewer labelled pages say nothing about others, however large their share."""
_LABEL = "verdict="


def _parts(url: Column) -> tuple[Column, Column]:
    """Host with A-Z lower-cased, and path; both empty without ``://``."""
    after = F.instr(url, "://") + 3
    rest = F.when(after > 3, url.substr(after, F.length(url)))
    host = F.translate(F.regexp_extract(rest, r"(?s)^([^/?#]*)", 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1), F.lit(""))


def apply_host_rules(pages: DataFrame, rules: list[tuple[str, str]]) -> DataFrame:
    """Add host, path, rule (null if none fits) and ruled (its verdict)."""
    host, path = _parts(F.col("url"))
    pages = pages.select("page_id", "url", host.alias("host"), path.alias("path"))

    def fits(rule: str) -> Column:
        domain, slash, start = rule.partition("/")
        return F.concat(F.lit("."), "host").endswith(f".{domain}") & F.col("path").startswith(slash + start)

    none = F.lit(None).cast("string")
    by_length = sorted(rules, key=lambda r: len(r[1]))
    choose = lambda value: reduce(lambda rest, r: F.when(fits(r[1]), value(r)).otherwise(rest), by_length, none)
    return pages.select("*", choose(lambda r: r[1]).alias("rule"), choose(lambda r: r[0]).alias("ruled"))


def _tokens() -> Column:
    """Distinct tokens of an address; numbers are left out, as they say nothing about other addresses."""
    folder = F.regexp_extract("path", r"^/([^/]+)/", 1)
    kind = F.regexp_extract("path", r"\.([A-Za-z]{1,5})$", 1)
    query = F.regexp_extract_all(F.coalesce("url", F.lit("")), F.lit(r"[?&]([^=&#]+)"), F.lit(1))
    named = [F.transform(F.split("host", r"\."), lambda t: F.concat(F.lit("host:"), t)), F.array(F.concat(F.lit("folder:"), folder), F.concat(F.lit("type:"), kind)), F.transform(query, lambda t: F.concat(F.lit("query:"), t))]
    return F.array_distinct(F.filter(F.concat(*named), lambda t: ~t.rlike(r":[0-9]*$")))


def label_pages(pages: DataFrame, labels: DataFrame) -> DataFrame:
    """(tokens, label) of the pages that show a labelled document.

    ``pages`` has path and tokens.  A document is bad if any of its labels
    says low quality or toxic; labels that say neither yes nor no don't count.
    """
    bad = F.coalesce(F.col("quality") == 0, F.lit(False)) | F.coalesce(F.col("toxic") == 1, F.lit(False))
    known = labels.where("quality is not null or toxic is not null").groupBy(F.col("doc_id").cast("long").alias("document")).agg(F.max(bad).alias("bad"))
    number = F.regexp_extract("path", r"/([0-9]+)(?:\.[A-Za-z]+)?/?$", 1).try_cast("long")
    shown = pages.select("tokens", number.alias("document")).where("document is not null")
    return shown.join(known, "document").select("tokens", F.when(F.col("bad"), BLOCK).otherwise(ALLOW).alias("label"))


def mine_block_rules(labelled: DataFrame, min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """(tokens, anchor, confidence) of combinations that go with a block.

    ``labelled`` has tokens and label.  Without labelled rows there are none.
    """
    baskets = store(labelled.select(F.concat("tokens", F.array(F.concat(F.lit(_LABEL), "label"))).alias("items")), "labelled-pages")
    support = min(1.0, max(min_support, MIN_PAGES / max(1, baskets.count())))
    mined = FPGrowth(itemsCol="items", minSupport=support, minConfidence=min_confidence).fit(baskets)
    rules = mined.associationRules.where(F.col("consequent")[0] == _LABEL + BLOCK).select(F.sort_array("antecedent").alias("tokens"), "confidence")
    rules = store(rules, "mined-rules")
    # A rule falls if leaving out one or more of its tokens gives another rule.
    shorter = rules.select(F.col("tokens").alias("part"))
    parts = rules.select("tokens", F.explode("tokens").alias("token")).join(shorter.withColumn("token", F.col("part")[0]), "token")
    superfluous = parts.where((F.size("part") < F.size("tokens")) & (F.size(F.array_except("part", "tokens")) == 0)).select("tokens").distinct()
    rules = rules.join(superfluous, "tokens", "left_anti")
    counts = mined.freqItemsets.where(F.size("items") == 1).select(F.col("items")[0].alias("token"), "freq")
    anchors = rules.select("tokens", "confidence", F.explode("tokens").alias("token")).join(counts, "token").groupBy("tokens", "confidence").agg(F.min_by("token", F.struct("freq", "token")).alias("anchor"))
    return store(anchors, "block-rules")


def judge_pages(pages: DataFrame, labels: DataFrame, rules: list[tuple[str, str]] = HOST_RULES, min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """(page_id, host, path, rule, verdict, confidence) for every page.

    ``labels`` has doc_id, quality (0 is bad) and toxic (1 is bad).
    ``confidence`` is that of the mined combination that blocks a page, else
    null.  A page that no rule and no combination reaches is allowed, as is
    one whose address is null or has no ``://``.
    """
    ruled = apply_host_rules(pages, rules).withColumn("tokens", _tokens())
    mined = mine_block_rules(label_pages(ruled, labels), min_support, min_confidence).withColumnRenamed("tokens", "wanted")
    open_pages = ruled.where("rule is null").select("page_id", "tokens", F.explode("tokens").alias("anchor"))
    blocked = open_pages.join(mined, "anchor").where(F.size(F.array_except("wanted", "tokens")) == 0).groupBy("page_id").agg(F.max("confidence").alias("confidence"))
    verdict = F.coalesce("ruled", F.when(F.col("confidence").isNotNull(), BLOCK).otherwise(ALLOW))
    return ruled.join(blocked, "page_id", "left").select("page_id", "host", "path", "rule", verdict.alias("verdict"), F.when(F.col("rule").isNull(), F.col("confidence")).alias("confidence"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block for every address of ``pages``."""
    return judge_pages(read_table(spark, folder, "pages"), read_table(spark, folder, "labels"))
