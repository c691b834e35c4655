"""Allow and block rules for hosts and paths, matched by a sorted sweep."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelmart.llm.staging import stage
from reelmart.llm.tables import keeps_columns

# Verdict, host and path of the production rules.
RULES = [("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"),
         ("allow", "com", "/fr/"), ("block", "com", "/de/")]

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with
    A-Z lower-cased; empty for null or without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def canonical_key(host: Column, path: Column) -> Column:
    """Host labels from the last to the first, a line feed, and the path. All
    urls of a host whose paths share a prefix lie side by side in key order."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("\n"), path)


def nested_rules(rules: Sequence[tuple[str, str, str]]) -> list[tuple[str, list[tuple[str, str, str]]]]:
    """Each rule's key with the stack of rules that are open where its interval
    starts: those whose keys are prefixes of it, itself on top."""
    keyed = sorted({(".".join(reversed(host.split("."))) + "\n" + path, host + path, verdict)
                    for verdict, host, path in rules}, key=lambda r: (r[0].encode(), r[2]))
    found, stack = [], []
    for rule in keyed:
        while stack and not rule[0].startswith(stack[-1][0]):
            stack.pop()
        stack.append(rule)
        found.append((rule[0], list(stack)))
    return found


@keeps_columns("url")
def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]], default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to rows with a ``url``.

    A rule (verdict, host, path prefix) fits its host and all subdomains; the
    longest one that fits decides, of equally long ones that with the longer
    host, else ``default``. Each distinct host and path is looked up once for
    every domain its host belongs to. These lookups and
    the rules are range-partitioned and sorted by key; in a sweep along the keys
    the rules open at a lookup are those on the stack of the last rule before
    it whose keys are prefixes of the lookup's. Rows keep their number; a null
    url has an empty host and path. Other columns stay (see ``keeps_columns``)."""
    spark = pages.sparkSession
    pages = pages.withColumns({"host": url_host(F.col("url")), "path": url_path(F.col("url"))})
    sites = pages.select("host", "path").distinct()
    labels = F.split("host", r"\.")
    domain = F.array_join(F.slice(labels, F.col("_from"), F.size(labels)), ".")
    lookups = (sites.withColumn("_from", F.explode(F.sequence(F.lit(1), F.size(labels))))
               .select("host", "path", canonical_key(domain, F.col("path")).alias("key")))
    stack = "stack array<struct<key string, rule string, verdict string>>"
    opened = spark.createDataFrame(nested_rules(rules), f"key string, {stack}")
    # Rules come before lookups with the same key.
    events = (lookups.withColumn("is_lookup", F.lit(True))
              .unionByName(opened.withColumn("is_lookup", F.lit(False)), allowMissingColumns=True))
    order = ["key", "is_lookup", "host"]
    laid = stage(events.repartitionByRange(*order).withColumn("part", F.spark_partition_id()), "url-sweep")
    # The sweep enters a partition with the last stack of those before it: one row for each partition.
    ends = laid.groupBy("part").agg(F.max(F.when(~F.col("is_lookup"), F.struct("key", "stack"))).alias("_end"))
    before = F.last("_end", ignorenulls=True).over(
        Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    entering = ends.select("part", before["stack"].alias("_entering"))
    sweep = F.last("stack", ignorenulls=True).over(
        Window.partitionBy("part").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow))
    fits = F.filter(F.coalesce("_last", "_entering"), lambda r: F.startswith(F.col("key"), r["key"]))
    swept = (laid.withColumn("_last", sweep).where("is_lookup").join(F.broadcast(entering), "part")
             .withColumn("_rule", F.try_element_at(fits, F.lit(-1))))
    length = F.struct(F.length("_rule.rule"), F.length(F.substring_index("_rule.key", "\n", 1)))
    best = (swept.where("_rule is not null").groupBy("host", "path")
            .agg(F.max_by("_rule", length).alias("_best")))
    return (pages.join(best, ["host", "path"], "left")
            .select(*[pages[c] for c in pages.columns], F.col("_best.rule").alias("rule"),
                    F.coalesce("_best.verdict", F.lit(default)).alias("verdict")))


def judge_urls_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every url of the ``pages`` table."""
    pages = spark.read.parquet(os.path.join(data_dir, "pages.parquet")).select("page_id", "url")
    return judge_urls(pages, RULES).drop("url")
