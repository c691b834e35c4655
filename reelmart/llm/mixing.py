"""Mixing sources to target weights by fitting documents to word budgets."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelmart.llm.staging import stage
from reelmart.llm.tables import keeps_columns, read_table
from reelmart.llm.text import count_words
from reelmart.operators.aggregates import with_position

# Documents of one source and length are ranked in so many separate groups,
# so that no common length gathers in one task.
GROUPS = 1024
# Words of each budget that are left for the exact fit.
FITTED_WORDS = 8192


def word_count(text: str) -> Column:
    """Number of words in a text column; 0 for null."""
    @F.arrow_udf("long")
    def words(texts: pa.Array) -> pa.Array:
        return pa.array(count_words(texts))

    return words(text)


def fit_budget(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each length to take so that their words come as
    close to ``budget`` as they can without exceeding it.

    All but the last few thousand words are shared out in proportion to the
    words of each length. A knapsack with bounded numbers of each length fills
    the rest."""
    order = np.argsort(-lengths)
    taken = np.zeros(len(lengths), np.int64)
    words = lengths * counts
    share = max(0, budget - FITTED_WORDS) / max(1, int(words.sum()))
    wanted, rest = 0.0, budget
    for i in order.tolist():
        wanted += share * words[i]
        if lengths[i]:
            taken[i] = min(counts[i], int(max(0.0, wanted - (budget - rest)) // lengths[i]))
            rest -= int(taken[i] * lengths[i])
    # Each entry says which item first made a sum possible; 0 is the empty sum.
    items, by = [(0, 0)], np.full(rest + 1, -1, np.int64)
    by[0] = 0
    for i in order[::-1].tolist():
        left, copies = int(min(counts[i] - taken[i], rest // max(1, lengths[i]))), 1
        while lengths[i] and left and by[rest] < 0:
            copies = min(copies, left)
            weight = copies * int(lengths[i])
            fresh = np.flatnonzero((by[:-weight] >= 0) & (by[weight:] < 0)) + weight
            by[fresh] = len(items)
            items.append((i, copies))
            left, copies = left - copies, copies * 2
    total = int(np.flatnonzero(by >= 0)[-1])
    while total:
        i, copies = items[by[total]]
        taken[i] += copies
        total -= copies * int(lengths[i])
    return taken


def source_targets(sources: DataFrame, weights: Sequence[int], max_repeats: int) -> DataFrame:
    """Add each source's ``target`` to rows of (source, source_size).

    Sources in code-point order, null last, weigh ``weights`` in turn. Together
    they get all words; none gets over ``max_repeats`` times its own, and what
    it can't take goes to the others by weight."""
    place = F.col("_place") % len(weights) + 1
    ranked = (with_position(sources, [F.col("source").asc_nulls_last()], "_place")
              .withColumn("_place", F.col("_place") - 1)
              .withColumn("_weight", F.element_at(F.array(*map(F.lit, weights)), place.cast("int"))))
    most = F.col("source_size") * max_repeats
    level, full = F.lit(0.0), -1
    value = 0.0
    while True:  # the set of full sources only grows
        level = F.col("_weight") * value
        row = ranked.agg(F.sum("source_size").alias("total"),
                         F.sum(F.when(level > most, 1).otherwise(0)).alias("full"),
                         F.sum(F.when(level > most, most).otherwise(0)).alias("stopped"),
                         F.sum(F.when(level > most, 0).otherwise(F.col("_weight"))).alias("open")).first()
        if not row.total or not row.open or row.full == full:
            break
        full, value = row.full, (row.total - row.stopped) / row.open
    return ranked.select("source", "source_size", F.least(level, most.cast("double")).alias("target"))


@keeps_columns("doc_id", "source", "size")
def mix_sources(docs: DataFrame, weights: Sequence[int] = (1, 2, 3), max_repeats: int = 3, seed: int = 0) -> DataFrame:
    """Say how often each document enters a mix of sources with target weights.

    ``docs`` needs ``doc_id``, ``source`` and ``size`` (words) and keeps its
    columns (see ``keeps_columns``). Added are ``source_size``, the source's ``target`` and ``copies``,
    from 0 to ``max_repeats``. A source with a target of 2.3 times its size
    takes all documents twice and fits a choice of them to the remaining 0.3.
    The same ``seed`` chooses the same documents. Empty documents count as
    taken with all others. Rows repeated under one id are documents of their
    own. A null source is one source."""
    key = ["_source", "_unnamed", "size"]
    docs = docs.withColumns({
        "_source": F.coalesce("source", F.lit("")), "_unnamed": F.col("source").isNull(),
        "_draw": F.xxhash64("doc_id", F.lit(seed)),
    }).withColumn("_group", F.pmod("_draw", F.lit(GROUPS)))
    groups = stage(docs.groupBy(*key, "_group").agg(F.count(F.lit(1)).alias("n")), "mix-lengths")
    lengths = groups.groupBy(*key).agg(F.sum("n").alias("n"))
    sources = (lengths.groupBy("_source", "_unnamed").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"))
               .select(F.when(~F.col("_unnamed"), F.col("_source")).alias("source"), "source_size"))
    targets = source_targets(sources, weights, max_repeats).select(
        F.coalesce("source", F.lit("")).alias("_source"), F.col("source").isNull().alias("_unnamed"),
        "source_size", "target")

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        size, target = int(rows.source_size.iloc[0]), float(rows.target.iloc[0])
        rows["whole"] = whole = int(target // size) if size else 1
        rows["extra"] = fit_budget(rows["size"].to_numpy(), rows["n"].to_numpy(), max(0, round(target) - whole * size))
        return rows[[*key, "source_size", "target", "n", "whole", "extra"]]

    # A source has few lengths: n of them take n * n / 2 words at least.
    plan = (lengths.join(targets, ["_source", "_unnamed"]).groupBy("_source", "_unnamed").applyInPandas(
        fit, "_source string, _unnamed boolean, size long, source_size long, target double, n long, whole long, "
             "extra long"))
    # A length's documents to take are dealt to its groups, which are in a fixed order.
    upto = F.sum("m").over(Window.partitionBy(*key).orderBy("_group"))
    share = lambda n: F.floor(F.col("extra").cast("decimal(19,0)") * n / F.col("n")).cast("long")
    groups = (groups.withColumnRenamed("n", "m").withColumn("_upto", upto).join(plan, key)
              .select(*key, "_group", "source_size", "target", "whole",
                      (share(F.col("_upto")) - share(F.col("_upto") - F.col("m"))).alias("_share")))
    rank = F.row_number().over(Window.partitionBy(*key, "_group").orderBy("_draw", "doc_id"))
    return (docs.withColumn("_rank", rank).join(groups, [*key, "_group"])
            .withColumn("copies", (F.col("whole") + (F.col("_rank") <= F.col("_share")).cast("long")))
            .drop("_source", "_unnamed", "_group", "_draw", "_rank", "_share", "whole"))


def repeat_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as ``mix_sources``
    says, with the columns of ``docs``."""
    sized = docs.select(F.struct(*docs.columns).alias("_row"), "doc_id", "source", word_count("text").alias("size"))
    return (mix_sources(sized, **options).where("copies > 0")
            .select("_row", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("_copy")).select("_row.*"))


def mix_sources_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix the whole ``documents`` table; ``taken`` is the words a document
    gives to the mix."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", word_count("text").alias("size"))
    mix = mix_sources(stage(docs, "mix-sizes"))
    return mix.select("doc_id", "source", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
