"""Mixing sources to target weights by temperature.

A source's weight is its share of all tokens raised to an exponent between 0
(all sources alike) and 1 (as found). The exponent is narrowed down until the
weights meet a target entropy or a limit on how often a small source is repeated
against a large one. The weights are then realised as passes over a fixed random
order of each source, cut into blocks that each hold every source at its weight.
"""

from __future__ import annotations

from math import log

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKETS = 4096
TRIED_AT_ONCE = 16


def find_exponent(shares: DataFrame, most_repeats: float | None = None, entropy: float | None = None) -> float:
    """The flattest exponent that keeps to ``most_repeats``, or the steepest one that reaches ``entropy`` (in nats).

    ``shares`` has one positive ``share`` per source. Both measures change in one
    direction only with the exponent, so the interval that holds the answer is cut
    again and again, into several parts for each pass over the sources.
    """
    if (most_repeats is None) == (entropy is None):
        raise ValueError("name either most_repeats or entropy")

    def meets(total: float, plain: float, widest: float, narrowest: float) -> bool:
        if entropy is not None:
            return log(total) - plain / total >= entropy
        return widest / narrowest <= most_repeats

    low, high = 0.0, 1.0
    while high - low > 1e-6:
        tried = [low + (high - low) * i / TRIED_AT_ONCE for i in range(TRIED_AT_ONCE + 1)]
        measures = []
        for exponent in tried:
            weight, repeats = F.pow("share", F.lit(exponent)), F.pow("share", F.lit(exponent - 1))
            measures += [F.sum(weight), F.sum(weight * F.log(weight)), F.max(repeats), F.min(repeats)]
        found = list(shares.agg(*[m.alias(f"m{i}") for i, m in enumerate(measures)]).first())
        if found[0] is None:
            return 1.0
        fit = [meets(*found[4 * i : 4 * i + 4]) for i in range(len(tried))]
        if entropy is None:
            if fit[0]:
                return low
            at = fit.index(True) if True in fit else TRIED_AT_ONCE
            low, high = tried[at - 1], tried[at]
        else:
            if fit[-1]:
                return high
            at = fit.index(False) if False in fit else 1
            low, high = tried[max(at - 1, 0)], tried[max(at, 1)]
    return high if entropy is None else low


def mix_sources(
    docs: DataFrame,
    most_repeats: float | None = 2.0,
    entropy: float | None = None,
    budget: float | None = None,
    blocks: int = 16,
    seed: int = 0,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> DataFrame:
    """All columns of ``docs``, once for each time a document is used, with ``epoch``, ``block`` and ``block_order``.

    Tokens are counted as words. ``budget`` is the number of tokens to give out;
    by default it is the least with which every source is used whole once, so
    nothing is lost and smaller sources are repeated. A smaller budget leaves out
    the end of a source's random order. Sorting by ``block`` and ``block_order``
    gives the mixed sequence. A NULL source is a source of its own; texts without
    words cost nothing and follow their source's passes. Columns of the input
    named like the added ones are replaced.
    """
    docs = docs.drop("epoch", "block", "block_order")
    marked = docs.withColumns({
        "_tokens": F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long"),
        "_order": F.xxhash64(F.lit(seed), key, text),
        "_source": F.xxhash64(F.col(source).isNull(), source),
    }).withColumn("_bucket", F.pmod(F.col("_order"), F.lit(BUCKETS)))
    buckets = marked.groupBy("_source", "_bucket").agg(F.sum("_tokens").alias("_held")).checkpoint()
    totals = buckets.groupBy("_source").agg(F.sum("_held").alias("_total")).checkpoint()
    everything = totals.agg(F.sum("_total")).first()[0] or 1
    shares = totals.where("_total > 0").withColumn("share", F.col("_total") / F.lit(everything))
    exponent = find_exponent(shares, None if entropy is not None else most_repeats, entropy)
    weights = shares.withColumn("_weight", F.pow("share", F.lit(exponent)))
    sums = weights.agg(F.sum("_weight"), F.max(F.col("_total") / F.col("_weight"))).first()
    given = budget / sums[0] if budget is not None and sums[0] else sums[1] or 1.0
    quotas = totals.join(weights.select("_source", (F.col("_weight") * given).alias("_quota")), "_source", "left")
    before = Window.partitionBy("_source").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = buckets.withColumn("_start", F.coalesce(F.sum("_held").over(before), F.lit(0))).join(quotas, "_source")
    running = Window.partitionBy("_source", "_bucket").orderBy("_order", key).rowsBetween(Window.unboundedPreceding, 0)
    passes = F.coalesce(F.col("_quota") / F.col("_total"), F.lit(1.0)) + 1e-9
    return (
        marked.join(starts.drop("_held"), ["_source", "_bucket"])
        .withColumn("_end", F.col("_start") + F.sum("_tokens").over(running))
        .withColumn("_whole", F.floor(passes).cast("int"))
        .withColumn("_used", F.col("_whole") + (F.col("_end") <= (passes - F.col("_whole")) * F.col("_total")).cast("int"))
        .where("_used > 0")
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.col("_used") - 1)))
        .withColumn("_at", F.coalesce((F.col("epoch") * F.col("_total") + F.col("_end") - F.col("_tokens")) / F.col("_quota"), F.lit(0.0)))
        .withColumn("block", F.least(F.floor(F.col("_at") * blocks), F.lit(blocks - 1)).cast("int"))
        .withColumn("block_order", F.xxhash64("_order", "epoch"))
        .select(*docs.columns, "epoch", "block", "block_order")
    )
