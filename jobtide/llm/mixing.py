"""Mixing sources to target weights by fitting each source's word budget exactly.

Documents are counted by exact length, so a source is described by a table of
lengths and not by its documents. A seeded, proportional choice of lengths
comes close to the budget; a bounded-knapsack dynamic program over the
documents left then closes the remaining gap to the word where it can. At last
each length gives as many documents as were chosen, in a seeded order.
"""

from __future__ import annotations


import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobtide.llm.common import written
from jobtide.session import Scratch

WORDS = r"[^\x20\x09-\x0D]+"
#: The largest gap, in words, that the dynamic program closes.
GAP = 1 << 16
#: Parts that a length's documents are dealt into by their seeded order.
PARTS = 4096


def word_count(text: Column) -> Column:
    """Words of a text, cut at ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORDS)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], budget_share: float, most: float) -> DataFrame:
    """``source, rank, source_size, target``: each source's share of the budget, one row per source.

    ``sizes`` has ``source, size``. The weights go to the sources in code point
    order (null last), repeating. No target exceeds ``most`` times the source's
    words; what a source can't take goes to the others by weight. With sources
    ordered by how early they fill up, the common level of the others is the
    highest that any count of filled sources gives.
    """
    by_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    ranked = (by_source.withColumn("rank", rank)
              .withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                                                 ((F.col("rank") - 1) % len(weights) + 1).cast("int")))
              .withColumn("cap", F.col("source_size") * F.lit(float(most))))
    order = Window.orderBy(F.col("cap") / F.col("weight"), "rank")
    everything = Window.partitionBy()
    level = ((F.sum("source_size").over(everything) * F.lit(float(budget_share))
              - F.coalesce(F.sum("cap").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
             / F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing)))
    return (ranked.withColumn("level", level).withColumn("level", F.max("level").over(everything))
            .select("source", "rank", "source_size",
                    F.least("cap", F.col("weight") * F.col("level")).alias("target")))


def fit(sizes: np.ndarray, counts: np.ndarray, budget: int, seed: int = 0) -> np.ndarray:
    """How many documents of each length to take so that their words come as near below the budget as found.

    ``sizes`` are distinct and positive, ``counts`` the documents of each.
    """
    taken = np.zeros(len(sizes), np.int64)
    total = int((sizes * counts).sum())
    if budget <= 0 or not total:
        return taken
    if budget >= total:
        return counts.copy()
    order = np.random.default_rng(seed).permutation(len(sizes))
    size, count = sizes[order], counts[order]
    # Aim half a gap low: the dynamic program needs documents of many lengths to choose from.
    share = max(0, budget - GAP // 2) / total
    got = np.diff(np.floor(np.cumsum(count * share)), prepend=0).astype(np.int64).clip(0, count)
    gap = budget - int((got * size).sum())
    for i in range(len(size)):
        if gap < 0:
            less = min(int(got[i]), -(gap // int(size[i])))
            got[i] -= less
            gap += less * int(size[i])
        elif gap > GAP:
            more = min(int(count[i] - got[i]), (gap - GAP) // int(size[i]) + 1, gap // int(size[i]))
            got[i] += more
            gap -= more * int(size[i])
    if 0 < gap <= GAP:
        got += _close(size, count - got, gap)
    taken[order] = got
    return taken


def _close(size: np.ndarray, left: np.ndarray, gap: int) -> np.ndarray:
    """Bounded knapsack: documents whose words add up to the largest sum within the gap."""
    reached = np.zeros(gap + 1, bool)
    reached[0] = True
    step = np.zeros(gap + 1, np.int64)
    steps: list[tuple[int, int]] = [(0, 0)]
    for i in np.flatnonzero((left > 0) & (size <= gap)):
        if reached[gap]:
            break
        rest, pack = min(int(left[i]), gap // int(size[i])), 1
        while rest:
            pack = min(pack, rest)
            words = pack * int(size[i])
            if words <= gap:
                new = np.flatnonzero(reached[:gap + 1 - words] & ~reached[words:]) + words
                reached[new] = True
                step[new] = len(steps)
                steps.append((int(i), pack))
            rest -= pack
            pack *= 2
    more = np.zeros(len(size), np.int64)
    at = int(np.flatnonzero(reached)[-1])
    while at:
        i, pack = steps[step[at]]
        more[i] += pack
        at -= pack * int(size[i])
    return more


def mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
        weights: tuple[float, ...] = (3, 1, 2), budget_share: float = 1.5, most: int = 2, seed: int = 0,
        row_col: str | None = None) -> DataFrame:
    """``id, size, source_size, target, copies``: how often the mix repeats each document, 0 to ``most`` times.

    ``row_col`` names a key of the rows that comes along as ``row``; it tells rows
    apart that share an id or have none, and does not affect the choice.

    Sizes are words. A null source is a source of its own. Documents without
    words are never taken. Reruns over the same rows agree; of repeated rows any
    may be the one taken. Other columns are ignored.
    """
    scratch = Scratch(docs.sparkSession, "mixing")
    key = ["row"] if row_col else []
    sized = written(docs.select(F.col(id_col).alias("id"), *[F.col(row_col).alias(k) for k in key], F.col(source_col).alias("source"),
                                word_count(F.col(text_col)).alias("size")), scratch, "sizes")
    targets = written(source_targets(sized.select("source", "size"), weights, budget_share, most), scratch, "targets")
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    rest = F.round(F.col("target") - whole * F.col("source_size")).cast("long")
    ranked = (sized.join(targets.withColumns({"whole": whole.cast("long"), "rest": rest}),
                         sized["source"].eqNullSafe(targets["source"]))
              .select("id", *key, "size", "rank", "source_size", "target", "whole", "rest",
                      F.xxhash64("id", F.lit(seed)).alias("draw"))
              .withColumn("part", F.shiftrightunsigned("draw", 52)))

    def choose(key: tuple, lengths: pd.DataFrame) -> pd.DataFrame:
        lengths = lengths.sort_values("size")  # rows of a group come in any order
        chosen = fit(lengths["size"].to_numpy(), lengths["n"].to_numpy(), int(lengths["rest"].iloc[0]), seed + int(key[0]))
        return pd.DataFrame({"rank": lengths["rank"], "size": lengths["size"], "chosen": chosen})

    parts = ranked.where("size > 0").groupBy("rank", "size", "rest", "part").agg(F.count(F.lit(1)).alias("n"))
    chosen = (parts.groupBy("rank", "size", "rest").agg(F.sum("n").alias("n"))
              .groupBy("rank").applyInPandas(choose, "rank int, size long, chosen long").where("chosen > 0"))
    before = F.coalesce(F.sum("n").over(Window.partitionBy("rank", "size").orderBy("part")
                                        .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    quota = (parts.withColumn("before", before).join(chosen, ["rank", "size"])
             .select("rank", "size", "part", "n", (F.col("chosen") - F.col("before")).alias("quota")).where("quota > 0"))
    drawn = ranked.join(quota, ["rank", "size", "part"], "left")
    split = "n > quota"
    place = F.row_number().over(Window.partitionBy("rank", "size", "part").orderBy("draw", "id", *key))
    columns = ["id", *key, "size", "source_size", "target", "whole"]
    sure = drawn.where(f"NOT coalesce({split}, false)").select(*columns, F.col("quota").isNotNull().alias("more"))
    partly = drawn.where(split).select(*columns, (place <= F.col("quota")).alias("more"))
    return (sure.unionByName(partly)
            .select("id", *key, "size", "source_size", "target",
                    F.when(F.col("size") > 0, F.col("whole") + F.col("more").cast("long")).otherwise(0).alias("copies")))
