"""Hard negatives: rows of other labels that score almost as high as an anchor's true neighbours.

Scores are inner products of whole-number vectors. Most pairs are never scored.
Vectors are rotated at random and kept as one-bit codes: the signs of the
rotated vector, then the signs of what the first code leaves over, and so on,
each with its alignment (how far the vector reaches along its code) and, last,
the length of what no code covers. Counting equal bits gives an estimate of two
vectors' inner product, and the Cauchy-Schwarz inequality says how far the parts
left over can move it. A pair is scored only if that interval reaches into what
is still looked for, so the results are those of scoring every pair.

Anchors come in blocks of bounded size that are sent to all tasks; each task
holds its rows against a block and returns the best few per anchor. A block and
the whole table make one job, whose rows Spark deals over the tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobtide.llm.common import written
from jobtide.llm.vectors import fixed_point, matrices
from jobtide.session import Scratch

LEVELS = 5
ANCHORS_A_BLOCK = 4096
#: Pairs that a task estimates at once.
PAIRS_A_STEP = 1 << 19
LOWEST, HIGHEST = np.iinfo(np.int64).min, np.iinfo(np.int64).max


@dataclass
class Codes:
    """One-bit codes of some vectors: ``bits`` per row, level and word, ``reach`` per row and level."""

    bits: np.ndarray
    reach: np.ndarray
    covered: np.ndarray
    left: np.ndarray

    def of(self, rows) -> Codes:
        return Codes(self.bits[rows], self.reach[rows], self.covered[rows], self.left[rows])


def rotation(d: int, seed: int = 42) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(seed).standard_normal((d, d)))[0]


def encode(vectors: np.ndarray, turn: np.ndarray) -> Codes:
    rest = vectors @ turn
    whole, d = rest.copy(), rest.shape[1]
    words = -(-d // 64)
    bits, reach = np.zeros((len(rest), LEVELS, words * 8), np.uint8), np.empty((len(rest), LEVELS), np.float32)
    for level in range(LEVELS):
        up = rest >= 0
        bits[:, level, :-(-d // 8)] = np.packbits(up, axis=1)
        reach[:, level] = np.abs(rest).mean(axis=1)
        rest -= np.where(up, 1, -1) * reach[:, level, None]
    return Codes(bits.view(np.uint64), reach, np.linalg.norm(whole - rest, axis=1), np.linalg.norm(rest, axis=1))


def intervals(a: Codes, b: Codes, d: int) -> tuple[np.ndarray, np.ndarray]:
    """Lowest and highest possible inner product of each pair of two sets of vectors."""
    estimate = np.zeros((len(a.reach), len(b.reach)), np.float32)
    for i in range(LEVELS):
        for j in range(LEVELS):
            differing = np.bitwise_count(a.bits[:, None, i] ^ b.bits[None, :, j])
            unlike = differing[..., 0] if differing.shape[2] == 1 else differing.sum(axis=2, dtype=np.int32)
            estimate += a.reach[:, i, None] * (b.reach[None, :, j] * (d - 2 * unlike.astype(np.float32)))
    far = a.covered[:, None] * b.left + a.left[:, None] * (b.covered + b.left)
    far += 1 + 1e-5 * (a.covered + a.left)[:, None] * (b.covered + b.left)  # room for rounding
    return estimate - far, estimate + far


def first_of(group: np.ndarray, score: np.ndarray, row: np.ndarray, k: int) -> np.ndarray:
    """Places of the first ``k`` entries of each group, higher scores and then smaller rows first."""
    order = np.lexsort((row, -score, group))
    g = group[order]
    starts = np.flatnonzero(np.concatenate([[True], g[1:] != g[:-1]]))
    place = np.arange(len(g)) - np.repeat(starts, np.diff(np.append(starts, len(g))))
    return order[place < k]


def search(rows: DataFrame, anchors: dict[str, np.ndarray], lows: np.ndarray, highs: np.ndarray,
           same_label: bool, k: int) -> DataFrame:
    """``anchor, target, id, score``: per anchor and target the ``k`` best rows between a low and a high score.

    ``lows`` and ``highs`` have a row per anchor and a column per target. Only
    rows of the anchor's label count, or only those of other labels. Each task
    returns its own best, of which the caller takes the best.
    """
    d, targets = anchors["vector"].shape[1], lows.shape[1]
    turn = rotation(d)
    vectors, labels, ids = anchors["vector"], anchors["label"], anchors["id"]
    step = max(1, PAIRS_A_STEP // len(ids))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, floor = encode(vectors.astype(float), turn), lows.copy()
        group, score, row = (np.empty(0, np.int64) for _ in range(3))
        for batch in batches:
            row_ids, row_labels = batch["id"].to_numpy(), batch["label"].to_numpy()
            for first, block in matrices(batch, most=step):
                codes = encode(block.astype(float), turn)
                block_ids, block_labels = row_ids[first:first + len(block)], row_labels[first:first + len(block)]
                for label in np.unique(labels):
                    a = np.flatnonzero(labels == label)
                    b = np.flatnonzero((block_labels == label) == same_label)
                    low, high = intervals(own.of(a), codes.of(b), d)
                    wanted = np.zeros(low.shape, bool)
                    for t in range(targets):
                        wanted |= (high >= floor[a, t, None]) & (low <= highs[a, t, None])
                    x, y = np.nonzero(wanted)
                    x, y = a[x], b[y]
                    scores = np.concatenate([np.einsum("ij,ij->i", vectors[x[i:i + 8192]], block[y[i:i + 8192]])
                                             for i in range(0, len(x), 8192)] or [np.empty(0, np.int64)])
                    for t in range(targets):
                        hit = (scores >= floor[x, t]) & (scores <= highs[x, t]) & (ids[x] != block_ids[y])
                        group = np.concatenate([group, x[hit] * targets + t])
                        score, row = np.concatenate([score, scores[hit]]), np.concatenate([row, block_ids[y[hit]]])
                best = first_of(group, score, row, k)
                group, score, row = group[best], score[best], row[best]
                full = np.flatnonzero(np.bincount(group, minlength=1)[group] == k)
                worst = np.full(len(ids) * targets, LOWEST)
                worst[group[full]] = score[full]  # a group's last entry stays
                floor = np.maximum(floor, worst.reshape(-1, targets))
        yield pa.RecordBatch.from_arrays([pa.array(ids[group // targets]), pa.array(group % targets), pa.array(row), pa.array(score)],
                                         ["anchor", "target", "id", "score"])

    return rows.mapInArrow(run, "anchor bigint, target bigint, id bigint, score bigint")


def ranked(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("anchor", "target").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(df: DataFrame, anchor: Column, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                   scale: int = 256, positives: int = 5, negatives: int = 5, least_percent: int = 80) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    Anchors are the rows where ``anchor`` (a condition on ``id``) holds. An
    anchor's positives are its best ``positives`` other rows of the same label;
    for each, the best ``negatives`` rows of other labels follow that score at most
    as high as the positive and at least ``least_percent`` of it. Equal scores go by
    the smaller id. Ids and labels are whole numbers. ``vectors.fixed_point`` says
    which rows take part. A positive without such negatives has no row.
    """
    spark = df.sparkSession
    scratch = Scratch(spark, "hard-negatives")
    rows = written(fixed_point(df, id_col, vector_col, scale, label_col=label_col)
                   .withColumns({"id": F.col("id").cast("long"), "label": F.col("label").cast("long")}), scratch, "rows")
    queries = rows.where(anchor)
    blocks = -(-queries.count() // ANCHORS_A_BLOCK)
    out = spark.createDataFrame([], "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, "
                                    "positive_score bigint, negative_score bigint")
    for i in range(blocks):
        block = queries.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == i).orderBy("id").toArrow()
        if not block.num_rows:
            continue
        held = {"id": block["id"].to_numpy(), "label": block["label"].to_numpy(),
                "vector": np.stack(block["vector"].to_numpy())}
        anyhow = np.full((len(held["id"]), 1), LOWEST)
        true = written(ranked(search(rows, held, anyhow, np.full_like(anyhow, HIGHEST), True, positives), positives)
                       .select("anchor", (F.col("rank") - 1).cast("long").alias("target"),
                               F.col("id").alias("positive_id"), F.col("score").alias("positive_score")), scratch, f"positives-{i}")
        high = np.full((len(held["id"]), positives), LOWEST)
        limits = true.toArrow()
        high[np.searchsorted(held["id"], limits["anchor"].to_numpy()), limits["target"].to_numpy()] = limits["positive_score"].to_numpy()
        low = np.where(high >= 0, -(-high * least_percent // 100), HIGHEST)
        false = ranked(search(rows, held, low, high, False, negatives), negatives).join(F.broadcast(true), ["anchor", "target"])
        out = out.unionByName(written(false.select(
            F.col("anchor").alias("anchor_id"), "positive_id", "rank", F.col("id").alias("negative_id"),
            "positive_score", F.col("score").alias("negative_score")), scratch, f"negatives-{i}"))
    return out
