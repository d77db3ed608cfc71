"""Language-model scores from a subword lattice.

A word is drawn piece by piece from a subword vocabulary. Its probability sums
over all ways to cut it into pieces, not only the best one. Pieces never reach
over a word's start, so each distinct word of the corpus is solved once, by a
forward recursion in log space over its lattice of pieces.

The pieces come from an existing vocabulary, whose scores are the starting
weights; expected piece counts over all distinct training words refit them. A
word that the training texts hold is also a piece of its own: absolute
discounting takes a little from each such word and leaves it to the lattice.
Words are counted for each group of texts (languages, say), and a text's
probability sums over the groups it may belong to.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobtide.llm.common import written
from jobtide.session import Scratch

#: Words with at least this share of all tokens are scored in the scan; there are 1 / share of them at most.
FREQUENT = 5e-6
FREQUENT_BYTES = 100
#: Rounds of refitting, and the count that each piece has beside its expected one.
ROUNDS = 3
PRIOR = 0.01
CHUNK = 1_000_000
LN10 = float(np.log(10))


class Lattice:
    """Pieces with log weights, and the sums over all ways to build words from them."""

    def __init__(self, pieces: list[bytes], weights: np.ndarray):
        self.weights = weights
        paths: dict[tuple[int, int], int] = {}
        ends = {}
        for i, piece in enumerate(pieces):
            node = 0
            for byte in piece:
                node = paths.setdefault((node, byte), len(paths) + 1)
            ends[node] = i
        self.next = np.zeros((len(paths) + 1, 256), np.int32)
        for (node, byte), to in paths.items():
            self.next[node, byte] = to
        self.piece = np.full(len(paths) + 1, -1, np.int32)
        self.piece[list(ends)] = list(ends.values())

    def _edges(self, words: list[bytes]) -> tuple[np.ndarray, ...]:
        """Start, end and piece of every piece found in the words, and the words' first and last boundaries.

        Boundaries are numbered through all words. Edges are ordered by their end's place in its word.
        """
        size = np.fromiter(map(len, words), np.int64, len(words)) + 1
        text = np.frombuffer(b" " + b" ".join(words), np.uint8)
        last = np.cumsum(size)
        word = np.repeat(np.arange(len(words)), size)
        at, node, length = np.arange(len(text)), self.next[0, text], 1
        found = []
        while len(at):
            piece = self.piece[node]
            hit = piece >= 0
            start = at[hit] + word[at[hit]]
            found.append((start, start + length, piece[hit]))
            more = (node > 0) & (at + length < last[word[at]])
            at, node = at[more], node[more]
            node = self.next[node, text[at + length]]
            at, node, length = at[node > 0], node[node > 0], length + 1
        start, end, piece = map(np.concatenate, zip(*found, strict=True))
        first = last - size + np.arange(len(words))
        place = end - np.repeat(first, size + 1)[end]
        order = np.lexsort((end, place))
        cuts = np.flatnonzero(np.diff(place[order], prepend=-1, append=-1))
        return start[order], end[order], piece[order], cuts, first, last + np.arange(len(words))

    def solve(self, words: list[bytes], counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray | None]:
        """Log probability of each word; with ``counts``, also the expected number of each piece in them."""
        start, end, piece, cuts, first, last = self._edges(words)
        total = np.full(int(last[-1]) + 1, -np.inf)
        total[first] = 0
        value = self.weights[piece]
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            value[a:b] += total[start[a:b]]
            group = np.flatnonzero(np.diff(end[a:b], prepend=-1))
            size = np.diff(np.r_[group, b - a])
            most = np.maximum.reduceat(value[a:b], group)
            summed = np.add.reduceat(np.exp(value[a:b] - np.repeat(most, size)), group)
            total[end[a:b][group]] = most + np.log(summed)
        if counts is None:
            return total[last], None
        share = np.exp(value - total[end])
        reach = np.zeros(len(total))
        reach[last] = counts
        for a, b in zip(cuts[-2::-1], cuts[:0:-1], strict=True):
            share[a:b] *= reach[end[a:b]]
            reach[start[a:b]] += share[a:b]
        return total[last], np.bincount(piece, share, len(self.weights))


def vocabulary(model_file: str) -> tuple[list[bytes], np.ndarray]:
    """Pieces and starting log weights of a sentencepiece vocabulary; every single byte is a piece.

    Scores that are log probabilities are kept; the negative ranks of merge
    vocabularies become weights that fall with the rank.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    held = {bytes([b]): -20.0 for b in range(256)}
    scores = {model.id_to_piece(i).replace("▁", " ").encode(): model.get_score(i) for i in range(model.get_piece_size())
              if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))}
    ranks = min(scores.values()) < -1000
    for piece, score in scores.items():
        if b" " not in piece[1:]:
            held[piece] = -float(np.log(2 - min(score, 0))) if ranks else score
    weights = np.array(list(held.values()))
    return list(held), weights - np.logaddexp.reduce(weights)


def _word_counts(texts: DataFrame, groups: int) -> DataFrame:
    """``word, n, c0, c1, ...``: occurrences in all texts and in each group's training texts.

    The empty word stands for a text's end.
    """
    names = ["word", "n", *[f"c{i}" for i in range(groups)]]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(seen: Counter, learnt: list[Counter]) -> pa.RecordBatch:
            counts = [list(seen.values()), *[[c[w] for w in seen] for c in learnt]]
            return pa.RecordBatch.from_arrays([pa.array(list(seen), pa.binary()), *[pa.array(c, pa.int64()) for c in counts]],
                                              names)

        for batch in batches:
            seen, learnt = Counter(), [Counter() for _ in range(groups)]
            for text, group in zip(batch.column("text"), batch.column("group").to_pylist(), strict=True):
                words = [*text.as_py().lower().split(), b""]
                seen.update(words)
                if group is not None:
                    learnt[group].update(words)
                if len(seen) > 400_000:
                    yield rows(seen, learnt)
                    seen, learnt = Counter(), [Counter() for _ in range(groups)]
            yield rows(seen, learnt)

    schema = "word binary, " + ", ".join(f"{c} bigint" for c in names[1:])
    return texts.select("group", "text").mapInArrow(run, schema).groupBy("word").agg(*[F.sum(c).alias(c) for c in names[1:]])


def _pieces_of(words: list[bytes]) -> Iterator[slice]:
    """Slices of a list of words, of about ``CHUNK`` bytes each."""
    first, held = 0, 0
    for i, word in enumerate(words):
        held += len(word) + 1
        if held > CHUNK:
            yield slice(first, i + 1)
            first, held = i + 1, 0
    if first < len(words):
        yield slice(first, len(words))


def fit(words: DataFrame, pieces: list[bytes], weights: np.ndarray, rounds: int = ROUNDS) -> np.ndarray:
    """Log weights of the pieces after counting the pieces expected in all of ``word``, once a round."""
    spark = words.sparkSession
    for _ in range(rounds):
        shared = spark.sparkContext.broadcast((pieces, weights))

        def expect(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            lattice, total = Lattice(*shared.value), np.zeros(len(shared.value[0]))
            for batch in batches:
                found = batch.column(0).to_pylist()
                for part in _pieces_of(found):
                    total += lattice.solve(found[part], np.ones(part.stop - part.start))[1]
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["piece", "n"])

        counts = np.full(len(pieces), PRIOR)
        for piece, n in words.mapInArrow(expect, "piece bigint, n double").groupBy("piece").agg(F.sum("n")).collect():
            counts[piece] += n
        weights = np.log(counts / counts.sum())
    return weights


def word_scores(counts: np.ndarray, lattice: np.ndarray, discount: float, tokens: np.ndarray, kinds: np.ndarray) -> np.ndarray:
    """Log probability of words in each group.

    ``counts`` has a row per word and a column per group; ``tokens`` and
    ``kinds`` count all and distinct tokens of each group, then of all groups
    together. What discounting takes from a group's words goes to the words of
    all groups, and what it takes from those to the lattice. ``lattice`` has log
    probabilities, as those of long words are too small for plain numbers.
    """
    def discounted(c: np.ndarray, i: int, rest: np.ndarray) -> np.ndarray:
        with np.errstate(divide="ignore"):
            held = np.log(np.maximum(c - discount, 0))
        return np.logaddexp(held, np.log(discount * kinds[i] + 0.5) + rest) - np.log(tokens[i] + 0.5)

    everywhere = discounted(counts.sum(axis=1), -1, lattice)
    return np.stack([discounted(counts[:, i], i, everywhere) for i in range(counts.shape[1])], axis=1)


def score(docs: DataFrame, model_file: str, trained: Column, group: Column | None = None, id_col: str = "doc_id",
          text_col: str = "text", most_groups: int = 8) -> DataFrame:
    """``id, trained, n_tokens, n_known, train_tokens, base_score, score`` for every row.

    ``trained`` marks the rows to learn from and ``group`` their group; the
    groups beyond the ``most_groups`` largest, and null, are one. Only training
    rows' groups are looked at. A-Z are lower-cased; tokens are
    the words between ASCII white space and one end per text. ``score`` is the
    model's log10 probability of the text, ``base_score`` that of single words
    with one added to every count. Null and empty texts are just an end. Other
    columns are ignored, repeated rows each get a row. ``model_file`` is read on
    the driver; what is sent to the workers is bounded by its size and by
    ``FREQUENT``.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "subword-lattice")
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(trained, F.lit(False)).alias("trained"),
                        (F.lit(None) if group is None else group).cast("string").alias("name"),
                        F.coalesce(F.col(text_col).cast("string"), F.lit("")).cast("binary").alias("text"))
    sizes = (texts.where("trained").groupBy("name").agg(F.count(F.lit(1)).alias("n"))
             .orderBy(F.col("name").isNull(), F.col("n").desc(), "name").limit(most_groups).collect())
    known = [r["name"] for r in sizes if r["name"] is not None]
    number = F.lit(len(known))
    for i, name in enumerate(known):
        number = F.when(F.col("name") == name, i).otherwise(number)
    groups = [f"c{i}" for i in range(len(known) + 1)]
    words = written(_word_counts(texts.withColumn("group", F.when(F.col("trained"), number)), len(groups)), scratch, "words")
    total = sum((F.col(c) for c in groups), F.lit(0))
    is_end = F.col("word") == F.lit(b"")
    stats = words.withColumn("c", total).agg(
        F.coalesce(F.sum("n"), F.lit(0)), F.count(F.when(total == 1, 1)), F.count(F.when(total == 2, 1)),
        *[f for c in [*groups, "c"] for f in (F.coalesce(F.sum(c), F.lit(0)), F.count(F.when(F.col(c) > 0, 1)),
                                              F.coalesce(F.sum(F.when(is_end, F.col(c))), F.lit(0)))]).first()
    seen, once, twice, *rest = stats
    tokens, kinds, ends = (np.array(rest[i::3], float) for i in range(3))
    discount = (once + 1) / (once + 2 * twice + 2)
    prior = np.log((ends[:-1] + 1e-3) / (ends[:-1] + 1e-3).sum())

    pieces, weights = vocabulary(model_file)
    weights = fit(words.where((total > 0) & ~is_end).select("word"), pieces, weights)
    shared = spark.sparkContext.broadcast((pieces, weights))

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = Lattice(*shared.value)
        for batch in batches:
            found = batch.column("word").to_pylist()
            # Half of what the lattice gets is for the end, which no piece spells.
            solved = np.concatenate([lattice.solve(found[part])[0] for part in _pieces_of(found)] or [np.zeros(0)])
            solved = np.where([w == b"" for w in found], 0, solved) + np.log(0.5)
            counts = np.stack([batch.column(c).to_numpy() for c in groups], axis=1)
            values = word_scores(counts, solved, discount, tokens, kinds)
            c = counts.sum(axis=1)
            yield pa.RecordBatch.from_arrays(
                [batch.column("word"), batch.column("n"), pa.array((c > 0).astype(float)),
                 pa.array(np.log10((c + 1) / (tokens[-1] + kinds[-1] + 1))), *map(pa.array, values.T)], names)

    sums = ["known", "base", *[f"s{i}" for i in range(len(groups))]]
    names = ["word", "n", *sums]
    scored = written(words.mapInArrow(solve, "word binary, n bigint, " + ", ".join(f"{c} double" for c in sums)),
                     scratch, "scored")
    top = scored.where((F.col("n") >= seen * FREQUENT) & (F.octet_length("word") <= FREQUENT_BYTES)).drop("n").toArrow()
    table = spark.sparkContext.broadcast((top.column(0).to_pylist(),
                                          np.stack([top.column(c).to_numpy() for c in sums], axis=1)))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, values = table.value
        place = {w: i for i, w in enumerate(frequent)}
        for batch in batches:
            sizes, parts, rest = [], [], []
            for text in batch.column("text"):
                found = [*text.as_py().lower().split(), b""]
                at = list(map(place.get, found))
                rare = [w for w, i in zip(found, at, strict=True) if i is None]
                sizes.append(len(found))
                parts.append(values[[i for i in at if i is not None] if rare else at].sum(axis=0))
                rest.append(rare)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("trained"), pa.array(sizes, pa.int64()),
                 *map(pa.array, np.array(parts).reshape(-1, len(sums)).T), pa.array(rest, pa.list_(pa.binary()))],
                ["id", "trained", "n_tokens", *sums, "rare"])

    id_type = texts.schema["id"].dataType.simpleString()
    rows = written(texts.select("id", "trained", "text").mapInArrow(
        add, f"id {id_type}, trained boolean, n_tokens bigint, {', '.join(f'{c} double' for c in sums)}, rare array<binary>")
        .withColumn("row", F.monotonically_increasing_id()), scratch, "rows")
    rare = (rows.select("row", F.explode("rare").alias("word")).join(scored.drop("n"), "word")
            .groupBy("row").agg(*[F.sum(c).alias(f"rare {c}") for c in sums]))
    whole = rows.drop("rare").join(rare, "row", "left").withColumns(
        {c: F.col(c) + F.coalesce(f"rare {c}", F.lit(0.0)) for c in sums})
    each = F.array(*[F.col(f"s{i}") + F.lit(float(p)) for i, p in enumerate(prior)])
    best = F.array_max("each")
    summed = F.aggregate("each", F.lit(0.0), lambda a, x: a + F.exp(x - F.col("best")))
    return (whole.withColumn("each", each).withColumn("best", best).select(
        "id", "trained", "n_tokens", F.round("known").cast("long").alias("n_known"),
        F.lit(int(tokens[-1])).cast("long").alias("train_tokens"), F.col("base").alias("base_score"),
        ((F.col("best") + F.log(summed)) / LN10).alias("score")))
