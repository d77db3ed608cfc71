"""Text quality classifier made of a sparse ensemble of readable rules.

Shallow boosted trees are grown on text statistics. Every path from a root to
a node becomes a rule, a conjunction of comparisons; a logistic regression with
lasso penalty then gives most rules no weight. What remains is compiled into
one Spark column expression, so scoring is a plain projection.
"""

from __future__ import annotations

import functools
import json
import math
import operator
import unicodedata
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobtide.llm.common import written
from jobtide.session import Scratch

#: Most labelled rows that a model is fitted on; a seeded sample is taken beyond it.
TRAINING_ROWS = 50_000


STATISTICS = ("length", "word_length", "upper", "letters", "digits", "symbols", "signs", "sentences", "lines", "repeats")
COUNTS = ("size", "words", "upper", "letters", "digits", "symbols", "signs", "sentences", "lines", "repeats")
LETTER, UPPER, DIGIT, SPACE, SIGN, STOP, LINE = (1 << i for i in range(7))


@functools.cache
def character_classes() -> np.ndarray:
    """The classes of each character up to U+FFFE as bits; U+FFFF stands for those beyond."""
    out = np.zeros(2 ** 16, np.uint8)
    for code in range(2 ** 16 - 1):
        kind, char = unicodedata.category(chr(code)), chr(code)
        out[code] = (LETTER * (kind[0] == "L") | UPPER * (kind == "Lu") | DIGIT * (kind[0] == "N") | SPACE * char.isspace()
                     | SIGN * (char in "*#$%&!|<>{}=_~^+") | STOP * (char in ".?!") | LINE * (char == "\n"))
    return out


def count(text: str) -> tuple[int, ...]:
    """The ``COUNTS`` of a text."""
    codes = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
    kinds = character_classes()[np.minimum(codes, 2 ** 16 - 1)]
    held = np.bincount(kinds, minlength=256)

    def having(bits: int) -> int:
        return int(held[(np.arange(256) & bits) > 0].sum())

    ends = np.r_[(kinds[1:] & SPACE) > 0, True][:len(kinds)]
    words = text.split()
    return (len(codes), len(words), having(UPPER), having(LETTER), having(DIGIT), len(codes) - having(LETTER | DIGIT | SPACE),
            having(SIGN), int((ends & ((kinds & STOP) > 0)).sum()), having(LINE), sum(map(operator.eq, words, words[1:])))


def counts(text: Column) -> Column:
    """Length and character counts of a whole text as one struct; null counts as empty."""

    def run(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([count(t or "") for t in texts], columns=list(COUNTS))

    return F.pandas_udf(run, ", ".join(f"{c} bigint" for c in COUNTS))(text.cast("string"))


def statistics(counted: Column) -> dict[str, Column]:
    """The ``STATISTICS`` from a text's ``counts``; shares of nothing are zero."""

    def share(name: str, of: str) -> Column:
        return F.when(counted[of] > 0, counted[name] / counted[of]).otherwise(0.0)

    return {"length": F.log1p(counted["size"]), "word_length": share("size", "words"),
            **{n: share(n, "size") for n in ("upper", "letters", "digits", "symbols", "signs")},
            **{n: share(n, "words") for n in ("sentences", "lines", "repeats")}}


@dataclass(frozen=True)
class Rule:
    """A conjunction of ``(statistic, above, threshold)``: above the threshold, or at most it."""

    terms: tuple[tuple[str, bool, float], ...]

    def holds(self, stats: dict[str, Column]) -> Column:
        out = F.lit(True)
        for name, above, threshold in self.terms:
            out = out & (stats[name] > threshold if above else stats[name] <= threshold)
        return out.cast("double")


@dataclass(frozen=True)
class RuleEnsemble:
    """Weighted rules and an intercept."""

    rules: tuple[tuple[Rule, float], ...]
    intercept: float

    def score(self, stats: dict[str, Column]) -> Column:
        """Probability of label 1 as a column expression over the statistics."""
        total = F.lit(self.intercept)
        for rule, weight in self.rules:
            total = total + rule.holds(stats) * weight
        return 1 / (1 + F.exp(-total))


def tree_rules(nodes: list, names: list[str]) -> set[Rule]:
    """The paths of one tree as rules. A node has ``id, leftChild, rightChild, split``; leaves have no children."""
    by_id = {n["id"]: n for n in nodes}
    found, open_paths = set(), [(0, ())]
    while open_paths:
        at, path = open_paths.pop()
        if path:
            found.add(Rule(_tightest(path)))
        node = by_id[at]
        if node["leftChild"] >= 0:
            name = names[node["split"]["featureIndex"]]
            threshold = float(node["split"]["leftCategoriesOrThreshold"][0])
            open_paths += [(node["leftChild"], (*path, (name, False, threshold))),
                           (node["rightChild"], (*path, (name, True, threshold)))]
    return found


def _tightest(path: tuple) -> tuple:
    """One term per statistic and direction, in a fixed order."""
    terms: dict[tuple[str, bool], float] = {}
    for name, above, t in path:
        held = terms.get((name, above), -math.inf if above else math.inf)
        terms[name, above] = max(held, t) if above else min(held, t)
    return tuple(sorted((n, a, t) for (n, a), t in terms.items()))


def fit(labelled: DataFrame, label: str, names: list[str], trees: int = 12, depth: int = 3, penalty: float = 0.002,
        seed: int = 0) -> RuleEnsemble:
    """Learn from the statistics ``names`` and a 0/1 ``label``; other columns are ignored.

    Without both labels the ensemble has no rule and scores their one value, or
    a half without any row.
    """
    scratch = Scratch(labelled.sparkSession, "quality-rules")
    rows = written(labelled.select(F.col(label).cast("double").alias("label"), *names), scratch, "rows")
    n, ones = rows.agg(F.count("label"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    if ones in (0, n):
        return RuleEnsemble((), 0.0 if not n else 10.0 if ones else -10.0)
    vectors = rows.select("label", array_to_vector(F.array(*[F.col(c).cast("double") for c in names])).alias("features"))
    model = GBTClassifier(maxIter=trees, maxDepth=depth, stepSize=0.3, subsamplingRate=0.7, seed=seed).fit(vectors)
    model.write().save(scratch.path("trees"))
    stored = labelled.sparkSession.read.parquet(scratch.path("trees/data")).toJSON().collect()
    by_tree: dict[int, list] = {}
    for row in map(json.loads, stored):
        by_tree.setdefault(row["treeID"], []).append(row["nodeData"])
    rules = sorted(set().union(*(tree_rules(nodes, names) for nodes in by_tree.values())), key=lambda r: r.terms)
    stats = {c: F.col(c) for c in names}
    held = rows.select("label", array_to_vector(F.array(*[r.holds(stats) for r in rules])).alias("features"))
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=penalty, standardization=False, maxIter=100).fit(held)
    kept = tuple((r, float(w)) for r, w in zip(rules, lasso.coefficients, strict=True) if w)
    return RuleEnsemble(kept, float(lasso.intercept))


def learn(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
          rows: int = TRAINING_ROWS, seed: int = 0) -> RuleEnsemble:
    """Fit on the texts of ``docs`` that ``labels`` marks 0 or 1, on a seeded sample of about ``rows`` of them at most.

    Null labels and labels without a document are left out.
    """
    marked = labels.where(F.col(label_col).isin(0, 1)).select(F.col(id_col).alias("id"), F.col(label_col).alias("label"))
    share = min(1.0, rows / max(1, marked.count()))
    ranked = F.shiftrightunsigned(F.xxhash64("id", F.lit(seed)), 1) / F.lit(float(2 ** 63))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    # The sample has about ``rows`` rows of two numbers, so it can be sent to the texts.
    sample = texts.join(F.broadcast(marked.where(ranked <= share)), "id").select("label", counts(F.col("text")).alias("counts"))
    table = sample.select("label", *[c.alias(n) for n, c in statistics(F.col("counts")).items()])
    return fit(table, "label", list(STATISTICS), seed=seed)


def scored(docs: DataFrame, model: RuleEnsemble, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """``docs`` with the probability that a text is good, as a last column that replaces any of that name.

    Spark takes the counts once a text, however many rules use them.
    """
    score = model.score(statistics(counts(F.col(text_col))))
    return docs.select(*[docs[c] for c in docs.columns if c != score_col], score.alias(score_col))
