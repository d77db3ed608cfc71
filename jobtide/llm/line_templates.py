"""Line deduplication by a tree of line templates.

Lines are parsed like log messages. The tree has a fixed depth: a line goes to a
branch by its number of words and then by its leading words, words with digits
standing as variable fields. Inside a branch, a word that recurs at its place is
constant and any other is a variable field too, so lines that differ in a name
or a date share one template. A template that recurs across documents is
boilerplate, and its lines are dropped from all of them.

Copies of a document must not turn its own lines into boilerplate, however many
there are, and must not shield boilerplate either. Each document therefore counts
as one part of the documents like it. To find these, its lines are ordered by how
many documents hold them, told by a few of each line's shingles so that an edited
line still counts as the same. Where a tenth of the document's words is reached,
that number says how many documents are like it. A copy without words of its own
counts as one part of these. The weight grows with a document's own words, up to a
whole document at a tenth, whatever headers and footers it shares.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobtide.llm.common import chunks, id_and_bytes, written
from jobtide.operators.joins import join_per_key
from jobtide.session import Scratch

LEADING_WORDS = 3
SHINGLE_WORDS = 5
LINE_SHINGLES = 5
FIELD = "<*>"
DIGIT = re.compile(r"\d")


def digest(text: str) -> int:
    """A hash as a positive 63-bit number."""
    return xxhash.xxh64_intdigest(text) >> 1


def line_parts(text: str, min_words: int) -> Iterator[tuple[int, str | None, int | None, int, list[int]]]:
    """Number, text, branch, number of words and smallest shingle hashes of every line with words.

    Lines of fewer than ``min_words`` words have no text and branch. A hash stands only at its first line.
    """
    seen, hashed = set(), xxhash.xxh64_intdigest
    for i, line in enumerate(text.split("\n")):
        if words := line.split():
            hashes = {hashed(" ".join(words[j:j + SHINGLE_WORDS])) for j in range(max(1, len(words) - SHINGLE_WORDS + 1))}
            least = [h >> 1 for h in sorted(hashes)[:LINE_SHINGLES] if h >> 1 not in seen]
            seen.update(least)
            lead = [FIELD if DIGIT.search(w) else w for w in words[:LEADING_WORDS]]
            held = len(words) >= min_words
            yield i, line if held else None, digest(" ".join([str(len(words)), *lead])) if held else None, len(words), least


def _lines(docs: DataFrame, id_col: str, text_col: str, min_words: int) -> DataFrame:
    """``id, row, total, line_no, line, branch, size, hashes``: the parts of every line, with its row's key and number of words."""
    texts = id_and_bytes(docs, id_col, text_col)
    id_type = texts.schema["id"].dataType.simpleString()
    names = ["id", "row", "total", "line_no", "line", "branch", "size", "hashes"]
    types = [pa.int64(), pa.int64(), pa.int32(), pa.string(), pa.int64(), pa.int64(), pa.list_(pa.int64())]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 33
        for batch in batches:
            for first, part in chunks(batch):
                at, rows = [], []
                for k, text in enumerate(part):
                    parts = list(line_parts(text.decode("utf-8", "replace"), min_words))
                    total = sum(p[3] for p in parts)
                    at += [first + k] * len(parts)
                    rows += [(row, total, *p) for p in parts]
                    row += 1
                columns = zip(*rows, strict=True) if rows else [()] * len(types)
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(at, pa.int64())),
                                                  *map(pa.array, columns, types)], names)

    return texts.mapInArrow(run, f"id {id_type}, row bigint, total bigint, line_no int, line string, branch bigint, "
                                 "size bigint, hashes array<bigint>")


def _weights(lines: DataFrame, own_share: float, scratch: Scratch) -> DataFrame:
    """``row, mark, part``: rows with less than ``own_share`` of their words to themselves, and how much of a document each counts for.

    ``mark`` is a hash that a row without any words of its own shares with its copies.
    """
    hashed = lines.select("row", "total", "line_no", "size", F.explode("hashes").alias("hash"))
    shared = written(hashed.groupBy("hash").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), scratch, "shared")
    held = (hashed.join(shared, "hash").groupBy("row", "total", "line_no", "size").agg(F.max(F.struct("n", "hash")).alias("most"))
            .groupBy("row", "total").agg(F.sum("size").alias("held"),
                                         F.sort_array(F.collect_list(F.struct("most.n", "most.hash", "size"))).alias("parts")))
    need, own = F.col("total") * own_share, F.col("total") - F.col("held")
    start = F.struct(own.alias("words"), F.lit(1).cast("long").alias("n"), F.lit(0).cast("long").alias("hash"))
    reached = F.aggregate("parts", start, lambda a, x: F.when(a["words"] >= need, a).otherwise(
        F.struct((a["words"] + x["size"]).alias("words"), x["n"].alias("n"), x["hash"].alias("hash"))))
    grade = own / need
    return (held.where(own < need).withColumn("reached", reached)
            .select("row", F.when(own == 0, F.col("reached.hash")).alias("mark"),
                    (grade + (1 - grade) / F.col("reached.n")).alias("part")))


def _words(line: Column) -> Column:
    words = F.filter(F.split(line, r"\s+"), lambda w: w != "")
    return F.transform(words, lambda w: F.when(w.rlike(r"\p{N}"), F.lit(FIELD)).otherwise(w))


def recurring_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_docs: int = 5,
                    min_words: int = 3, constant_share: float = 0.6, own_share: float = 0.1) -> DataFrame:
    """``id, line_no, template, n_docs``: every line whose template recurs across documents.

    A template recurs if ``min_docs`` different documents or more hold it. Copies
    without words of their own count as one document together, and a document's
    weight grows with its own words until they make up ``own_share`` of it;
    ``n_docs`` counts each document. At least
    ``min_words`` of its words and ``constant_share`` of them are constant.
    Lines are numbered from zero. Null and empty texts have no such lines, and
    a document with a single line does not count. Rows repeated under one
    id count as one document.
    """
    scratch = Scratch(docs.sparkSession, "line-templates")
    lines = written(_lines(docs, id_col, text_col, min_words), scratch, "lines")
    weights = written(_weights(lines, own_share, scratch), scratch, "weights")
    mark = F.when(F.col("size") < F.col("total"), F.coalesce("mark", "row")).alias("mark")
    lines = lines.where("branch IS NOT NULL")
    # Written out, the few busy branches have a known size, and Spark sends them to the lines if it is small.
    busy = written(lines.select("row", "branch", "size", "total").join(weights, "row", "left").select("branch", mark)
                   .groupBy("branch").agg(F.countDistinct("mark").alias("marks"))
                   .where(F.col("marks") >= min_docs).select("branch"), scratch, "branches")
    part = F.when(F.col("size") < F.col("total"), F.coalesce("part", F.lit(1.0))).otherwise(0.0).alias("part")
    lines = written(lines.join(busy, "branch").join(weights, "row", "left")
                    .select("id", "row", "line_no", "branch", mark, part, _words(F.col("line")).alias("words")), scratch, "busy")

    # Words are compared one by one; a hash stands for the whole line beside each of them.
    lines = lines.withColumn("key", F.xxhash64("words"))
    texts = lines.select("branch", "key", "mark", F.posexplode("words").alias("place", "word")).distinct()
    constant = (texts.where(F.col("word") != FIELD).groupBy("branch", "place", "word")
                .agg(F.countDistinct("mark").alias("marks")).where(F.col("marks") >= min_docs)
                .select("branch", "place", "word", F.lit(True).alias("constant")))
    place = F.struct("place", F.when(F.col("constant"), F.col("word")).otherwise(FIELD).alias("word"))
    templates = (join_per_key(texts.drop("mark").distinct(), constant, "branch", "place", "word")
                 .groupBy("branch", "key").agg(F.sort_array(F.collect_list(place))["word"].alias("template")))
    held = F.size(F.filter("template", lambda w: w != FIELD))
    templates = templates.where((held >= min_words) & (held >= F.size("template") * constant_share))
    found = written(join_per_key(lines.select("id", "row", "line_no", "branch", "key", "part"), templates, "branch", "key", how="inner")
                    .select("id", "row", "line_no", "part", F.array_join("template", " ").alias("template")), scratch, "found")
    recurring = (found.groupBy("template", "id", F.when(F.col("id").isNull(), F.col("row")).alias("row")).agg(F.max("part").alias("part"))
                 .groupBy("template").agg(F.round(F.sum("part"), 6).alias("different"), F.count("id").alias("n_docs"))
                 .where(F.col("different") >= min_docs))
    return join_per_key(found, recurring.select("template", "n_docs"), "template", how="inner").select("id", "line_no", "template", "n_docs").distinct()


def drop_lines(docs: DataFrame, lines: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the given lines (``id, line_no``): the same rows and columns, an emptied text stays as such."""
    key, gone, held = "dropped lines of", "dropped lines", "held lines"
    numbers = lines.groupBy(F.col("id").alias(key)).agg(F.collect_set("line_no").alias(gone))
    # Cut before the join, a text is split once and not again for every line that stays.
    cut = docs.withColumn(held, F.split(text_col, "\n")).drop(text_col)
    kept = F.array_except(F.sequence(F.lit(0), F.size(held) - 1), F.coalesce(gone, F.array().cast("array<int>")))
    text = F.array_join(F.transform(kept, lambda i: F.get(held, i)), "\n")
    return (cut.join(numbers, F.col(f"`{id_col}`") == F.col(f"`{key}`"), "left")
            .select(*[(F.when(F.col(gone).isNull(), F.array_join(held, "\n")).otherwise(text) if c == text_col else F.col(f"`{c}`")).alias(c)
                      for c in docs.columns]))
