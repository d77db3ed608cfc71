"""What postings demand: years of experience per technology, and the order in which to learn technologies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobtide.operators.tagging import tag_descriptions

# A number from 1 to 20 that stands alone, then the word for years in Spanish or English.
YEARS = (r"(?<![\p{L}\p{M}\p{N}.,])(0?[1-9]|1[0-9]|20)\+?[\s\p{Z}]+"
         r"(?iu:a(?:\u00f1|n\u0303)os?|years?)(?![\p{L}\p{M}\p{N}])")
# Where the text that a demand covers ends.
STOP = r"(?s)(?:[;\n\r]|\.(?=\s|\z)).*"
MARK = "\u0001"


def year_demands(text: Column) -> Column:
    """Each demand for years in a text: the mark, the number, the mark and the text up to the next demand."""
    marked = F.regexp_replace(F.translate(text, MARK, " "), YEARS, f"{MARK}$1{MARK}")
    return F.regexp_extract_all(marked, F.lit(f"{MARK}[^{MARK}]*{MARK}[^{MARK}]*"), F.lit(0))


def experience_required(df: DataFrame, dictionary: DataFrame, row_key: str = "master_seq", text_col: str = "description") -> DataFrame:
    """``technology, job_level, offers, median_years`` over the postings that ask for years with a technology.

    A demand covers the technologies named after it up to the end of its sentence,
    line or clause; a posting's smallest number for a technology counts.
    """
    found = df.select(row_key, "job_level", F.explode(year_demands(F.col(text_col))).alias("demand"))
    parts = F.split("demand", MARK)
    covered = found.select(row_key, "job_level", F.get(parts, F.lit(1)).cast("int").alias("years"),
                           F.regexp_replace(F.get(parts, F.lit(2)), STOP, "").alias("covered"))
    named = (tag_descriptions(covered, dictionary, "covered")
             .select(row_key, "job_level", "years", F.explode("technologies").alias("technology")))
    return (named.groupBy(row_key, "job_level", "technology").agg(F.min("years").alias("years"))
            .groupBy("technology", "job_level").agg(F.count(F.lit(1)).alias("offers"), F.median("years").alias("median_years")))


def learning_path(df: DataFrame, folder: str, tech_col: str = "technologies") -> DataFrame:
    """``step, technology, covered, share``: which technology to learn next so that most postings are fully covered.

    Postings are covered once all their technologies are known. Each step takes the
    technology that covers most postings; if equal, the one that most postings name;
    if still equal, the first in code point order. Postings without a list don't count.

    Equal lists are counted together and written to ``folder``, a shared folder. A job
    then counts the lists that lack one or two technologies, which settles two steps,
    so the driver holds at most one number per pair of dictionary terms.
    """
    spark = df.sparkSession
    techs = F.array_sort(F.array_distinct(tech_col))
    path = f"{folder}/technology-lists"
    df.where(F.col(tech_col).isNotNull()).groupBy(techs.alias("techs")).agg(F.count(F.lit(1)).alias("n")).write.parquet(path)
    lists = spark.read.parquet(path)
    total, covered = lists.agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum(F.when(F.size("techs") == 0, F.col("n"))), F.lit(0))).first()
    # A posting that names an unknown technology is not covered, so these counts hold for every step.
    named = {r.t: r.n for r in lists.select(F.explode("techs").alias("t"), "n").groupBy("t").agg(F.sum("n").alias("n")).collect()}
    known, steps = [], []
    while len(known) < len(named):
        lacking = F.array_except("techs", F.array(*map(F.lit, known)).cast("array<string>"))
        few = (lists.select(lacking.alias("lacking"), "n").where("size(lacking) BETWEEN 1 AND 2")
               .groupBy("lacking").agg(F.sum("n").alias("n")).collect())
        for _ in range(min(2, len(named) - len(known))):
            gain = dict.fromkeys(named.keys() - set(known), 0)
            for r in few:
                left = [t for t in r.lacking if t in gain]
                if len(left) == 1:
                    gain[left[0]] += r.n
            best = min(gain, key=lambda t: (-gain[t], -named[t], t))
            known.append(best)
            covered += gain[best]
            steps.append((len(known), best, covered, covered / total))
    return spark.createDataFrame(steps, "step int, technology string, covered bigint, share double")
