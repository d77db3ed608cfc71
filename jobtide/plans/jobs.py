"""The pipeline's jobs: each reads its inputs, does its work as one Spark plan and writes a table.

Outputs are written as new folders (a new version), never over a table the job
is reading. Daily and monthly tables use dynamic partition overwrite, so a
re-run replaces exactly the partitions it produces and nothing else.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobtide.functions.cleaning import null_sentinel_columns, parse_posting_date, zero_amounts_to_null
from jobtide.functions.text import location_part, text_to_list
from jobtide.operators import dedup, encoding, geo, profiling, reports, search, tagging
from jobtide.schemas import GEO_CACHE_SCHEMA, POSTINGS_RAW_SCHEMA, WIDE_SCHEMA, ddl_schema
from jobtide.session import Scratch
from jobtide.sources import csv_files, json_files
from jobtide.sources.tag_pages import tag_dictionary_pages

log = logging.getLogger(__name__)

RUN_PARTITION = "run"
DAILY_SCHEMA = T.StructType(POSTINGS_RAW_SCHEMA.fields + [T.StructField(RUN_PARTITION, T.StringType())])


def write_table(df: DataFrame, path: str, mode: str = "overwrite", partition_by=(), dealt: bool = False) -> None:
    """Write Parquet; partitioned output is rebalanced on its partition columns first.

    The rebalance gives each partition a few well-sized files instead of one
    file per writer task, and adaptive execution splits a skewed partition
    (a run holding a third of the rows) across several tasks. Rows that are
    ``dealt`` by partition already are written as they come.
    """
    if partition_by and not dealt:
        df = df.hint("rebalance", *partition_by)
    w = df.write.mode(mode).option("partitionOverwriteMode", "dynamic")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


# ---------------------------------------------------------------- daily ingest

def daily_rows(raw: DataFrame) -> DataFrame:
    """Per-run cascade: first row per job_url, then per (title, company, location), in seq order.

    The cascade runs over the key columns; the full rows are shuffled once, by
    ``seq``, to drop exact copies and to pick the kept ones.
    """
    keys = dedup.dedup_per_run(raw.select("run_at", "seq", *dedup.URL_KEY, *dedup.CONTENT_KEY)).select("seq")
    return dedup.distinct_by(raw, "seq").join(keys, "seq", "left_semi").select(*raw.columns)


def run_daily_ingest(raw: DataFrame, daily_path: str) -> list:
    """Append the deduplicated runs of ``raw`` to the daily table and return the per-run audit.

    The table is partitioned by ``scrape_date`` and then by run time, so writing
    a run again replaces only that run; an empty run writes nothing.
    """
    spark = raw.sparkSession
    keys_path = Scratch(spark, "daily-ingest").path("keys")
    write_table(dedup.counted_rows_to_keep(raw), keys_path)
    keys = spark.read.parquet(keys_path)
    kept = dedup.pick_rows(raw, keys.where("seq IS NOT NULL").select("run_at", "seq"), group="run_at")
    write_table(kept.withColumn(RUN_PARTITION, F.date_format("run_at", "HHmmss")), daily_path,
                partition_by=("scrape_date", RUN_PARTITION), dealt=True)
    audit = (keys.groupBy("run_at").agg(F.sum("rows").alias("rows"), F.sum("urls").alias("after_url"), F.count(F.lit(1)).alias("after_content"))
             .withColumn("removed", F.col("rows") - F.col("after_content")).orderBy("run_at").collect())
    for r in audit:
        log.info("run %s: %d rows, %d after url pass, %d kept", r.run_at, r.rows, r.after_url, r.after_content)
    return audit


def run_daily_ingest_from_searches(results: DataFrame, daily_path: str, run_at, scrape_date=None) -> list:
    """The collection job: search result batches of one run into the daily table.

    Failed searches add nothing; rows get their search provenance, the run's
    time and day, and ``seq`` in collection order (search number, then the
    result's position); then the per-run dedup appends the run. Numbering uses
    one ordered window over the run, which is bounded by the search grid: at
    most searches x boards x results per search rows (36 x 3 x 40 by default).
    """
    from pyspark.sql import Window
    from jobtide.operators.search import postings_from_searches
    rows = postings_from_searches(results)
    seq = F.row_number().over(Window.orderBy("search_no", "position")).cast("bigint")
    run = rows.withColumns({"run_at": F.lit(run_at).cast("timestamp_ntz"),
                            "scrape_date": F.lit(scrape_date or run_at.date()), "seq": seq})
    for f in POSTINGS_RAW_SCHEMA.fields:
        if f.name not in run.columns:
            run = run.withColumn(f.name, F.lit(None).cast(f.dataType))
    return run_daily_ingest(run.select(*[f.name for f in POSTINGS_RAW_SCHEMA.fields]), daily_path)


def run_search_results_ingest(spark: SparkSession, folder: str, landing_path: str, aside_path: str, daily_path: str) -> list:
    """Turn the result files of board searches into runs of the daily table; returns the per-run audit.

    The files are parsed once, into ``landing_path``. Broken lines add no rows: they
    are set aside in ``aside_path`` with their file, so that their searches can be
    repeated. Failed and empty searches are reported.
    """
    write_table(json_files.search_results(spark, folder), landing_path, mode="errorifexists")
    searches = spark.read.parquet(landing_path)
    whole = F.col("broken").isNull()
    write_table(searches.where(~whole).select("file", "run_at", F.col("broken").alias("line")), aside_path, mode="errorifexists")
    failed = F.col("error").isNotNull() | F.col("postings").isNull()
    problems = searches.groupBy("run_at").agg(F.count_if(~whole).alias("broken"), F.count_if(whole & failed).alias("failed"),
                                              F.count_if(whole & ~failed & (F.size("postings") == 0)).alias("empty"))
    for r in problems.where("broken + failed + empty > 0").orderBy("run_at").collect():
        log.warning("run %s: %d searches broken, %d failed, %d empty", r.run_at, r.broken, r.failed, r.empty)
    found = searches.where(whole & ~failed).select("run_at", "term", "location", "remote_search", F.explode("postings").alias("posting"))
    place = F.when(F.col("remote_search"), search.REMOTE_SEARCH_LOCATION).otherwise(F.col("location"))
    rows = found.select("posting.*", "run_at", F.col("term").alias("search_query"), place.alias("search_location"))
    return run_daily_ingest(rows.select(*[f.name for f in POSTINGS_RAW_SCHEMA.fields]), daily_path)


def read_daily(spark: SparkSession, daily_path: str) -> DataFrame:
    return spark.read.schema(DAILY_SCHEMA).parquet(daily_path)


# ---------------------------------------------------------------- monthly compaction

def month_to_process(as_of: dt.date, final: bool) -> dt.date:
    """First day of the month a run on ``as_of`` processes: the previous month when final."""
    first = as_of.replace(day=1)
    return (first - dt.timedelta(days=1)).replace(day=1) if final else first


@dataclass
class MonthlyResult:
    month: str
    is_final: bool
    written: bool
    daily_partitions: list = field(default_factory=list)


def compact_month(spark: SparkSession, daily_path: str, monthly_path: str, as_of: dt.date,
                  final: bool) -> MonthlyResult:
    """Dedup one collection month of the daily table into the monthly table.

    Only the month's ``scrape_date`` partitions are read (partition pruning).
    The month is written under ``(month, is_final)``, replacing only that
    partition, so provisional and final versions can coexist. Returns the daily
    partitions that may be retired once a final month is written.
    """
    start = month_to_process(as_of, final)
    end = (start + dt.timedelta(days=32)).replace(day=1)
    key = start.strftime("%m-%Y")
    month = read_daily(spark, daily_path).where(
        (F.col("scrape_date") >= F.lit(start)) & (F.col("scrape_date") < F.lit(end)))
    if month.isEmpty():
        log.warning("no daily data for month %s; nothing written", key)
        return MonthlyResult(key, final, False)
    out = (dedup.dedup_cascade(month.drop(RUN_PARTITION))
           .withColumns({"month": F.lit(key), "is_final": F.lit(final)}))
    write_table(out, monthly_path, partition_by=("month", "is_final"))
    days = [r.scrape_date for r in month.select("scrape_date").distinct().collect()]
    parts = [f"{daily_path}/scrape_date={d.isoformat()}" for d in sorted(days)] if final else []
    return MonthlyResult(key, final, True, parts)


def retire_daily(scratch: Scratch, result: MonthlyResult) -> list[str]:
    """Remove the daily partitions of a month whose final table is written; returns the removed folders.

    The daily table must be one that this run made in ``scratch``, which refuses
    any other folder. Nothing is removed unless a final table was written.
    """
    gone = result.daily_partitions if result.is_final and result.written else []
    for part in gone:
        scratch.remove(part)
    log.info("month %s: %d daily folders retired", result.month, len(gone))
    return gone


def read_monthly(spark: SparkSession, monthly_path: str, month: str, final: bool) -> DataFrame:
    schema = T.StructType(POSTINGS_RAW_SCHEMA.fields + [T.StructField("month", T.StringType()),
                                                        T.StructField("is_final", T.BooleanType())])
    return (spark.read.schema(schema).parquet(monthly_path)
            .where((F.col("month") == month) & (F.col("is_final") == final)))


# ---------------------------------------------------------------- collection files

def read_collection_files(spark: SparkSession, files=(), folder: str | None = None,
                          schema: T.StructType = WIDE_SCHEMA) -> DataFrame:
    """Collected CSV files as postings with ``file_rank`` (input order) and ``row_in_file``.

    A folder's ``*.csv`` files win over a file list; missing files are skipped
    and reported; headers may differ between files (columns align by name, and
    columns that no schema declares are kept as text).
    """
    paths = csv_files.qualify(spark, csv_files.collection_files(spark, files, folder))
    if not paths:
        log.warning("no collection files to read")
    rows = csv_files.read_aligned(spark, paths, schema, keep_source=True, keep_undeclared=True)
    # One row per input file; the empty list gives an empty table.
    ranks = spark.createDataFrame([(p, i) for i, p in enumerate(paths)], "file string, file_rank int")
    return rows.join(ranks, "file").withColumnRenamed("rid", "row_in_file").drop("file")


# ---------------------------------------------------------------- tagging

def tech_dictionary(tag_pages: DataFrame, stop_words: DataFrame, limit: int = 200) -> DataFrame:
    names = tag_dictionary_pages(tag_pages, limit).select("name")
    return tagging.build_dictionary(names, stop_words)


def tag_postings(postings: DataFrame, dictionary: DataFrame, row_key: str = "master_seq") -> DataFrame:
    """Replace ``description`` with ``technologies``; all other columns unchanged."""
    tagged = tagging.tag_descriptions(postings, dictionary)
    cols = [c for c in postings.columns if c not in ("description", row_key)]
    return tagged.select(*cols, "technologies", row_key)


def run_tag_postings(master: DataFrame, tag_pages: DataFrame, stop_words: DataFrame, out_path: str,
                     limit: int = 200) -> None:
    """Build the dictionary once and write the tagged master."""
    write_table(tag_postings(master, tech_dictionary(tag_pages, stop_words, limit)), out_path)


def extend_dictionary(postings: DataFrame, tag_pages: DataFrame, stop_words: DataFrame, dictionary_path: str, tagged_path: str,
                      limit: int, new_limit: int, row_key: str = "master_seq") -> DataFrame:
    """Write the dictionary of more tag pages and the postings tagged with it; returns what each term adds.

    ``term, added, offers, newly_tagged``: whether the shorter dictionary lacks
    the term, the postings that name it, and those of them in which the shorter one finds nothing.
    """
    spark = postings.sparkSession
    known = tech_dictionary(tag_pages, stop_words, limit)
    write_table(tech_dictionary(tag_pages, stop_words, new_limit), dictionary_path, mode="errorifexists")
    longer = spark.read.parquet(dictionary_path)
    # Cutting texts into tokens is most of the work; both results come from the tokens found.
    named_path = Scratch(spark, "dictionary").path("named")
    write_table(tagging.named_terms(postings, known, longer), named_path)
    named = spark.read.parquet(named_path)
    cols = [c for c in postings.columns if c not in ("description", row_key)]
    write_table(named.select(*cols, tagging.technologies_of(F.col("named")).alias("technologies"), row_key), tagged_path, mode="errorifexists")
    return tagging.dictionary_growth(named, known, longer, row_key)


# ---------------------------------------------------------------- geo cache

def run_geo_refresh(postings: DataFrame, cache: DataFrame, gazetteer: DataFrame, out_path: str,
                    location_col: str = "location", retry_errors: bool = False) -> None:
    """Write the grown cache as a new version (also when every new entry is an error).

    Failed lookups are tried again only with ``retry_errors``, which also
    reports how many of them found an answer.
    """
    write_table(geo.refresh(postings, cache, gazetteer, location_col, retry_errors), out_path)
    if retry_errors:
        failed = cache.where("status = 'error'").select("location")
        now = read_cache(cache.sparkSession, out_path).join(failed, "location", "left_semi")
        tried, left = now.agg(F.count(F.lit(1)), F.count_if(F.col("status") == "error")).first()
        log.info("geo cache: %d failed lookups tried again, %d resolved", tried, tried - left)


def read_cache(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(GEO_CACHE_SCHEMA).parquet(path)


# ---------------------------------------------------------------- training table

TRAINING_DROP = ("id", "job_url", "job_url_direct", "title", "company_url", "company_description",
                 "search_location")
TRAINING_KEEP = ("master_seq", "site", "company", "location")
TRAINING_ORDER = ("master_seq", "site_code", "country", "city", "date_posted", "job_type", "min_amount",
                  "max_amount", "is_remote", "job_level", "job_function", "technologies",
                  "company_industry", "search_query", "company_tier")


def clean_tagged(tagged: DataFrame) -> DataFrame:
    """Drop identifying columns, null sentinels, zero amounts and unparseable dates."""
    df = tagged.drop(*TRAINING_DROP)
    df = null_sentinel_columns(df)
    df = zero_amounts_to_null(df)
    return df.withColumn("date_posted", parse_posting_date(F.col("date_posted")))


@dataclass
class TrainingResult:
    dropped: dict
    cache_path: str
    table_path: str


def run_training_table(tagged: DataFrame, cache: DataFrame, gazetteer: DataFrame, cache_out: str,
                       table_out: str, fill_threshold: float = 0.2, keep: tuple[str, ...] = ()) -> TrainingResult:
    """Clean, prune sparse columns (but those in ``keep``), encode site, tier companies and resolve locations.

    The location cache is grown with this table's misses and saved first, and
    the rows are enriched from the saved version.
    """
    spark = tagged.sparkSession
    cleaned = clean_tagged(tagged)
    pruned, dropped = profiling.drop_sparse_columns(cleaned, fill_threshold, keep=TRAINING_KEEP + keep)
    run_geo_refresh(cleaned, cache, gazetteer, cache_out)
    coded = encoding.first_seen_codes(pruned, "site", "master_seq", "site_code").drop("site")
    tiered = encoding.company_tiers(coded, "company", "company_tier").drop("company")
    placed = geo.enrich(tiered, read_cache(spark, cache_out), "location")
    out = placed.select(*[c for c in TRAINING_ORDER if c in placed.columns])
    write_table(out, table_out)
    return TrainingResult(dropped, cache_out, table_out)


TRAINING_FILE_SCHEMA = ddl_schema("master_seq bigint, site int, location string, description string, companySegunVacantes int")


def write_training_file(training: DataFrame, root: str) -> str:
    """The training table as CSV under the column names that report notebooks expect, as the newest snapshot of ``root``."""
    names = {"site_code": "site", "technologies": "description", "company_tier": "companySegunVacantes"}
    rows = training.withColumnsRenamed(names)
    if "country" in rows.columns:
        place = F.when(F.coalesce("country", "city").isNotNull(), F.array("country", "city"))
        rows = rows.withColumn("location", place).drop("country", "city")
    return csv_files.write_csv_snapshot(rows, root)


def read_training_file(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the newest training file, with places and technologies read back from their list text."""
    rows = csv_files.read_csv_snapshot(spark, root, TRAINING_FILE_SCHEMA)
    place = text_to_list(F.col("location"))
    return rows.select("*", location_part(place, 0).alias("country"), location_part(place, 1).alias("city"),
                       text_to_list(F.col("description")).alias("technologies"))


# ---------------------------------------------------------------- market report

def market_report(training: DataFrame, top: int = 10) -> DataFrame:
    """All demand tables in one long table ``report, item, item2, offers`` from one input."""
    def rows(df, report, item, item2=None):
        return df.select(F.lit(report).alias("report"), F.col(item).cast("string").alias("item"),
                         (F.col(item2) if item2 else F.lit(None).cast("string")).alias("item2"),
                         F.col("offers").cast("bigint").alias("offers"))

    cols = training.columns
    parts = []
    if "job_level" in cols:
        parts.append(rows(profiling.value_counts(training, "job_level"), "job_level", "job_level"))
    if "technologies" in cols:
        techs = reports.tech_counts(training)
        parts += [rows(techs, "technology", "technology"),
                  rows(reports.top_k(techs, top), "top_technology", "technology")]
        if "job_level" in cols:
            techs_entry = reports.tech_counts(reports.entry_level(training))
            parts += [rows(techs_entry, "technology_entry", "technology"),
                      rows(reports.top_k(techs_entry, top), "top_technology_entry", "technology")]
    if "country" in cols and "is_remote" in cols:
        parts.append(rows(reports.remote_by_location(training), "remote_location", "country", "city"))
    if "country" in cols:
        parts.append(rows(reports.offers_by_province(training), "province", "province"))
    if not parts:
        return training.sparkSession.createDataFrame([], "report string, item string, item2 string, offers bigint")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
