"""Named queries over a data folder: each takes ``(spark, base_dir)`` and returns a DataFrame.

``base_dir`` holds one Parquet table per name (``postings_raw``, ``master_postings``,
``gazetteer``, ``geo_cache``, ``tag_pages``, ``stop_words``, ``boundary_features``,
``place_regions``). Queries that exercise a job's writes run the job into a fresh
folder under the session's shared folder and return what it wrote.

Raw postings may hold exact copies of a row (same ``seq``); queries that count
distinct postings see each copy once.
"""

from __future__ import annotations

import datetime as dt
import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtide.functions import periods
from jobtide.functions import cleaning
from jobtide.functions.cleaning import missing_amount, null_sentinel_columns, parse_posting_date
from jobtide.functions.text import list_to_text, text_to_list
from jobtide.operators import dedup, demands, encoding, geo, history, merge, profiling, reports, search, tagging
from jobtide.operators.components import connected_components
from jobtide.plans import classifier, closing, jobs, master, profiles
from jobtide.schemas import MERGE_KEY, POSTINGS_RAW_COLUMNS, POSTINGS_RAW_SCHEMA, RAW_ORDER
from jobtide.session import Scratch, is_folder, path_exists
from jobtide.sources import csv_files, geo_cache_json
from jobtide.sources.tables import master_postings, postings_raw, read_table, table_path
from jobtide.sources.tag_pages import tag_dictionary_pages
from jobtide.sources.versions import VersionedTable
from jobtide.streaming import daily as daily_stream
from jobtide.streaming import state_tables
from jobtide.streaming.sources import posting_files_stream

log = logging.getLogger(__name__)

TAG_LIMIT = 200


def _distinct_raw(spark, base_dir) -> DataFrame:
    return dedup.distinct_by(postings_raw(spark, base_dir), "seq")


# ---------------------------------------------------------------- cleaning rules

def null_sentinels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whole-cell missing-value sentinels in every text column become null."""
    return null_sentinel_columns(_distinct_raw(spark, base_dir))


def salary_by_level(spark: SparkSession, base_dir: str) -> DataFrame:
    """Minimum salary figures of the master per seniority level and board (zero or NaN as missing).

    One row per (job_level, site) with at least one stated amount: n, exact
    median and mean. Null levels form their own group. Yearly and hourly
    figures are not told apart by the data.
    """
    m = cleaning.zero_amounts_to_null(master_postings(spark, base_dir).select("job_level", "site", "min_amount"))
    return reports.salary_by_group(m, ("job_level", "site"))


def zero_amounts_to_null(spark: SparkSession, base_dir: str) -> DataFrame:
    """Zero or NaN salary amounts become null."""
    raw = _distinct_raw(spark, base_dir)
    return raw.select("seq", missing_amount(F.col("min_amount")).alias("min_amount"),
                      missing_amount(F.col("max_amount")).alias("max_amount"))


def parse_date_posted(spark: SparkSession, base_dir: str) -> DataFrame:
    """Posting date text parsed to a timestamp; anything unparseable is null."""
    raw = _distinct_raw(spark, base_dir)
    return raw.select("seq", parse_posting_date(F.col("date_posted")).alias("date_posted"))


def _clean_master(spark, base_dir) -> DataFrame:
    return cleaning.zero_amounts_to_null(null_sentinel_columns(master_postings(spark, base_dir)))


def column_fill_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per master column: filled values, rows, and whether the 20% fill rule keeps it."""
    return profiling.fill_profile(_clean_master(spark, base_dir), 0.2)


def profile_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Value frequencies of every text and boolean column of the master."""
    return profiling.value_frequencies(master_postings(spark, base_dir))


def site_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Job board of each master row as an integer in order of first appearance."""
    m = master_postings(spark, base_dir).select("master_seq", "site")
    return encoding.first_seen_codes(m, "site", "master_seq", "site_code").select("master_seq", "site_code")


def company_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Postings per company of the master, as stored."""
    return profiling.value_counts(master_postings(spark, base_dir), "company")


def company_name_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Employer names of the master that differ only by case, accents or spacing.

    Such variants split one employer's postings over several names before
    tiering; the report lists each variant under the group's most frequent name.
    """
    m = null_sentinel_columns(master_postings(spark, base_dir).select("company"))
    return profiling.name_variants(m, "company").withColumnRenamed("value", "company")


def level_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Postings per seniority level of the master."""
    return profiling.value_counts(master_postings(spark, base_dir), "job_level")


def _company_counts_clean(spark, base_dir) -> DataFrame:
    m = null_sentinel_columns(master_postings(spark, base_dir).select("company"))
    return encoding.postings_per_value(m, "company", "offers")


def company_quantile_thresholds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Low and high posting-count thresholds from the 2.5% and 97.5% quantiles over companies."""
    return encoding.count_thresholds(_company_counts_clean(spark, base_dir), "offers", 0.025)


def company_tier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tier of every master posting by its company's posting count (2 top, 0 bottom, else 1)."""
    m = null_sentinel_columns(master_postings(spark, base_dir).select("master_seq", "company"))
    return encoding.company_tiers(m, "company", "company_tier").select("master_seq", "company_tier")


def approx_company_thresholds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tier thresholds from approximate quantiles, for very many companies."""
    return encoding.approx_count_thresholds(_company_counts_clean(spark, base_dir), "offers", 0.025)


# ---------------------------------------------------------------- files and unions

def postings_csv_roundtrip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Postings written as headed CSV files (one per run) and read back with the declared schema."""
    scratch = Scratch(spark, "postings_csv")
    out = scratch.path("csv")
    csv_files.write_csv_per_key(postings_raw(spark, base_dir), out,
                                F.date_format("run_at", "yyyy-MM-dd_HH-mm"), "run")
    return csv_files.read_csv(spark, out, POSTINGS_RAW_SCHEMA)


def union_by_name(spark: SparkSession, base_dir: str) -> DataFrame:
    """Master and new postings stacked by column name, master rows first."""
    m = master_postings(spark, base_dir).withColumns({"source": F.lit("master"), "source_rank": F.lit(0)})
    r = postings_raw(spark, base_dir).withColumns({"source": F.lit("new"), "source_rank": F.lit(1)})
    u = m.unionByName(r, allowMissingColumns=True)
    return u.select(*POSTINGS_RAW_COLUMNS, "master_seq", "source", "source_rank")


# ---------------------------------------------------------------- dedup

def dedup_by_url(spark: SparkSession, base_dir: str) -> DataFrame:
    """First collected row of each job URL."""
    return dedup.dedup_by_url(postings_raw(spark, base_dir)).select("seq")


def dedup_by_content(spark: SparkSession, base_dir: str) -> DataFrame:
    """First collected row of each (title, company, location)."""
    return dedup.dedup_by_content(postings_raw(spark, base_dir)).select("seq")


def dedup_cascade(spark: SparkSession, base_dir: str) -> DataFrame:
    """First row per job URL, then first per content key among the survivors."""
    return dedup.dedup_cascade(postings_raw(spark, base_dir)).select("seq")


def dedup_daily_then_monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    """The cascade per collection run, then again per collection month."""
    return dedup.dedup_daily_then_monthly(postings_raw(spark, base_dir)).select("seq", "month")


def dedup_adaptive_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keep-first on the key the columns allow, per file (run) and then over all files."""
    return dedup.dedup_adaptive(postings_raw(spark, base_dir)).select("seq")


def dedup_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per run before dedup, after the URL pass and after the content pass."""
    return dedup.run_audit(postings_raw(spark, base_dir))


def reposted_postings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Content keys collected on two or more days, with their span, URLs and boards."""
    raw = postings_raw(spark, base_dir)
    g = raw.groupBy("title", "company", "location").agg(
        F.min("scrape_date").alias("first_seen"), F.max("scrape_date").alias("last_seen"),
        F.count_distinct("scrape_date").alias("days_seen"), F.count_distinct("job_url").alias("urls"),
        F.array_sort(F.collect_set("site")).alias("sites"))
    return g.where(F.col("days_seen") >= 2)


def posting_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every posting's versions: title, employer, place, level and pay it showed, from when to when (written, then read)."""
    columns = [*MERGE_KEY, *history.SHOWN, "run_at", "seq"]
    seen = [dedup.distinct_by(read_table(spark, base_dir, t).select(*columns, F.lit(rank).alias("source_rank")))
            for rank, t in enumerate(("postings_raw", "postings_wide"))]
    out = Scratch(spark, "posting_history").path("history")
    jobs.write_table(history.posting_versions(seen[0].unionByName(seen[1])), out)
    return spark.read.parquet(out)


def daily_volume_by_site(spark: SparkSession, base_dir: str) -> DataFrame:
    """Collected and kept postings per collection day and board."""
    raw = postings_raw(spark, base_dir)
    collected = raw.groupBy("scrape_date", "site").agg(F.count(F.lit(1)).alias("collected"))
    kept = jobs.daily_rows(raw).groupBy("scrape_date", "site").agg(F.count(F.lit(1)).alias("kept"))
    return (collected.join(kept, ["scrape_date", "site"], "left")
            .select("scrape_date", "site", "collected", F.coalesce("kept", F.lit(0)).cast("bigint").alias("kept")))


def collection_health(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days on which collection failed, or a board returned nothing or far fewer postings than usual."""
    return reports.collection_health(postings_raw(spark, base_dir))


def period_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Day, time and month keys of every collection run."""
    runs = postings_raw(spark, base_dir).select("run_at").distinct()
    ts = F.col("run_at")
    return runs.select("run_at", periods.day_key(ts).alias("day_key"), periods.time_key(ts).alias("time_key"),
                       periods.month_key(ts).alias("month_key"),
                       periods.final_month_key(ts).alias("final_month_key"))


def collection_lag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per board: days between posting and collection, and unusable posting dates."""
    raw = _distinct_raw(spark, base_dir)
    posted = parse_posting_date(F.col("date_posted"))
    x = raw.select("site", F.date_diff("scrape_date", F.to_date(posted)).alias("lag"))
    return x.groupBy("site").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("lag").isNull()).alias("unparsed"),
        F.avg("lag").alias("mean_lag"), F.max("lag").cast("int").alias("max_lag"),
        F.count_if(F.col("lag") > 30).alias("stale"))


# ---------------------------------------------------------------- jobs

def daily_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each run's postings deduplicated into the daily table, written run by run."""
    scratch = Scratch(spark, "daily_ingest")
    path = scratch.path("daily")
    jobs.run_daily_ingest(postings_raw(spark, base_dir), path)
    return jobs.read_daily(spark, path).select(*POSTINGS_RAW_COLUMNS)


MONTHLY_AS_OF = dt.date(2026, 4, 1)


def monthly_compaction(spark: SparkSession, base_dir: str) -> DataFrame:
    """The final table of the month before 2026-04-01, compacted from the daily table."""
    scratch = Scratch(spark, "monthly_compaction")
    daily, monthly = scratch.path("daily"), scratch.path("monthly")
    jobs.run_daily_ingest(postings_raw(spark, base_dir), daily)
    res = jobs.compact_month(spark, daily, monthly, MONTHLY_AS_OF, final=True)
    jobs.retire_daily(scratch, res)
    if not res.written:
        return spark.createDataFrame([], POSTINGS_RAW_SCHEMA).withColumns(
            {"month": F.lit(res.month), "is_final": F.lit(True)})
    return jobs.read_monthly(spark, monthly, res.month, True)


LAST_MONTH_END = dt.date(2026, 6, 1)


def month_end_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Close every finished month: write its final table, then retire its daily data; list where each posting is."""
    scratch = Scratch(spark, "month_end_runs")
    daily, monthly = scratch.path("daily"), scratch.path("monthly")
    jobs.run_daily_ingest(postings_raw(spark, base_dir), daily)
    first = jobs.read_daily(spark, daily).agg(F.min("scrape_date")).first()[0]
    as_of = first.replace(day=1) if first else LAST_MONTH_END
    while as_of < LAST_MONTH_END:
        as_of = (as_of + dt.timedelta(days=32)).replace(day=1)
        jobs.retire_daily(scratch, jobs.compact_month(spark, daily, monthly, as_of, final=True))
    month = F.date_format("scrape_date", "MM-yyyy").alias("month")
    left = jobs.read_daily(spark, daily).select("seq", F.lit("daily").alias("store"), month)
    if not path_exists(spark, monthly):
        return left
    closed = spark.read.schema(POSTINGS_RAW_SCHEMA).parquet(monthly)
    return closed.select("seq", F.lit("monthly").alias("store"), month).unionByName(left)


def month_end_late_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Close months while afternoon runs still arrive: they survive the first closing, and a second one takes them in."""
    scratch = Scratch(spark, "month_end_late_runs")
    daily, monthly = VersionedTable(spark, scratch.path("daily")), VersionedTable(spark, scratch.path("monthly"))
    rows, late = jobs.daily_rows(postings_raw(spark, base_dir)), F.hour("run_at") >= 12
    daily.commit(daily.write_parts(rows.where(~late), F.col("run_at")))
    first = closing.write_final_months(daily, monthly, LAST_MONTH_END)
    daily.commit(daily.write_parts(rows.where(late), F.col("run_at")))
    closing.retire(daily, first)
    second = closing.write_final_months(daily, monthly, LAST_MONTH_END)
    closing.retire(daily, second)
    month = F.date_format("scrape_date", "MM-yyyy").alias("month")
    added = {p["rows"] for p in second.written}
    by_closing = [(late, [p for p in monthly.manifest()["parts"] if (p["rows"] in added) == late]) for late in (False, True)]
    stores = [("monthly", late, monthly.read(parts=parts)) for late, parts in by_closing] + [("daily", False, daily.read())]
    tables = [t.select("seq", F.lit(store).alias("store"), month, F.lit(late).alias("late")) for store, late, t in stores if t.columns]
    return reduce(DataFrame.unionByName, tables)


def market_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Carry all postings through daily, monthly and master tables; technology demand of the grown master."""
    scratch = Scratch(spark, "market_refresh")
    daily, monthly, grown, tagged = (scratch.path(n) for n in ("daily", "monthly", "master", "tagged"))
    jobs.run_daily_ingest(postings_raw(spark, base_dir), daily)
    by_month = jobs.read_daily(spark, daily).drop(jobs.RUN_PARTITION).withColumn("month", F.date_format("scrape_date", "yyyy-MM"))
    kept = dedup.pick_rows(by_month, dedup.cascade_keys(by_month, scope=("month",)), group="month")
    jobs.write_table(kept, monthly, partition_by=("month",), dealt=True)
    months = spark.read.schema(by_month.schema).parquet(monthly)
    table = _stored_master(spark, base_dir, grown)
    for r in master.merge_files(table, months, "month", RAW_ORDER):
        log.info("month %s: %d rows offered, %d inserted", r.month, r.offered, r.inserted)
    jobs.write_table(tagging.tag_descriptions(table.read(), _dictionary(spark, base_dir)).drop("description"), tagged)
    named = spark.read.parquet(tagged).select(F.explode("technologies").alias("technology"), "job_level", "month")
    return named.groupBy("technology").agg(
        F.count(F.lit(1)).alias("offers"), F.count_if(F.col("job_level") == reports.ENTRY_LEVEL).alias("entry_offers"),
        F.count("month").alias("new_offers"))


def salary_bands(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quartiles of yearly pay in euros per technology and seniority level, whatever period the offers state."""
    first = dedup.keep_first(read_table(spark, base_dir, "postings_wide"), MERGE_KEY, ("seq",))
    return reports.salary_bands(tagging.tag_descriptions(reports.yearly_pay(first), _dictionary(spark, base_dir)))


def tech_stacks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sets of three or more technologies that employers often ask for together."""
    tagged = Scratch(spark, "tech_stacks").path("tagged")
    jobs.write_table(tagged_master(spark, base_dir).select("job_level", "technologies"), tagged)
    return reports.technology_stacks(spark.read.parquet(tagged))


def unlisted_technologies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Terms that descriptions list next to known technologies, as candidates for the dictionary."""
    pages = read_table(spark, base_dir, "tag_pages")
    found = tagging.unlisted_terms(master_postings(spark, base_dir), _dictionary(spark, base_dir),
                                   read_table(spark, base_dir, "stop_words"))
    tags = pages.select(F.explode("items").alias("i")).select(F.lower("i.name").alias("term"), F.lit(True).alias("known")).distinct()
    return found.join(tags, "term", "left").select("term", "listed", "named", F.coalesce("known", F.lit(False)).alias("known_tag"))


def search_grid(spark: SparkSession, base_dir: str) -> DataFrame:
    """The numbered board searches with the postings each has collected."""
    return search.searches(spark, postings_raw(spark, base_dir))


def _stored_master(spark, base_dir, root: str) -> VersionedTable:
    """The folder's master as the first version of a versioned table, its files left where they are."""
    table = master.master_table(spark, root)
    table.commit(table.adopt(table_path(base_dir, "master_postings")))
    return table


def master_append(spark: SparkSession, base_dir: str) -> DataFrame:
    """New collection files (one per run) merged into the master, insert-if-absent."""
    table = _stored_master(spark, base_dir, Scratch(spark, "master_append").path("master"))
    master.merge_files(table, postings_raw(spark, base_dir))
    return table.read().select(*POSTINGS_RAW_COLUMNS, "master_seq")


FAULTY_DAYS = (dt.date(2026, 3, 2), dt.date(2026, 3, 8))


def master_undo(spark: SparkSession, base_dir: str) -> DataFrame:
    """The master after a week of faulty runs was taken back out; marks the rows that only came in by that."""
    table, raw = _stored_master(spark, base_dir, Scratch(spark, "master_undo").path("master")), postings_raw(spark, base_dir)
    master.merge_files(table, raw)
    runs = raw.where(F.to_date("run_at").between(*map(F.lit, FAULTY_DAYS))).select("run_at").distinct()
    restored = master.take_out_runs(table, [r.run_at for r in runs.collect()], raw).parts
    kept = [p for p in table.manifest()["parts"] if p["rows"] not in {r["rows"] for r in restored}]
    parts = [table.read(parts=p).select("id", "job_url", "master_seq", "run_at", "seq", F.lit(new).alias("restored"))
             for p, new in ((kept, False), (restored, True)) if p]
    return reduce(DataFrame.unionByName, parts)


def master_append_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per file of a master merge: rows read, offered after in-file dedup, inserted."""
    return merge.merge_audit(master_postings(spark, base_dir), postings_raw(spark, base_dir))


# ---------------------------------------------------------------- dictionary and tagging

def tag_dictionary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Popular-tag names of the first pages, in popularity order."""
    return tag_dictionary_pages(read_table(spark, base_dir, "tag_pages"), TAG_LIMIT)


def _dictionary(spark, base_dir) -> DataFrame:
    return jobs.tech_dictionary(read_table(spark, base_dir, "tag_pages"),
                                read_table(spark, base_dir, "stop_words"), TAG_LIMIT)


def tech_dictionary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Technology terms with their case rule."""
    return _dictionary(spark, base_dir)


def tagged_master(spark: SparkSession, base_dir: str) -> DataFrame:
    return jobs.tag_postings(master_postings(spark, base_dir), _dictionary(spark, base_dir))


def extract_technologies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sorted distinct dictionary technologies named by each master description."""
    return tagged_master(spark, base_dir).select("master_seq", "technologies")


def tag_postings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The master with its description replaced by the technologies it names (written, then read)."""
    scratch = Scratch(spark, "tag_postings")
    out = scratch.path("tagged")
    jobs.run_tag_postings(master_postings(spark, base_dir), read_table(spark, base_dir, "tag_pages"),
                          read_table(spark, base_dir, "stop_words"), out, TAG_LIMIT)
    return spark.read.parquet(out)


def tech_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Postings naming each technology."""
    return reports.tech_counts(tagged_master(spark, base_dir))


def tech_counts_junior(spark: SparkSession, base_dir: str) -> DataFrame:
    """Entry-level postings naming each technology."""
    return reports.tech_counts(reports.entry_level(tagged_master(spark, base_dir)))


def top_technologies(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten most requested technologies."""
    return reports.top_k(tech_counts(spark, base_dir), 10)


def top_technologies_junior(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten technologies entry-level postings ask for most."""
    return reports.top_k(tech_counts_junior(spark, base_dir), 10)


def top_technologies_by_level(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten most requested technologies of every seniority level."""
    t = tagged_master(spark, base_dir).where(F.col("job_level").isNotNull())
    return reports.top_k(reports.tech_counts(t, by=("job_level",)), 10, by=("job_level",))


def tech_share_by_city(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of postings naming each technology, per searched city."""
    return reports.tech_share_by_group(tagged_master(spark, base_dir), "search_location")


def tech_cooccurrence(spark: SparkSession, base_dir: str) -> DataFrame:
    """Postings naming both technologies of each pair."""
    return reports.cooccurrence(tagged_master(spark, base_dir))


def salary_by_technology(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per technology: postings stating a minimum amount, its median and mean."""
    t = cleaning.zero_amounts_to_null(tagged_master(spark, base_dir))
    return reports.salary_by_technology(t)


def experience_required(spark: SparkSession, base_dir: str) -> DataFrame:
    """Years of experience that postings ask for, per technology and seniority level."""
    return demands.experience_required(master_postings(spark, base_dir), _dictionary(spark, base_dir))


def learning_path(spark: SparkSession, base_dir: str) -> DataFrame:
    """The order in which to learn technologies so that entry-level postings are covered as soon as possible."""
    return demands.learning_path(reports.entry_level(tagged_master(spark, base_dir)), Scratch(spark, "learning_path").path("lists"))


def role_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """The typical role profiles of the market: postings grouped by the technologies they ask for."""
    return profiles.role_profiles(tagged_master(spark, base_dir), Scratch(spark, "role_profiles").path("lists"))


def list_literal_roundtrip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Technology lists written as quoted list text and parsed back."""
    t = tagged_master(spark, base_dir).select("master_seq", list_to_text(F.col("technologies"))
                                              .alias("technologies_text"))
    return t.withColumn("technologies", text_to_list(F.col("technologies_text")))


def monthly_tech_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Month-by-month demand per technology over deduplicated collected postings."""
    kept = dedup.dedup_daily_then_monthly(postings_raw(spark, base_dir))
    tagged = jobs.tag_postings(kept.select("seq", "month", "description"), _dictionary(spark, base_dir), "seq")
    return reports.tech_share_by_group(tagged, "month")


# ---------------------------------------------------------------- geography

def _geo_inputs(spark, base_dir):
    return (master_postings(spark, base_dir), read_table(spark, base_dir, "geo_cache"),
            read_table(spark, base_dir, "gazetteer"))


def geo_cache_misses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct master locations the cache does not hold yet."""
    m, cache, _ = _geo_inputs(spark, base_dir)
    return geo.cache_misses(m, cache)


def extract_country_city(spark: SparkSession, base_dir: str) -> DataFrame:
    """Country and city of every successful geocoder answer."""
    return geo.answers_country_city(read_table(spark, base_dir, "gazetteer"))


def geo_resolve(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each cache miss resolved against the geocoder answers."""
    m, cache, gaz = _geo_inputs(spark, base_dir)
    return geo.resolve(geo.cache_misses(m, cache), gaz)


def geo_cache_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Resolved entries written over the cache (written, then read)."""
    m, cache, gaz = _geo_inputs(spark, base_dir)
    scratch = Scratch(spark, "geo_cache_upsert")
    out = scratch.path("cache_v1")
    jobs.write_table(geo.upsert(cache, geo.resolve(geo.cache_misses(m, cache), gaz)), out)
    return jobs.read_cache(spark, out)


def geo_cache_retry(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cache grown by the master's misses, with failed lookups tried again."""
    m, cache, gaz = _geo_inputs(spark, base_dir)
    out = Scratch(spark, "geo_cache_retry").path("cache_v1")
    jobs.run_geo_refresh(m, cache, gaz, out, retry_errors=True)
    return jobs.read_cache(spark, out)


def geo_cache_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cache grown by the resolved misses of the master (written as a new version)."""
    m, cache, gaz = _geo_inputs(spark, base_dir)
    scratch = Scratch(spark, "geo_cache_refresh")
    out = scratch.path("cache_v1")
    jobs.run_geo_refresh(m, cache, gaz, out)
    return jobs.read_cache(spark, out)


def geo_cache_json_import(spark: SparkSession, base_dir: str) -> DataFrame:
    """The cache written in its JSON object form and loaded back."""
    scratch = Scratch(spark, "geo_cache_json")
    out = scratch.path("cache_json")
    geo_cache_json.write_cache_json(read_table(spark, base_dir, "geo_cache"), out)
    return geo_cache_json.read_cache_json(spark, out)


def resolved_master(spark: SparkSession, base_dir: str) -> DataFrame:
    """Master rows with country and city from the refreshed cache."""
    m, cache, gaz = _geo_inputs(spark, base_dir)
    return geo.enrich(m, geo.refresh(m, cache, gaz), "location", drop_location=False)


def geo_enrich(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every master posting's location replaced by its resolved country and city."""
    return resolved_master(spark, base_dir).select("master_seq", "country", "city")


def spain_city_postings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Master postings placed in a Spanish city."""
    return reports.spain_city_rows(resolved_master(spark, base_dir)).select("master_seq", "city")


def remote_by_location(spark: SparkSession, base_dir: str) -> DataFrame:
    """Remote postings per resolved (country, city)."""
    return reports.remote_by_location(resolved_master(spark, base_dir))


def offers_by_province(spark: SparkSession, base_dir: str) -> DataFrame:
    """Postings per Spanish province, names cleaned before counting."""
    return reports.offers_by_province(resolved_master(spark, base_dir))


def province_share_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Provinces holding at least 0.5% of province postings."""
    return reports.share_filter(offers_by_province(spark, base_dir), 0.005)


def province_boundary_match(spark: SparkSession, base_dir: str) -> DataFrame:
    """Province counts matched to boundary shapes by exact name."""
    return reports.boundary_match(offers_by_province(spark, base_dir),
                                  read_table(spark, base_dir, "boundary_features"))


def province_to_region(spark: SparkSession, base_dir: str) -> DataFrame:
    """Province counts rolled up to autonomous communities."""
    return reports.region_rollup(offers_by_province(spark, base_dir),
                                 read_table(spark, base_dir, "place_regions"))


def remote_share_by_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of remote postings per search term of the master."""
    m = master_postings(spark, base_dir)
    g = m.groupBy("search_query").agg(F.count(F.lit(1)).alias("rows"),
                                      F.count_if(F.col("is_remote")).alias("remote"),
                                      F.count_if(F.col("is_remote").isNull()).alias("unknown"))
    return g.withColumn("share", F.try_divide(F.col("remote"), (F.col("rows") - F.col("unknown")).cast("double")))


# ---------------------------------------------------------------- training and report

def _run_training(spark, base_dir, scratch: Scratch, keep: tuple[str, ...] = ()) -> jobs.TrainingResult:
    tagged_path = scratch.path("tagged")
    jobs.run_tag_postings(master_postings(spark, base_dir), read_table(spark, base_dir, "tag_pages"),
                          read_table(spark, base_dir, "stop_words"), tagged_path, TAG_LIMIT)
    return jobs.run_training_table(spark.read.parquet(tagged_path), read_table(spark, base_dir, "geo_cache"),
                                   read_table(spark, base_dir, "gazetteer"), scratch.path("cache_v1"),
                                   scratch.path("training"), keep=keep)


def training_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The tagged master cleaned and encoded for model training."""
    res = _run_training(spark, base_dir, Scratch(spark, "training_table"))
    return spark.read.parquet(res.table_path)


def market_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seniority, technology, remote and province demand tables from the persisted training table."""
    res = _run_training(spark, base_dir, Scratch(spark, "market_report"))
    return jobs.market_report(spark.read.parquet(res.table_path))


def training_file(spark: SparkSession, base_dir: str) -> DataFrame:
    """The training table as the CSV file of the report notebooks, with places and technologies read back from it."""
    scratch = Scratch(spark, "training_file")
    res = _run_training(spark, base_dir, scratch)
    jobs.write_training_file(spark.read.parquet(res.table_path), scratch.path("file"))
    return jobs.read_training_file(spark, scratch.path("file"))


def search_postings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Newest matching postings of the last 24 hours per search and board, at most 40."""
    return search.search_postings(postings_raw(spark, base_dir), dt.datetime(2026, 3, 2, 5, 1, 0))


# ---------------------------------------------------------------- streams

def _posting_stream(spark, base_dir) -> DataFrame:
    """The raw postings table as a file stream (new files of the table become new batches)."""
    table = table_path(base_dir, "postings_raw")
    if is_folder(spark, table):
        return posting_files_stream(spark, table)
    return posting_files_stream(spark, base_dir, glob="postings_raw.parquet")


def stream_daily_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily table maintained by the ingest stream."""
    scratch = Scratch(spark, "stream_daily_ingest")
    h = daily_stream.stream_daily_ingest(_posting_stream(spark, base_dir), scratch.path("state"))
    return h.read_daily(spark).select(*POSTINGS_RAW_COLUMNS)


def stream_tech_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running postings per technology over the stream's deduplicated daily rows."""
    matcher = tagging.DictionaryMatcher.fetch(_dictionary(spark, base_dir))

    def techs(daily: DataFrame) -> DataFrame:
        return daily_stream.per_run_counts(["technology"], "technology")(
            matcher.tag(daily, "description", "technology"))

    scratch = Scratch(spark, "stream_tech_counts")
    h = daily_stream.stream_daily_ingest(_posting_stream(spark, base_dir), scratch.path("state"),
                                         {"tech": techs})
    return daily_stream.summed(h.read_aggregate(spark, "tech"), ["technology"])


def stream_daily_site_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Kept postings per collection day and board, maintained by the stream."""
    scratch = Scratch(spark, "stream_daily_site_counts")
    h = daily_stream.stream_daily_ingest(_posting_stream(spark, base_dir), scratch.path("state"),
                                         {"site": daily_stream.per_run_counts(["site"], out="kept")})
    return daily_stream.summed(h.read_aggregate(spark, "site"), ["scrape_date", "site"], "kept")


def stream_monthly_compaction(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly tables kept by the daily stream: final for closed months, provisional for the newest."""
    scratch = Scratch(spark, "stream_monthly_compaction")
    h = daily_stream.stream_daily_ingest(_posting_stream(spark, base_dir), scratch.path("state"), monthly=True)
    return h.read_monthly(spark).select(*POSTINGS_RAW_COLUMNS, "month", "is_final")


def stream_master_append(spark: SparkSession, base_dir: str) -> DataFrame:
    """Master grown by the arriving collection files."""
    scratch = Scratch(spark, "stream_master_append")
    out = state_tables.stream_master_append(_posting_stream(spark, base_dir), master_postings(spark, base_dir),
                                            scratch.path("state"))
    return out.select(*POSTINGS_RAW_COLUMNS, "master_seq")


def stream_geo_cache_fill(spark: SparkSession, base_dir: str) -> DataFrame:
    """Geo cache grown by the locations of arriving postings."""
    scratch = Scratch(spark, "stream_geo_cache_fill")
    return state_tables.stream_geo_cache_fill(_posting_stream(spark, base_dir),
                                              read_table(spark, base_dir, "geo_cache"),
                                              read_table(spark, base_dir, "gazetteer"), scratch.path("state"))


# ---------------------------------------------------------------- near duplicates


# ---------------------------------------------------------------- level classifier

def level_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seniority level learned from the training table, filling postings whose level is missing.

    One row per master posting: its known level (or null), the model's
    prediction and the filled level (known level first).
    """
    # Levels are what the model learns from and fills, so they stay however sparse they are.
    res = _run_training(spark, base_dir, Scratch(spark, "level_classifier"), keep=(classifier.LABEL,))
    filled, _ = classifier.fill_levels(spark.read.parquet(res.table_path))
    return filled
