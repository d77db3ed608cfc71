"""Demand reports over tagged postings: counts, top-k, shares, places and trends."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobtide.functions.cleaning import missing_amount
from jobtide.functions.geo import province_name

ENTRY_LEVEL = "entry level"


def exploded_technologies(df: DataFrame, tech_col: str = "technologies", keep=()) -> DataFrame:
    """One row per (posting, technology); the lists are already distinct per posting."""
    return df.select(*keep, F.explode(tech_col).alias("technology"))


def tech_counts(df: DataFrame, tech_col: str = "technologies", by=()) -> DataFrame:
    """Postings per technology (optionally per group); null lists contribute nothing."""
    return (exploded_technologies(df, tech_col, by).groupBy(*by, "technology")
            .agg(F.count(F.lit(1)).alias("offers")))


def entry_level(df: DataFrame, level: str = ENTRY_LEVEL) -> DataFrame:
    return df.where(F.col("job_level") == level)


def top_k(counts: DataFrame, k: int = 10, by=(), value: str = "offers", label: str = "technology") -> DataFrame:
    """First ``k`` rows by value descending, then label ascending, with ``rank`` 1..k per group.

    Per group, the filter on ``row_number`` becomes a partial WindowGroupLimit,
    so each task forwards at most k rows per group.
    """
    order = [F.desc(value), F.asc(label)]
    if not by:
        # Global top-k: an ordered limit (top k per task, then merged); only k rows get ranked.
        top = counts.orderBy(*order).limit(k)
        ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
        return ranked.select("rank", label, value)
    w = Window.partitionBy(*by).orderBy(*order)
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    return ranked.select(*by, "rank", label, value)


def remote_by_location(df: DataFrame) -> DataFrame:
    """Remote postings per resolved (country, city) pair."""
    return (df.where(F.col("is_remote") & F.col("country").isNotNull() & F.col("city").isNotNull())
            .groupBy("country", "city").agg(F.count(F.lit(1)).alias("offers")))


def spain_city_rows(df: DataFrame, country: str = "España") -> DataFrame:
    """Rows placed in a city of the country (rows naming only the country are excluded)."""
    return df.where((F.col("country") == country) & F.col("city").isNotNull() & (F.col("city") != country))


def offers_by_province(df: DataFrame) -> DataFrame:
    """Postings per cleaned province name (cleaned before counting)."""
    return (spain_city_rows(df).select(province_name(F.col("city")).alias("province"))
            .groupBy("province").agg(F.count(F.lit(1)).alias("offers")))


def share_filter(counts: DataFrame, min_share: float = 0.005, value: str = "offers") -> DataFrame:
    """Rows holding at least ``min_share`` of the total; the total is a scalar subquery."""
    total = counts.agg(F.sum(value)).scalar()
    return (counts.withColumn("share", F.col(value) / total)
            .where(F.col(value) >= F.lit(min_share) * total))


def collection_health(raw: DataFrame, days: int = 7) -> DataFrame:
    """``day, site, postings, usual, status`` for every board and calendar day of the collection.

    ``usual`` is the median over the latest ``days`` earlier days on which anything
    was collected, an odd number. Rows are only counted per day and board; everything
    after that works on those counts.
    """
    counts = raw.groupBy(F.col("scrape_date").alias("day"), "site").agg(F.count_distinct("seq").alias("n"))
    span = counts.agg(F.sequence(F.min("day"), F.max("day")).alias("days"), F.collect_set("site").alias("sites"))
    grid = span.select("sites", F.explode("days").alias("day")).select("day", F.explode("sites").alias("site"))
    filled = grid.join(counts, ["day", "site"], "left").select("day", "site", F.coalesce("n", F.lit(0)).alias("postings"))
    ran = filled.withColumn("ran", F.max("postings").over(Window.partitionBy("day")) > 0)
    before = Window.partitionBy("site").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    seen = F.collect_list(F.when(F.col("ran"), F.col("postings"))).over(before)
    usual = F.when(F.size("seen") >= days, F.get(F.sort_array(F.slice("seen", -days, days)), F.lit(days // 2)))
    judged = ran.withColumn("seen", seen).withColumn("usual", usual)
    status = (F.when(~F.col("ran"), "no run").when(F.col("postings") == 0, "silent")
              .when(F.col("postings") * 2 < F.col("usual"), "low").otherwise("ok"))
    return judged.select("day", "site", "postings", "usual", status.alias("status"))


def province_layer(offers: DataFrame, boundaries: DataFrame) -> DataFrame:
    """``feature_id, name, cod_prov, geometry_type, offers``: every boundary shape, without postings too."""
    named = offers.select(F.col("province").alias("name"), "offers")
    shapes = boundaries.select("feature_id", "properties.name", "properties.cod_prov", "geometry_type")
    return shapes.join(named, "name", "left").select("feature_id", "name", "cod_prov", "geometry_type",
                                                     F.coalesce("offers", F.lit(0)).alias("offers"))


def boundary_match(provinces: DataFrame, features: DataFrame) -> DataFrame:
    """Each province matched to the boundary feature with exactly its name (or flagged unmatched)."""
    f = features.select(F.col("feature_id"), F.col("properties.name").alias("__name"),
                        F.col("properties.cod_prov").alias("cod_prov"))
    j = provinces.join(f, provinces.province == f["__name"], "left")
    return j.select("province", "offers", "feature_id", "cod_prov",
                    F.col("feature_id").isNotNull().alias("matched"))


def region_rollup(provinces: DataFrame, place_regions: DataFrame) -> DataFrame:
    """Province counts summed per region; unmatched provinces form the null-region row."""
    pr = place_regions.select(F.col("place").alias("province"), "region")
    return (provinces.join(pr, "province", "left").groupBy("region")
            .agg(F.sum("offers").cast("bigint").alias("offers")))


def tech_share_by_group(df: DataFrame, group: str, tech_col: str = "technologies") -> DataFrame:
    """Per group and technology: postings naming it, group size and their ratio.

    Every posting also counts once under a null technology, so one aggregation
    gives the group sizes too and the input is evaluated once. Null groups have no row.
    """
    named = F.concat(F.array(F.lit(None).cast("string")), F.coalesce(F.col(tech_col), F.array().cast("array<string>")))
    counts = (df.where(F.col(group).isNotNull()).select(group, F.explode(named).alias("technology"))
              .groupBy(group, "technology").agg(F.count(F.lit(1)).alias("offers")))
    size = F.max(F.when(F.col("technology").isNull(), F.col("offers"))).over(Window.partitionBy(group))
    return (counts.withColumn("postings", size).where(F.col("technology").isNotNull())
            .select(group, "technology", "offers", "postings", (F.col("offers") / F.col("postings")).alias("share")))


def cooccurrence(df: DataFrame, tech_col: str = "technologies") -> DataFrame:
    """Postings per unordered pair of distinct technologies, ``tech_a < tech_b``.

    Pairs are formed inside each posting's own sorted list (bounded by the
    dictionary): each element pairs with the elements after it. No filter is
    placed on the list, which would be pushed below (and re-run) the tagging.
    """
    lists = df.select(F.col(tech_col).alias("t"))
    firsts = lists.select(F.posexplode("t").alias("i", "tech_a"), "t")
    pairs = firsts.select("tech_a", F.explode(F.slice("t", F.col("i") + 2, F.size("t"))).alias("tech_b"))
    return pairs.groupBy("tech_a", "tech_b").agg(F.count(F.lit(1)).alias("offers"))


def technology_stacks(df: DataFrame, tech_col: str = "technologies", min_share: float = 0.05, min_offers: int = 10,
                      min_size: int = 3) -> DataFrame:
    """``stack, offers, share, entry_offers``: sets of technologies that many postings name together.

    Frequent sets come from FP-growth, whose groups are split by item. Entry
    level postings are counted through the first technology of a set.
    """
    named = df.where(F.col(tech_col).isNotNull())
    rows = named.count()
    least = max(min_offers, -(-rows * round(min_share * 1000) // 1000))
    if least > rows:
        return df.sparkSession.createDataFrame([], "stack array<string>, offers bigint, share double, entry_offers bigint")
    found = FPGrowth(itemsCol=tech_col, minSupport=(least - 0.5) / rows).fit(named.select(tech_col)).freqItemsets
    stacks = found.where(F.size("items") >= min_size).select(F.array_sort("items").alias("stack"), F.col("freq").alias("offers"))
    entry = entry_level(named).select(tech_col, F.explode(tech_col).alias("first"))
    counts = (stacks.select("stack", F.col("stack")[0].alias("first")).join(entry, "first")
              .where(F.size(F.array_except("stack", tech_col)) == 0).groupBy("stack").agg(F.count(F.lit(1)).alias("entry_offers")))
    return stacks.join(counts, "stack", "left").select(
        "stack", "offers", (F.col("offers") / rows).alias("share"), F.coalesce("entry_offers", F.lit(0)).cast("bigint").alias("entry_offers"))


def salary_by_technology(df: DataFrame, amount_col: str = "min_amount",
                         tech_col: str = "technologies") -> DataFrame:
    """Per technology: postings stating an amount, its exact median and its mean."""
    x = exploded_technologies(df.where(F.col(amount_col).isNotNull()), tech_col, (amount_col,))
    return x.groupBy("technology").agg(
        F.count(F.lit(1)).alias("n"), F.median(amount_col).alias("median_min"),
        F.avg(amount_col).alias("mean_min"))


#: Pay periods of a year.
PERIODS = {"yearly": 1, "monthly": 12, "weekly": 52, "daily": 260, "hourly": 2080}


def yearly_pay(df: DataFrame, currency: str = "EUR") -> DataFrame:
    """Rows that state pay in the currency and a known interval, with ``yearly_pay``.

    It is the midpoint of the range, or the lower end if the upper one is missing or smaller.
    """
    low, high = missing_amount(F.col("min_amount")), missing_amount(F.col("max_amount"))
    factor = F.lit(None).cast("int")
    for name, times in PERIODS.items():
        factor = F.when(F.col("interval") == name, times).otherwise(factor)
    pay = F.when(high >= low, (low + high) / 2).otherwise(low) * factor
    return df.where(F.col("currency") == currency).withColumn("yearly_pay", pay).where("yearly_pay IS NOT NULL")


def salary_bands(df: DataFrame, tech_col: str = "technologies") -> DataFrame:
    """Quartiles of ``yearly_pay`` per technology and seniority level; a null level is a group of its own."""
    q = F.percentile("yearly_pay", [0.25, 0.5, 0.75])
    rows = exploded_technologies(df, tech_col, ("job_level", "yearly_pay"))
    return (rows.groupBy("technology", "job_level").agg(F.count(F.lit(1)).alias("offers"), q.alias("q"))
            .select("technology", "job_level", "offers", *[F.col("q")[i].alias(n) for i, n in enumerate(("p25", "median", "p75"))]))


def salary_by_group(df: DataFrame, by, amount_col: str = "min_amount") -> DataFrame:
    """Per group: postings stating an amount, its exact median and its mean."""
    return (df.where(F.col(amount_col).isNotNull()).groupBy(*by)
            .agg(F.count(F.lit(1)).alias("n"), F.median(amount_col).alias("median_min"),
                 F.avg(amount_col).alias("mean_min")))
