"""Technology dictionary and description tagging.

A posting's technologies are the distinct lower-cased description tokens that
match a dictionary term: terms of at most two characters match only a token
spelled exactly the same, longer terms match case-insensitively. Only single
tokens are matched, so multi-word phrases never match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobtide.functions.text import TOKEN_PATTERN, tokens

# Terms always added to the tag list although they are stop words in English.
EXTRA_TERMS = ("go", "r")

# Popular tags that are generic words rather than technologies, removed from the dictionary.
BLOCKED_TERMS = (
    "performance", "testing", "security", "string", "array", "list", "function", "object", "api",
    "rest", "json", "documentation", "deployment", "automation", "clean", "move", "code", "work",
    "linux", "windows", "ios", "android", "version-control", "facebook", "join", "variables",
    "validation",
)


def build_dictionary(tag_names: DataFrame, stop_words: DataFrame, extra_terms=EXTRA_TERMS,
                     blocked=BLOCKED_TERMS, short_len: int = 2) -> DataFrame:
    """``term, case_sensitive`` from tag names (column ``name``) and a stop-word table (``word``).

    Tags plus the extra terms, minus the blocked words, minus terms whose lower
    case is a stop word in any language (the extra terms are exempt).
    """
    spark = tag_names.sparkSession
    extras = spark.createDataFrame([(t,) for t in extra_terms], "term string")
    terms = (tag_names.select(F.col("name").alias("term")).where(F.col("term").isNotNull())
             .unionByName(extras).distinct()
             .where(~F.col("term").isin(*blocked)))
    stops = stop_words.select(F.col("word").alias("stop")).where(F.col("stop").isNotNull()).distinct()
    not_stop = terms.join(stops, F.lower(terms.term) == stops.stop, "left_anti")
    kept = not_stop.unionByName(terms.where(F.col("term").isin(*extra_terms))).distinct()
    return kept.select("term", (F.length("term") <= short_len).alias("case_sensitive"))


def _finish(matched: Column) -> Column:
    # nullif evaluates its argument once (a conditional on the size would run the matcher twice).
    lowered = F.sort_array(F.array_distinct(F.transform(matched, F.lower)))
    return F.nullif(lowered, F.array().cast("array<string>"))


def token_is_term(token: Column, exact_terms: list[str], folded_terms: list[str]) -> Column:
    """The term lists become hash-set lookups inside the projection."""
    cond = F.lit(False)
    if exact_terms:
        cond = cond | token.isin(*exact_terms)
    if folded_terms:
        cond = cond | F.lower(token).isin(*folded_terms)
    return cond


def technologies_expr(text: Column, exact_terms, folded_terms) -> Column:
    exact_terms, folded_terms = list(exact_terms), list(folded_terms)
    return _finish(F.filter(tokens(text), lambda t: token_is_term(t, exact_terms, folded_terms)))


class DictionaryMatcher:
    """A bounded dictionary fetched once and inlined into tagging expressions."""

    def __init__(self, exact_terms, folded_terms):
        self.exact = sorted(set(exact_terms))
        self.folded = sorted(set(folded_terms))

    @classmethod
    def fetch(cls, dictionary: DataFrame) -> DictionaryMatcher:
        """The matcher of a whole dictionary, which the number of tag pages read bounds."""
        terms = dictionary.select("term", "case_sensitive").collect()
        return cls([r.term for r in terms if r.case_sensitive], [r.term for r in terms if not r.case_sensitive])

    def expr(self, text: Column) -> Column:
        return technologies_expr(text, self.exact, self.folded)

    def matches(self, token: Column) -> Column:
        """Whether a single token is a dictionary term."""
        return token_is_term(token, self.exact, self.folded)

    def tag(self, df: DataFrame, text_col: str = "description", out_col: str = "technologies") -> DataFrame:
        return df.withColumn(out_col, self.expr(F.col(text_col)))


def unlisted_terms(df: DataFrame, dictionary: DataFrame, stop_words: DataFrame, text_col: str = "description",
                   blocked=BLOCKED_TERMS) -> DataFrame:
    """``term, listed, named``: words that texts list next to dictionary terms but the dictionary lacks.

    Two tokens are listed together if one comma or slash is all that stands
    between them. ``listed`` counts the texts that do so, ``named`` those that
    hold the word anywhere. Stop words and the blocked words are left out.
    """
    known = DictionaryMatcher.fetch(dictionary)
    # Tokens between marks: the odd pieces are tokens, the even ones what separates them.
    pieces = F.split(F.regexp_replace(text_col, f"({TOKEN_PATTERN})", "\u0001$1\u0001"), "\u0001")
    at = F.sequence(F.lit(1), F.size("pieces") - 1, F.lit(2))
    token = F.struct(F.get("pieces", F.col("i")).alias("token"), *[F.get("pieces", F.col("i") + d).alias(n) for d, n in (
        (-2, "left"), (-1, "before"), (1, "after"), (2, "right"))])
    rows = (df.select(pieces.alias("pieces")).where(F.size("pieces") > 1).withColumn("row", F.monotonically_increasing_id())
            .select("row", "pieces", F.explode(at).alias("i")).select("row", token.alias("t")).select("row", "t.*"))
    beside = [F.col(gap).rlike(r"^\s*[,/]\s*\z") & F.coalesce(known.matches(F.col(other)), F.lit(False))
              for gap, other in (("before", "left"), ("after", "right"))]
    term = F.lower("token")
    per_row = (rows.groupBy("row", term.alias("term"))
               .agg(F.max((beside[0] | beside[1]) & ~known.matches(F.col("token"))).alias("listed")))
    counts = per_row.groupBy("term").agg(F.count_if("listed").alias("listed"), F.count(F.lit(1)).alias("named")).where("listed > 0")
    stops = stop_words.select(F.col("word").alias("term"))
    return counts.where(~F.col("term").isin(*blocked)).join(stops, "term", "left_anti")


def named_terms(df: DataFrame, known: DataFrame, longer: DataFrame, text_col: str = "description") -> DataFrame:
    """Replace the text by ``named``, its distinct tokens that match the longer dictionary, and ``fresh``.

    ``fresh`` tells that nothing in it matches the known dictionary. Each text is cut into tokens once.
    """
    before, after = DictionaryMatcher.fetch(known), DictionaryMatcher.fetch(longer)
    words = df.withColumn(text_col, tokens(F.col(text_col)))
    return words.withColumns({"named": F.array_distinct(F.filter(text_col, after.matches)),
                              "fresh": ~F.coalesce(F.exists(text_col, before.matches), F.lit(False))}).drop(text_col)


def technologies_of(named: Column) -> Column:
    """The technology list of a text from its matching tokens."""
    return _finish(named)


def dictionary_growth(named: DataFrame, known: DataFrame, longer: DataFrame, row_key: str) -> DataFrame:
    """``term, added, offers, newly_tagged`` for every term of the longer dictionary, from ``named_terms``; a row counts once per term."""
    named = named.select(row_key, "fresh", F.explode("named").alias("token"))
    terms = longer.select("term", "case_sensitive", F.lower("term").alias("folded"))
    hits = (named.withColumn("folded", F.lower("token")).join(terms, "folded").where("NOT case_sensitive OR token = term")
            .select(row_key, "term", "fresh").distinct())
    counts = hits.groupBy("term").agg(F.count(F.lit(1)).alias("offers"), F.count_if("fresh").alias("newly_tagged"))
    old = known.select("term", F.lit(False).alias("added"))
    return longer.select("term").join(old, "term", "left").join(counts, "term", "left").select(
        "term", F.coalesce("added", F.lit(True)).alias("added"), F.coalesce("offers", F.lit(0)).alias("offers"),
        F.coalesce("newly_tagged", F.lit(0)).alias("newly_tagged"))


def tag_descriptions(df: DataFrame, dictionary: DataFrame, text_col: str = "description",
                     out_col: str = "technologies") -> DataFrame:
    """Add ``out_col`` (sorted distinct matched tokens, lower-cased; null when none).

    The dictionary's terms are looked up inside one projection, so tagging
    shuffles nothing whatever the dictionary's size.
    """
    return DictionaryMatcher.fetch(dictionary).tag(df, text_col, out_col)
