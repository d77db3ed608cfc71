"""Declared schemas of the posting tables.

Everything is nullable; the collection order of raw postings is ``(run_at, seq)``
and that of the master table is ``master_seq``.
"""

from pyspark.sql import types as T

POSTINGS_RAW_DDL = (
    "id string, site string, job_url string, job_url_direct string, title string, company string, "
    "location string, date_posted string, job_type string, min_amount double, max_amount double, "
    "is_remote boolean, job_level string, job_function string, emails string, description string, "
    "company_industry string, company_url string, company_logo string, company_url_direct string, "
    "company_description string, search_location string, search_query string, scrape_date date, "
    "run_at timestamp_ntz, seq bigint"
)

MASTER_DDL = (
    "id string, site string, job_url string, job_url_direct string, title string, company string, "
    "location string, date_posted string, job_type string, min_amount double, max_amount double, "
    "is_remote boolean, job_level string, job_function string, description string, "
    "company_industry string, company_url string, company_description string, search_location string, "
    "search_query string, master_seq bigint"
)

# What later collection files carry beside the columns of raw postings.
WIDE_DDL = POSTINGS_RAW_DDL + (
    ", salary_source string, interval string, currency string, listing_type string, company_addresses string, "
    "company_num_employees string, company_revenue string, skills string, experience_range string, "
    "company_rating double, company_reviews_count bigint, vacancy_count bigint, work_from_home_type string"
)

GEO_CACHE_DDL = "location string, country string, city string, status string"


_TYPES = {"string": T.StringType(), "double": T.DoubleType(), "boolean": T.BooleanType(), "date": T.DateType(),
          "timestamp_ntz": T.TimestampNTZType(), "bigint": T.LongType(), "int": T.IntegerType()}


def ddl_schema(ddl: str) -> T.StructType:
    """Schema of a flat ``name type, ...`` column list (no session needed)."""
    fields = []
    for part in ddl.split(","):
        name, typ = part.split()
        fields.append(T.StructField(name, _TYPES[typ], True))
    return T.StructType(fields)


POSTINGS_RAW_SCHEMA = ddl_schema(POSTINGS_RAW_DDL)
MASTER_SCHEMA = ddl_schema(MASTER_DDL)
WIDE_SCHEMA = ddl_schema(WIDE_DDL)
GEO_CACHE_SCHEMA = ddl_schema(GEO_CACHE_DDL)

POSTINGS_RAW_COLUMNS = [f.name for f in POSTINGS_RAW_SCHEMA.fields]
MASTER_COLUMNS = [f.name for f in MASTER_SCHEMA.fields]

# Raw collection order and the keys the dedup passes use.
RAW_ORDER = ("run_at", "seq")
URL_KEY = ("job_url",)
CONTENT_KEY = ("title", "company", "location")
MERGE_KEY = ("id", "job_url")
