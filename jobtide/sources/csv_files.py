"""Headed CSV exchange files of postings.

Descriptions hold newlines, doubled quotes and backslashes, so files are written
and read with ``multiLine`` and ``"`` as both quote and escape character, and the
writer keeps leading and trailing spaces. Cells equal to a CSV NA token read as
null, and NaN amounts as null.

Daily files need not share a header: columns can come in another order, some
files lack columns and some have more. ``read_aligned`` groups files by header
layout, reads each group under its own header and unites them by column name,
so a value never lands in another column's place.
"""

from __future__ import annotations

import csv
import logging
import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobtide.functions.cleaning import CSV_NA_TOKENS, null_if_in
from jobtide.functions.text import list_literal
from jobtide.session import list_files, path_exists, rename_new

log = logging.getLogger(__name__)

TS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
CSV_OPTIONS = {
    "header": "true", "multiLine": "true", "quote": '"', "escape": '"', "encoding": "UTF-8",
    "timestampNTZFormat": TS_FORMAT, "timestampFormat": TS_FORMAT, "dateFormat": "yyyy-MM-dd",
}
WRITE_OPTIONS = {**CSV_OPTIONS, "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
READ_OPTIONS = {**CSV_OPTIONS, "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
                "mode": "PERMISSIVE"}


def na_to_null(df: DataFrame, tokens=CSV_NA_TOKENS) -> DataFrame:
    """NA-token text cells and NaN numbers become null."""
    out = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, T.StringType):
            c = null_if_in(c, tokens)
        elif isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            c = F.when(~F.isnan(c), c)
        out.append(c.alias(f.name))
    return df.select(out)


def write_csv_per_key(df: DataFrame, path: str, key: F.Column, key_name: str = "file") -> None:
    """One headed CSV file per value of ``key`` under ``path/<key_name>=<value>/``.

    Rows are shuffled by the key so that each key's rows land in one task and
    one file; the key column is a folder name only, the file keeps every column.
    """
    out = df.withColumn(f"__{key_name}", key)
    (out.repartition(f"__{key_name}").write.mode("errorifexists").options(**WRITE_OPTIONS)
     .partitionBy(f"__{key_name}").csv(path))


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Headed CSV files (folders are read recursively) with a declared schema; NA tokens to null."""
    df = (spark.read.options(**READ_OPTIONS).option("recursiveFileLookup", "true")
          .option("enforceSchema", "false").schema(schema).csv(path))
    return na_to_null(df.select([f.name for f in schema.fields]))


def file_header(spark: SparkSession, path: str) -> tuple[str, ...]:
    """Column names of a headed CSV file, which may be compressed; none for an empty file."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    stream = hpath.getFileSystem(conf).open(hpath)
    try:
        codec = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(conf).getCodec(hpath)
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(
            codec.createInputStream(stream) if codec else stream, "UTF-8"))
        head = reader.readLine() or ""
        while head.count('"') % 2 and (more := reader.readLine()) is not None:
            head += "\n" + more
    finally:
        stream.close()
    return tuple(next(csv.reader([head.removeprefix("\ufeff")]), []))


def read_aligned(spark: SparkSession, path: str | list[str], schema: T.StructType, keep_source: bool = False,
                 keep_undeclared: bool = False) -> DataFrame:
    """Union of all CSV files under ``path`` (a folder or a list of files) aligned by header name.

    Only the headers are looked at on the driver, one line a file; each layout
    is then one scan. Columns take their type from ``schema``, a column that a
    file lacks is null for its rows, and with ``keep_undeclared`` columns outside
    the schema follow as text. Files without a readable header are skipped and
    reported; a file that breaks off later fails the read instead of losing rows.
    With ``keep_source`` the rows keep ``file`` (the file path) and ``rid``
    (increasing with the row's position in its file).
    """
    layouts: dict[tuple[str, ...], list[str]] = {}
    for f in qualify(spark, path) if isinstance(path, (list, tuple)) else list_files(spark, path, recursive=True):
        try:
            header = file_header(spark, f)
        except Exception as e:
            log.warning("skipped unreadable file %s: %s", f, type(e).__name__)
            continue
        if header:
            layouts.setdefault(header, []).append(f)
        else:
            log.warning("skipped empty file %s", f)
    declared = {f.name: f.dataType for f in schema.fields}
    source = T.StructType([T.StructField("file", T.StringType()), T.StructField("rid", T.LongType())] if keep_source else [])
    out = spark.createDataFrame([], T.StructType(schema.fields + source.fields))
    for header, files in layouts.items():
        places = T.StructType([T.StructField(f"_c{i}", T.StringType()) for i in range(len(header))])
        rows = spark.read.options(**READ_OPTIONS).option("enforceSchema", "true").schema(places).csv(files)
        names = dict.fromkeys(n for n in header if n and (n in declared or keep_undeclared))
        cols = [_from_text(F.col(f"_c{header.index(n)}"), declared.get(n, T.StringType())).alias(n) for n in names]
        if keep_source:
            cols += [F.col("_metadata.file_path").alias("file"), F.monotonically_increasing_id().alias("rid")]
        out = out.unionByName(rows.select(*cols), allowMissingColumns=True)
    return na_to_null(out)


def _from_text(text: F.Column, dtype: T.DataType) -> F.Column:
    # The cast reads the ISO timestamps, dates, numbers (NaN included) and booleans the writer emits.
    return text if isinstance(dtype, T.StringType) else text.try_cast(dtype)


def qualify(spark: SparkSession, paths) -> list[str]:
    """Fully qualified forms of paths (as ``_metadata.file_path`` reports them)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    out = []
    for p in paths:
        hp = jvm.org.apache.hadoop.fs.Path(p)
        out.append(hp.getFileSystem(conf).makeQualified(hp).toString())
    return out


def file_date(path: str) -> tuple[int, ...]:
    """Year, month and day in a file name (``2026-01-31``, ``31-01-2026`` or ``01-2026``); files without one come first."""
    name = path.rsplit("/", 1)[-1]
    if m := re.search(r"(\d{4})-(\d{2})(?:-(\d{2}))?", name):
        return tuple(int(x or 0) for x in m.groups())
    if m := re.search(r"(?:(\d{2})-)?(\d{2})-(\d{4})", name):
        return tuple(int(x or 0) for x in reversed(m.groups()))
    return (0, 0, 0)


def collection_files(spark: SparkSession, files=(), folder: str | None = None) -> list[str]:
    """Input files of a merge: a folder's ``*.csv`` files (not recursive) win over a file list.

    Listed files that do not exist are skipped with a warning; the order of an
    explicit list is kept, folder files are sorted by the date in their name, then by path.
    """
    if folder:
        return sorted(list_files(spark, folder, ".csv"), key=lambda f: (file_date(f), f))
    out = []
    for f in files:
        if path_exists(spark, f):
            out.append(f)
        else:
            log.warning("skipped missing file %s", f)
    return out


def write_csv_snapshot(df: DataFrame, root: str) -> str:
    """Write ``df`` as headed CSV files and make them the newest snapshot under ``root``; returns its folder.

    A snapshot gets its number only once it is complete, so readers never see half
    of one, and earlier snapshots stay. Array columns are written as quoted list
    text and struct columns as the list of their fields, the exchange form other
    tools read.
    """
    spark, cols = df.sparkSession, []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, T.ArrayType):
            c = list_literal(c.cast("array<string>"))
        elif isinstance(f.dataType, T.StructType):
            c = F.when(c.isNotNull(), list_literal(F.array(*[c[x.name].cast("string") for x in f.dataType.fields])))
        cols.append(c.alias(f.name))
    draft = f"{root}/.{uuid.uuid4().hex}"
    df.select(cols).write.mode("errorifexists").options(**WRITE_OPTIONS).csv(draft)
    number = _newest(spark, root) + 1
    while not rename_new(spark, draft, f"{root}/{number:010d}"):
        number += 1
    return f"{root}/{number:010d}"


def _newest(spark: SparkSession, root: str) -> int:
    numbers = [re.search(r"/(\d{10})/[^/]*$", f) for f in list_files(spark, root, recursive=True)]
    return max((int(m[1]) for m in numbers if m), default=0)


def read_csv_snapshot(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """The newest snapshot under ``root`` with the columns of ``schema``, found by name; a column it lacks is null."""
    folder = f"{root}/{_newest(spark, root):010d}"
    files = list_files(spark, folder, ".csv")
    header = file_header(spark, files[0]) if files else ()
    if not header:
        return spark.createDataFrame([], schema)
    places = T.StructType([T.StructField(f"_c{i}", T.StringType()) for i in range(len(header))])
    rows = spark.read.options(**READ_OPTIONS).option("enforceSchema", "true").schema(places).csv(folder)
    return rows.select([(_from_text(F.col(f"_c{header.index(f.name)}"), f.dataType) if f.name in header
                         else F.lit(None).cast(f.dataType)).alias(f.name) for f in schema.fields])
