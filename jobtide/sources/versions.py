"""Tables that change by versions instead of in place.

A version is a small manifest that lists the table's parts: folders of Parquet
files, which can each hold one group of rows (a collection run, a month). A change
writes new parts and then one manifest, which takes effect when it is renamed to
the next version number. So a change writes only what it adds, earlier versions
stay readable, and one that breaks off leaves the current version as it was.
Taking rows out means leaving their parts out of the next version.

Each part can keep an index: 128 bits of hash per row of its key columns, so that
looking for known keys reads neither the rows nor their texts.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobtide.session import list_files, rename_new

log = logging.getLogger(__name__)

GROUP = "part_group"
INDEX_SCHEMA = T.StructType([T.StructField("key_a", T.LongType()), T.StructField("key_b", T.LongType())])


class VersionConflict(Exception):
    """Another change took the next version number first."""


def group_name(value: Column) -> Column:
    """A group's name as text that is safe in folder names; null is ``none``."""
    return F.coalesce(F.regexp_replace(value.cast("string"), "[^0-9A-Za-z]+", "-"), F.lit("none"))


def key_hashes(keys: Sequence[str]) -> list[Column]:
    """``key_a, key_b``: equal for equal keys, null parts being equal to each other, and for no others in practice."""
    parts = [c for k in keys for c in (F.col(k).isNull(), F.col(k))]
    return [F.xxhash64(F.lit(seed), *parts).alias(name) for seed, name in ((1, "key_a"), (2, "key_b"))]


class VersionedTable:
    """The table under ``root``, a shared folder. ``keys`` names the columns of its index, if it has one."""

    def __init__(self, spark: SparkSession, root: str, keys: Sequence[str] = ()):
        self.spark, self.root, self.keys = spark, root.rstrip("/"), tuple(keys)

    def version(self) -> int:
        """The current version's number; 0 before the first."""
        found = list_files(self.spark, f"{self.root}/versions", ".json")
        return max((int(f.rsplit("/", 1)[-1].removesuffix(".json")) for f in found), default=0)

    def manifest(self, version: int | None = None) -> dict:
        """``parts`` and ``schema`` of a version, the current one by default."""
        version = self.version() if version is None else version
        if not version:
            return {"version": 0, "schema": None, "parts": []}
        text = self.spark.read.text(f"{self.root}/versions/{version:010d}.json", wholetext=True).first()[0]
        return json.loads(text)

    def read(self, version: int | None = None, parts: Collection[dict] | None = None) -> DataFrame:
        """The rows of a version, or of some of its parts. Columns that a part lacks are null."""
        found = self.manifest(version)
        parts = found["parts"] if parts is None else parts
        schema = T.StructType.fromJson(found["schema"]) if found["schema"] else T.StructType([])
        return self._rows([p["rows"] for p in parts], schema)

    def index(self, version: int | None = None) -> DataFrame:
        """``key_a, key_b`` of every row of a version."""
        return self._rows([p["keys"] for p in self.manifest(version)["parts"]], INDEX_SCHEMA)

    def _rows(self, folders: list[str], schema: T.StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def write_parts(self, rows: DataFrame, group: Column | None = None, hidden: Sequence[str] = (), dealt: bool = False) -> list[dict]:
        """Write rows as parts that no version lists yet: one, or one per ``group``.

        Columns in ``hidden`` are in the files but not in the table. Rows that are
        ``dealt`` evenly already make one part without another shuffle.
        """
        folder = f"{self.root}/data/{uuid.uuid4().hex}/rows"
        schema = rows.drop(*hidden).schema.jsonValue()
        if group is None:
            (rows if dealt else rows.hint("rebalance")).write.mode("errorifexists").parquet(folder)
            return [self._indexed({"group": "all", "rows": folder, "schema": schema})]
        (rows.withColumn(GROUP, group_name(group)).hint("rebalance", GROUP)
         .write.mode("errorifexists").partitionBy(GROUP).parquet(folder))
        groups = {f.split(f"/{GROUP}=")[1].split("/")[0] for f in list_files(self.spark, folder, ".parquet", recursive=True) if f"/{GROUP}=" in f}
        return [self._indexed({"group": g, "rows": f"{folder}/{GROUP}={g}", "schema": schema}) for g in sorted(groups)]

    def adopt(self, path: str) -> list[dict]:
        """An existing Parquet table as a part: its files stay where they are, only the index is written."""
        return [self._indexed({"group": "all", "rows": path, "schema": self.spark.read.parquet(path).schema.jsonValue()})]

    def _indexed(self, part: dict) -> dict:
        if not self.keys:
            return part
        index = f"{self.root}/data/{uuid.uuid4().hex}/keys"
        rows = self.spark.read.schema(T.StructType.fromJson(part["schema"])).parquet(part["rows"])
        rows.select(*key_hashes(self.keys)).write.mode("errorifexists").parquet(index)
        return {**part, "keys": index}

    def commit(self, add: Sequence[dict] = (), remove: Collection[dict] = (), base: int | None = None) -> int:
        """Make the next version: the current parts without ``remove``, and ``add``. Returns its number.

        With ``base``, the change only holds if that is still the current version,
        and raises VersionConflict otherwise. Without, it is applied to whatever
        version is current, so parts that others add meanwhile stay.
        """
        gone = {p["rows"] for p in remove}
        while True:
            now = self.manifest()
            if base is not None and now["version"] != base:
                raise VersionConflict(f"{self.root}: version {now['version']} came after {base}")
            fields = {f["name"]: f for f in (now["schema"] or {"fields": []})["fields"]}
            for p in add:
                fields = {**{f["name"]: f for f in p["schema"]["fields"]}, **fields}
            order = [f["name"] for p in ([now] if now["schema"] else []) + list(add) for f in p["schema"]["fields"]]
            manifest = {"version": now["version"] + 1,
                        "schema": {"type": "struct", "fields": [fields[n] for n in dict.fromkeys(order)]},
                        "parts": [p for p in now["parts"] if p["rows"] not in gone]
                        + [{k: v for k, v in p.items() if k != "schema"} for p in add]}
            if self._publish(manifest):
                log.info("%s: version %d, %d parts added, %d taken out", self.root, manifest["version"], len(add), len(gone))
                return manifest["version"]
            if base is not None:
                raise VersionConflict(f"{self.root}: version {base + 1} was made by another change")

    def _publish(self, manifest: dict) -> bool:
        """Write the manifest under a private name and rename it, which fails if the version exists."""
        jvm, conf = self.spark.sparkContext._jvm, self.spark.sparkContext._jsc.hadoopConfiguration()
        fs = jvm.org.apache.hadoop.fs
        target = fs.Path(f"{self.root}/versions/{manifest['version']:010d}.json")
        draft = fs.Path(f"{self.root}/versions/.{uuid.uuid4().hex}")
        files = target.getFileSystem(conf)
        stream = files.create(draft, False)
        try:
            stream.write(bytearray(json.dumps(manifest), "utf-8"))
        finally:
            stream.close()
        if rename_new(self.spark, draft.toString(), target.toString()):
            return True
        files.delete(draft, False)
        return False
