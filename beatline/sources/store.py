"""Versioned Parquet tables for upserts without a table format library.

A table is a folder of versions ``v<000000000012>-<attempt>``. A version is
written by one Spark job and counts only once its ``_SUCCESS`` marker exists,
so a job that dies midway leaves no half table behind. Readers take the
newest committed version. Nothing is ever deleted: an upsert writes a new
version next to the old ones, and a retried write goes to a new attempt
folder. Streaming sinks use the micro-batch id as the version number, which
makes a replayed batch land on the same version.
"""

from __future__ import annotations

import hashlib
import re
import uuid

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_VERSION = re.compile(r"^v(\d{12})-([0-9a-f]+)$")


def source_key(root: str) -> str:
    """A short, stable folder name for the data folder a store was built from."""
    return hashlib.sha1(root.rstrip("/").encode()).hexdigest()[:12]


def data_state(spark: SparkSession, root: str, tables: list[str]) -> str:
    """A short name that changes whenever a file of these tables does: its name, size or time of change."""
    seen = []
    for table in tables:
        path = spark._jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/{table}.parquet")
        fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
        seen += [f"{f.getPath()}:{f.getLen()}:{f.getModificationTime()}" for f in fs.listStatus(path)]
    return hashlib.sha1("\n".join(sorted(seen)).encode()).hexdigest()[:12]


def read_appended(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A Parquet folder that jobs append to; it has no rows before the first of them."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    if not folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


class VersionedTable:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _fs(self, path: str):
        jvm = self.spark._jvm
        jpath = jvm.org.apache.hadoop.fs.Path(path)
        return jpath, jpath.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def versions(self) -> list[tuple[int, str]]:
        """Committed versions as (number, folder), oldest first."""
        jpath, fs = self._fs(self.path)
        if not fs.exists(jpath):
            return []
        found = []
        for status in fs.listStatus(jpath):
            name = status.getPath().getName()
            m = _VERSION.match(name)
            if m and status.isDirectory():
                marker, mfs = self._fs(f"{self.path}/{name}/_SUCCESS")
                if mfs.exists(marker):
                    found.append((int(m.group(1)), f"{self.path}/{name}"))
        return sorted(found)

    def latest(self, at_most: int | None = None) -> tuple[int, str] | None:
        vs = [v for v in self.versions() if at_most is None or v[0] <= at_most]
        return vs[-1] if vs else None

    def read(self, schema: StructType, at_most: int | None = None) -> DataFrame:
        found = self.latest(at_most)
        if found is None:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(found[1])

    def commit(self, df: DataFrame, version: int | None = None, partition_by: list[str] | None = None) -> int:
        """Write ``df`` as a new version (default: newest + 1) and return its number."""
        if version is None:
            last = self.latest()
            version = 1 if last is None else last[0] + 1
        target = f"{self.path}/v{version:012d}-{uuid.uuid4().hex}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(target)
        return version

    def read_all(self, schema: StructType, at_most: int | None = None) -> DataFrame:
        """Every committed version together (one attempt per number): an append-only log."""
        chosen: dict[int, str] = {}
        for number, folder in self.versions():
            if at_most is None or number <= at_most:
                chosen.setdefault(number, folder)
        if not chosen:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[chosen[n] for n in sorted(chosen)])


class BucketedTable:
    """An upsert store whose rows lie in hash buckets, so that an upsert rewrites only the buckets it touches.

    Each upsert writes the new state of its buckets to a folder of its own and then commits a small list
    that says in which folder each bucket now lies. The list is a ``VersionedTable``, so an upsert that
    dies midway changes nothing, and one that is repeated under the same version number lands on that
    version. The number of buckets is fixed by the first upsert.
    """

    LIST = "bucket int, folder string, buckets int"

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str], buckets: int = 64):
        self.spark, self.path, self.keys, self.buckets = spark, path.rstrip("/"), list(keys), buckets
        self.lists = VersionedTable(spark, f"{self.path}/lists")

    def folders(self, at_most: int | None = None) -> dict[int, str]:
        """Where each bucket lies; a bucket without rows is missing."""
        rows = self.lists.read(self.spark.createDataFrame([], self.LIST).schema, at_most).collect()
        if rows:
            self.buckets = rows[0]["buckets"]
        return {r["bucket"]: r["folder"] for r in rows}

    def _rows(self, schema: StructType, places: dict[int, str]) -> DataFrame:
        if not places:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[f"{self.path}/{f}/bucket={b}" for b, f in sorted(places.items())])

    def read(self, schema: StructType, at_most: int | None = None) -> DataFrame:
        return self._rows(schema, self.folders(at_most))

    def upsert(self, incoming: DataFrame, merge: Callable[[DataFrame, DataFrame], DataFrame], schema: StructType,
               version: int | None = None) -> int:
        """Replace each bucket that ``incoming`` has rows for by ``merge(current rows, incoming)``.

        ``merge`` must keep rows in their bucket, that is, not change the keys. With a ``version``, the
        state before that version is merged, whatever was committed since.
        """
        places = self.folders(None if version is None else version - 1)
        bucket = F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets)).cast("int")
        touched = [r["bucket"] for r in incoming.select(bucket.alias("bucket")).distinct().collect()]
        folder = f"rows-{uuid.uuid4().hex}"
        if touched:
            merged = merge(self._rows(schema, {b: places[b] for b in touched if b in places}), incoming)
            # Rebalancing gives each bucket few files, and splits a bucket that is much larger than others.
            (merged.select(*schema.fieldNames()).withColumn("bucket", bucket).hint("rebalance", "bucket")
             .write.partitionBy("bucket").parquet(f"{self.path}/{folder}"))
        state = [(b, f, self.buckets) for b, f in sorted({**places, **dict.fromkeys(touched, folder)}.items())]
        return self.lists.commit(self.spark.createDataFrame(state, self.LIST).coalesce(1), version)
