"""Session helpers: where jobs write tables and checkpoints."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def work_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Every table this library writes (quarantine, prepared beats, run and trial
    stores, streaming progress) lives below it, so all executors see it.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        if jdir.isDefined():
            root = jdir.get()
    if not root:
        raise RuntimeError("spark.checkpoint.dir must name a folder every executor can reach")
    return root.rstrip("/")


def job_dir(spark: SparkSession, *parts: str) -> str:
    """A stable folder for a named store below the work root."""
    return "/".join([work_root(spark), "beatline", *parts])


def fresh_dir(spark: SparkSession, *parts: str) -> str:
    """A new, never-used folder for one run's output."""
    return job_dir(spark, *parts, uuid.uuid4().hex)


#: For large tables of numbers, such as signals, which the default codec leaves nearly as large as they are.
COMPRESSION = "zstd"


def written(df: DataFrame, *name: str) -> DataFrame:
    """The rows, written to a new table in the shared folder and read back: for results that are read several times."""
    path = fresh_dir(df.sparkSession, *name)
    df.write.parquet(path, compression=COMPRESSION)
    return df.sparkSession.read.schema(df.schema).parquet(path)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``beatline`` importable on executors (like ``--py-files``), once per SparkContext.

    The package is zipped in memory, written to the shared work folder and
    registered with ``addPyFile``, so jobs that run Python on executors
    (Arrow UDFs, grouped pandas functions) work however the application was
    launched.
    """
    import io
    import os
    import zipfile

    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    package = os.path.dirname(os.path.abspath(__file__))
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as zf:
        for base, _, files in os.walk(package):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(base, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package)))
    target = f"{fresh_dir(spark, 'packages')}/beatline.zip"
    jvm = spark._jvm
    path = jvm.org.apache.hadoop.fs.Path(target)
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    stream = fs.create(path, False)
    try:
        stream.write(bytearray(buffer.getvalue()))
    finally:
        stream.close()
    sc.addPyFile(target)
    _SHIPPED.add(app)


def spread_for_python(df: DataFrame, key: str) -> DataFrame:
    """Hash-spread rows over a fixed number of partitions before Python scoring.

    Deduplicated beats are a small shuffle, so adaptive execution would merge
    them into very few partitions and run the Arrow UDF after them in one or
    two tasks. A partition count given explicitly is kept, so the scoring
    spreads over at least every core (or every shuffle partition, whichever
    is more). ``key`` is unique after the distinct, so no partition is hot.
    The rows are spread on a hash of the key, not the key itself: a
    repartition on the key the distinct already hashed by would be dropped
    as redundant, leaving the merged partitions in place.
    """
    conf = spark_conf_int(df.sparkSession, "spark.sql.shuffle.partitions", 200)
    n = max(conf, df.sparkSession.sparkContext.defaultParallelism)
    return df.repartition(n, F.xxhash64(key))


def spark_conf_int(spark: SparkSession, name: str, default: int) -> int:
    value = spark.conf.get(name, None)
    return int(value) if value else default
