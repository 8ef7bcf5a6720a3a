"""Published tables as versioned Parquet folders.

A table lives at ``<root>/<name>/v=<n>``. Writing never touches a version that
readers may be using: it creates the next version, and that version is
published only when Spark's commit has written ``_SUCCESS`` in it. Readers
take the newest complete version, so a failed or interrupted write leaves the
previous table in place. One writer per table is assumed.

``KeyedTable`` cuts a table into parts by the hash of its key. A merge writes
only the parts that it touches and then publishes which version of each part
counts, so a small batch costs little however large the table is.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.operators.upsert import upsert_by_key
from wardline.session import staged


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries in a folder (empty when it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p))


def file_size(spark: SparkSession, path: str) -> int | None:
    """Size in bytes of a file, or None when it does not exist."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return None
    return int(fs.getFileStatus(p).getLen())


def rename(spark: SparkSession, src: str, dst: str) -> None:
    fs, s = _fs(spark, src)
    _, d = _fs(spark, dst)
    fs.mkdirs(d.getParent())
    if not fs.rename(s, d):
        raise OSError(f"could not move {src} to {dst}")


def stream_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """``<source_dir>/<name>.parquet``, a file or a folder, as a stream of its files."""
    path = f"{source_dir.rstrip('/')}/{name}.parquet"
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if is_directory(spark, path):
        return reader.parquet(path)
    # a single file: stream its folder, keeping only that file name
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(source_dir)


class VersionedTable:
    """One published table with atomic, versioned replacement."""

    def __init__(self, spark: SparkSession, root: str, name: str):
        self.spark = spark
        self.path = f"{root.rstrip('/')}/{name}"
        self.name = name

    def versions(self) -> list[int]:
        done = []
        for entry in list_names(self.spark, self.path):
            if entry.startswith("v=") and path_exists(self.spark, f"{self.path}/{entry}/_SUCCESS"):
                done.append(int(entry[2:]))
        return sorted(done)

    def current_version(self) -> int | None:
        v = self.versions()
        return v[-1] if v else None

    def read(self) -> DataFrame | None:
        v = self.current_version()
        return None if v is None else self.spark.read.parquet(f"{self.path}/v={v}")

    def publish(self, df: DataFrame, expect_columns: list[str] | None = None, partition_by: Sequence[str] = ()) -> int:
        """Write ``df`` as the next version; it becomes current once the write commits.

        With ``expect_columns`` a schema change is refused before anything is written.
        """
        if expect_columns is not None and list(df.columns) != list(expect_columns):
            raise ValueError(f"schema of {self.name} changed: {df.columns} != {expect_columns}")
        # an interrupted write leaves an incomplete version behind, whose number isn't used again
        begun = [int(name[2:]) for name in list_names(self.spark, self.path) if name.startswith("v=")]
        nxt = max(begun, default=0) + 1
        df.write.mode("errorifexists").partitionBy(*partition_by).parquet(f"{self.path}/v={nxt}")
        return nxt


class KeyedTable:
    """A published table in ``parts`` parts by the hash of ``keys``.

    Rows with the same key are in the same part. The number of parts is fixed by the first write; it
    should leave each part no larger than a few tasks can rewrite.
    """

    def __init__(self, spark: SparkSession, root: str, name: str, keys: Sequence[str], parts: int = 16):
        self.spark, self.name, self.keys = spark, name, list(keys)
        self.path = f"{root.rstrip('/')}/{name}"
        self._published = VersionedTable(spark, self.path, "parts")
        self._parts = parts

    def current_version(self) -> int | None:
        return self._published.current_version()

    def _versions(self) -> tuple[int, dict[int, int]]:
        """The number of parts, and the version that counts of each part that has rows."""
        published = self._published.read()
        rows = [] if published is None else published.collect()
        return (rows[0]["of"] if rows else self._parts), {r["part"]: r["version"] for r in rows if r["part"] is not None}

    def part_of(self) -> Column:
        """The part that a row belongs to."""
        return F.pmod(F.xxhash64(*[F.col(k).cast("string") for k in self.keys]), F.lit(self._versions()[0])).cast("int")

    def parts_of(self, rows: DataFrame) -> list[int]:
        return sorted(r[0] for r in rows.select(self.part_of().alias("part")).distinct().collect())

    def read(self, parts: Iterable[int] | None = None) -> DataFrame | None:
        """The rows of all or only the given parts; None before the first write."""
        if self.current_version() is None:
            return None
        versions = self._versions()[1]
        wanted = versions if parts is None else [p for p in parts if p in versions]
        paths = [f"{self.path}/rows/v={versions[p]}/part={p}" for p in wanted]
        schema = self.spark.read.parquet(f"{self.path}/schema").schema
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def replace_parts(self, rows: DataFrame, parts: Iterable[int] | None = None) -> None:
        """Make ``rows`` the content of the given parts, or of the whole table. Readers see all of it or nothing."""
        old = self.read([])
        if old is None:
            self.spark.createDataFrame([], rows.schema).write.mode("overwrite").parquet(f"{self.path}/schema")
        elif old.columns != rows.columns:
            raise ValueError(f"schema of {self.name} changed: {rows.columns} != {old.columns}")
        many, versions = self._versions()
        kept = {} if parts is None else {p: v for p, v in versions.items() if p not in set(parts)}
        # an interrupted write may have left rows behind; its number isn't used again
        begun = [int(name[2:]) for name in list_names(self.spark, f"{self.path}/rows") if name.startswith("v=")]
        version = max(begun, default=0) + 1
        rows.withColumn("part", self.part_of()).hint("rebalance", F.col("part")).write.partitionBy("part").parquet(f"{self.path}/rows/v={version}")
        written = [int(name[5:]) for name in list_names(self.spark, f"{self.path}/rows/v={version}") if name.startswith("part=")]
        listed = [(p, v, many) for p, v in (kept | dict.fromkeys(written, version)).items()] or [(None, None, many)]
        self._published.publish(self.spark.createDataFrame(listed, "part int, version int, of int").coalesce(1))

    def merge(self, batch: DataFrame) -> None:
        """Batch rows (one per key) replace the rows with the same key; new keys are added, other rows stay."""
        batch = staged(batch, f"{self.name}-batch")
        parts = self.parts_of(batch)
        old = self.read(parts)
        self.replace_parts(upsert_by_key(old, batch, self.keys).select(*batch.columns), parts)
