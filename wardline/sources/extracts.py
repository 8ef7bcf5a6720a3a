"""Access to landed extract tables stored as Parquet, one folder per table."""

from __future__ import annotations

from collections.abc import Iterable
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read ``<source_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


class Extracts:
    """Lazy readers for the landed tables in one folder.

    Each table is read once per instance; nothing is evaluated until a query
    runs, so column pruning and filters still reach the Parquet scan.
    """

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir

        self._rows: dict[str, int] = {}
        self._tables: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = read_table(self.spark, self.source_dir, name)
        return self._tables[name]

    def row_count(self, name: str, batch: tuple[str, ...] = ()) -> int:
        """Rows stored in a table, cached.

        Anything derived from the table by filtering or deduplication has at
        most this many rows, which lets small derived tables skip a count. The
        tables in ``batch`` are counted in the same job (Parquet answers a
        bare count from its footers, so this reads no column data).
        """
        if name not in self._rows:
            names = [name, *[b for b in batch if b != name and b not in self._rows]]
            counts = None
            for n in names:
                one = self.table(n).groupBy().count().select(F.lit(n).alias("t"), "count")
                counts = one if counts is None else counts.unionByName(one)
            self._rows.update({r["t"]: int(r["count"]) for r in counts.collect()})
        return self._rows[name]

    def where(self, condition: Column, tables: Iterable[str]) -> Selection:
        """The same extracts with only the rows of ``tables`` that meet a condition, such as one on the run date."""
        return Selection(self, {t: self.table(t).where(condition) for t in tables})

    @cached_property
    def patients(self) -> DataFrame:
        return self.table("patients")

    @cached_property
    def providers(self) -> DataFrame:
        return self.table("providers")

    @cached_property
    def encounters(self) -> DataFrame:
        return self.table("encounters")

    @cached_property
    def diagnoses(self) -> DataFrame:
        return self.table("diagnoses")

    @cached_property
    def procedures(self) -> DataFrame:
        return self.table("procedures")

    @cached_property
    def medications(self) -> DataFrame:
        return self.table("medications")

    @cached_property
    def lab_tests(self) -> DataFrame:
        return self.table("lab_tests")

    @cached_property
    def claims_and_billing(self) -> DataFrame:
        return self.table("claims_and_billing")

    @cached_property
    def denials(self) -> DataFrame:
        return self.table("denials")

    @cached_property
    def run_log(self) -> DataFrame:
        return self.table("run_log")


class Selection(Extracts):
    """Extracts of which some tables are reduced to a part of their rows."""

    def __init__(self, x: Extracts, tables: dict[str, DataFrame]):
        super().__init__(x.spark, x.source_dir)
        self._all, self._tables = x, dict(tables)

    def table(self, name: str) -> DataFrame:
        return self._tables[name] if name in self._tables else self._all.table(name)

    def row_count(self, name: str, batch: tuple[str, ...] = ()) -> int:
        return self._all.row_count(name, batch)  # an upper bound, and the footers know it
