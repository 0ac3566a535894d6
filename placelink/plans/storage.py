"""Where jobs write, and how a table is replaced atomically.

Outputs live in a shared folder that every executor can reach. By default
that is the folder the cluster names in ``spark.checkpoint.dir``; jobs take
an explicit folder too. Paths go through Hadoop's FileSystem API, so the
same code works on local disk, HDFS or an object store.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

SUCCESS = "_SUCCESS"


def shared_dir(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names, else one in the session's warehouse."""
    d = (spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
         or spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_stages")
    return d.rstrip("/")


def run_dir(spark: SparkSession, run_id: str, base: str | None = None) -> str:
    return f"{(base or shared_dir(spark) + '/placelink-runs').rstrip('/')}/{run_id}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def rename(spark: SparkSession, src: str, dst: str) -> bool:
    """Rename ``src`` to ``dst`` (creating dst's parent), one atomic step on
    file systems with atomic rename."""
    fs, p = _fs(spark, src)
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(dst)
    fs.mkdirs(target.getParent())
    return fs.rename(p, target)


# Every cell is quoted and quotes are doubled, so that any text survives a CSV file.
CSV_OPTIONS = {"header": True, "escape": '"', "quoteAll": True, "emptyValue": "",
               "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def write(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write (replacing) one output table."""
    options = CSV_OPTIONS if fmt == "csv" else {}
    df.write.mode("overwrite").options(**options).format(fmt).save(path)


def read_csv(spark: SparkSession, path: str, encoding: str = "UTF-8", multi_line: bool = True) -> DataFrame:
    """A headed CSV, every cell as text. ``multi_line`` allows line breaks inside
    quoted cells but makes each file a single split."""
    return spark.read.options(**CSV_OPTIONS, multiLine=multi_line, encoding=encoding).csv(path)


def cut_lineage(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` and continue from the written table."""
    write(df, path)
    return spark.read.parquet(path)


_temporary: ContextVar[list[str] | None] = ContextVar("temporary", default=None)


def new_folder(spark: SparkSession) -> str:
    """A shared folder of its own for intermediate tables."""
    path = f"{shared_dir(spark)}/placelink-stages/{uuid.uuid4().hex}"
    if (made := _temporary.get()) is not None:
        made.append(path)
    return path


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Delete at the end all folders that ``new_folder`` and ``materialize`` make meanwhile.

    Only what was written elsewhere (see ``cut_lineage``) can be read afterwards.
    """
    made: list[str] = []
    token = _temporary.set(made)
    try:
        yield
    finally:
        _temporary.reset(token)
        for path in made:
            fs, p = _fs(spark, path)
            fs.delete(p, True)


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write ``df`` to a fresh shared folder and continue from the written table."""
    return cut_lineage(df.sparkSession, df, f"{new_folder(df.sparkSession)}/{name}")


class VersionedTable:
    """A table whose every change is a new version folder.

    A version counts once Spark's job commit has written its ``_SUCCESS``
    marker, so a merge that fails part-way leaves the previous version in
    place and readers never see partial output.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _committed(self) -> list[str]:
        return [d for d in list_dirs(self.spark, self.root)
                if d.startswith("v=") and exists(self.spark, f"{self.root}/{d}/{SUCCESS}")]

    def current(self) -> DataFrame | None:
        versions = self._committed()
        if not versions:
            return None
        return self.spark.read.parquet(f"{self.root}/{versions[-1]}")

    def commit(self, df: DataFrame) -> DataFrame:
        versions = self._committed()
        nxt = int(versions[-1].split("=")[1].split("-")[0]) + 1 if versions else 1
        path = f"{self.root}/v={nxt:08d}-{uuid.uuid4().hex[:8]}"
        write(df, path)
        return self.spark.read.parquet(path)

    def merge(self, updates: DataFrame, keys: list[str]) -> DataFrame:
        """Upsert ``updates`` by ``keys``: matching rows are replaced, new ones
        inserted, others kept; written as one new version."""
        cur = self.current()
        merged = updates if cur is None else cur.join(updates.select(*keys), keys, "left_anti").unionByName(updates)
        return self.commit(merged)
