"""Reading landed tables and keeping typed tables as versioned Parquet folders.

Plain Parquet cannot ``MERGE INTO`` or overwrite a table that is being read,
so every table is a folder of numbered versions. A write goes to a fresh
sub-folder and counts only once Spark's committer has written ``_SUCCESS``;
readers take the highest committed version. A crashed write therefore never
becomes visible, a reader never sees half a version, and writing version
``n`` again after a restart is skipped, so a replayed batch is written once.
Old versions are left in place for the caller's retention policy.
"""

from __future__ import annotations

import uuid

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_SUCCESS = "_SUCCESS"
#: Codec of the files that jobs write; texts and JSON take about half the room that the default one leaves them.
COMPRESSION = "zstd"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A table of the given folder, stored as ``<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def small_table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """A few rows as a table that needs no Python worker."""
    types = {"string": pa.string(), "int": pa.int32(), "long": pa.int64(), "array<int>": pa.list_(pa.int32()), "array<string>": pa.list_(pa.string()),
             "timestamp_ntz": pa.timestamp("us")}
    fields = [tuple(f.split()) for f in schema.split(", ")]
    return spark.createDataFrame(pa.table([pa.array([r[i] for r in rows], types[t]) for i, (_, t) in enumerate(fields)], [n for n, _ in fields]), schema)


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """No rows of the given columns; Spark leaves out the joins and unions it takes part in."""
    return spark.range(1).where(F.lit(False)).select(*(F.lit(None).cast(f.dataType).alias(f.name) for f in schema))


def workspace(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs keep their tables and stream checkpoints below it, so every executor
    sees them and they outlive any one executor.
    """
    conf = spark.sparkContext.getConf()
    root = conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise ValueError("spark.checkpoint.dir must name a shared folder for job tables")
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A folder of its own for one run of a job, below the workspace."""
    return f"{workspace(spark)}/ledgerlake/{job}-{uuid.uuid4().hex[:12]}"


class _Files:
    """The few file-system calls the store needs (Hadoop FileSystem API)."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _fs(self, path: str):
        p = self._jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self._conf), p

    def matching(self, pattern: str) -> list[str]:
        """Names of the folders whose files match a pattern, found in one call however many there are."""
        fs, p = self._fs(pattern)
        return sorted(str(s.getPath().getParent().getName()) for s in fs.globStatus(p) or [])

    def children(self, path: str) -> list[str]:
        fs, p = self._fs(path)
        if not fs.exists(p):
            return []
        return sorted(str(s.getPath().getName()) for s in fs.listStatus(p) if s.isDirectory())

    def move(self, path: str, to: str) -> None:
        fs, target = self._fs(to)
        fs.mkdirs(target.getParent())
        if not fs.rename(self._fs(path)[1], target):
            raise OSError(f"could not move {path} to {to}")


def qualified_paths(spark: SparkSession, paths: list[str]) -> list[str]:
    """Each path with its file system, as in the ``_metadata.file_path`` of rows read from it once that is decoded.

    The file system is asked once for each folder, not for each file.
    """
    files = _Files(spark)
    parts = [path.rpartition("/") for path in paths]
    folders = {}
    for folder in {folder + slash for folder, slash, _ in parts}:
        fs, p = files._fs(folder or ".")
        folders[folder] = str(fs.makeQualified(p).toString()).rstrip("/")
    return [f"{folders[folder + slash]}/{name}" for folder, slash, name in parts]


class TableStore:
    """Named tables below one root folder, each a set of committed versions."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._files = _Files(spark)
        self._schemas: dict[str, StructType] = {}

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def children(self, folder: str) -> list[str]:
        """Names of the folders in a folder."""
        return self._files.children(folder)

    def versions(self, name: str, only: int | None = None) -> dict[int, str]:
        """Committed versions of a table, or only the one asked for: number -> folder."""
        found: dict[int, str] = {}
        for child in self._files.matching(f"{self.path(name)}/v{'*' if only is None else f'{only:010d}-*'}/{_SUCCESS}"):
            found.setdefault(int(child[1:].split("-")[0]), f"{self.path(name)}/{child}")
        return found

    def latest_version(self, name: str) -> int | None:
        v = self.versions(name)
        return max(v) if v else None

    def exists(self, name: str) -> bool:
        return self.latest_version(name) is not None

    def folder(self, name: str, version: int | None = None) -> str | None:
        v = self.versions(name)
        if not v:
            return None
        if version is None:
            return v[max(v)]
        older = [n for n in v if n <= version]
        return v[max(older)] if older else None

    def read_all(self, name: str, through: int | None = None) -> DataFrame | None:
        """The union of every committed version (for tables kept as appended batches)."""
        folders = [f for n, f in sorted(self.versions(name).items()) if through is None or n <= through]
        return self.spark.read.parquet(*folders) if folders else None

    def read(self, name: str, version: int | None = None) -> DataFrame | None:
        """The latest committed version, or the newest one not after ``version``."""
        folder = self.folder(name, version)
        if folder is None:
            return None
        # No job has to look into the files for the columns, which those of a partitioned table without rows could not tell.
        schema = self._schemas.get(folder)
        return (self.spark.read.schema(schema) if schema else self.spark.read).parquet(folder)

    def write(self, name: str, df: DataFrame, version: int | None = None,
              partition_by: tuple[str, ...] = (), at_once: bool = False) -> int:
        """Commit ``df`` as a version of the table and return its number.

        Without ``version`` the next number is used. With ``version``, a
        version that is already committed is left as it is (idempotent replay).
        With ``at_once`` the version is written elsewhere and its whole folder
        then moved into place, for streams, which take every file they see.
        """
        existing = self.versions(name, version)
        if version is None:
            version = (max(existing) + 1) if existing else 0
        elif version in existing:
            return version
        folder = f"{self.path(name)}/v{version:010d}-{uuid.uuid4().hex[:8]}"
        writer = df.write.mode("errorifexists").option("compression", COMPRESSION)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        data = [f for f in df.schema if f.name not in partition_by]
        self._schemas[folder] = StructType(data + [df.schema[c] for c in partition_by])
        if at_once:
            written = f"{self.root}/{name}_unfinished/{uuid.uuid4().hex}"
            writer.parquet(written)
            self._files.move(written, folder)
        else:
            writer.parquet(folder)
        return version

    def ensure(self, name: str, schema: StructType) -> None:
        """Create the table empty if it has no committed version; keep it otherwise."""
        if not self.exists(name):
            self.write(name, self.spark.createDataFrame([], schema), version=0)
