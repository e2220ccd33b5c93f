"""Reading landed tables and keeping the parquet table stores.

A store is a folder of parquet tables, one sub-folder per table. It may start
from a folder of landed tables: those are read where they lie, and the store
holds only what was added, changed or replaced since. Nothing is rewritten in
place, so a reader never sees a half-written table and a failed append can be
retried after an anti-join.
"""

from __future__ import annotations

import time
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from ecoledger.session import new_run_dir

# Lists the folders that hold replaced tables and corrections; the latest entry of a name counts.
VERSIONS = "table_versions"
VERSION_COLUMNS = "switched long, name string, folder string, key string"
REMOVED = "_removed"
# Holds rows that are appended turn by turn, and in each folder an empty file named after the last turn that counts.
TURNS, TURN, REACHED = "table_turns", "_turn", "reached-"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A landed table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


class TableStore:
    """A folder of parquet tables with declared schemas.

    ``landed`` names a folder of landed tables that the store starts from. Replaced
    and corrected tables are looked up once per store object.
    """

    def __init__(self, spark: SparkSession, root: str, landed: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.landed = landed.rstrip("/") if landed else None
        self._versions: dict | None = None

    def _latest(self, name: str):
        if self._versions is None:
            path = f"{self.root}/{VERSIONS}"
            rows = self.spark.read.schema(VERSION_COLUMNS).parquet(path).collect() if self._has(path) else []
            self._versions = {row.name: row for row in sorted(rows, key=lambda row: row.switched)}
        return self._versions.get(name)

    def _has(self, path: str) -> bool:
        """Whether a table lies there; only the folder is listed."""
        try:
            self.spark.read.schema("id long").parquet(path)
        except AnalysisException:
            return False
        return True

    def path(self, name: str) -> str:
        """The folder that holds the table's own rows."""
        latest = self._latest(name)
        return f"{self.root}/{latest.folder if latest else name}"

    def _paths(self, name: str) -> list[str]:
        paths = [self.path(name)]
        if self.landed and not self._latest(name):
            paths.insert(0, f"{self.landed}/{name}.parquet")
        return [path for path in paths if self._has(path)]

    def exists(self, name: str) -> bool:
        return bool(self._paths(name))

    def columns(self, name: str) -> list[str]:
        return self.spark.read.parquet(self._paths(name)[-1]).columns

    def read(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        """The table as it stands: landed and added rows, as far as their turns are reached, with corrections applied."""
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        rows = reader.parquet(*(self._paths(name) or [self.path(name)]))
        for folder, reached in self._reached(name):
            in_turns = self.spark.read.schema(T.StructType([*rows.schema.fields, T.StructField(TURN, T.IntegerType())])).parquet(folder)
            rows = rows.unionByName(in_turns.where(F.col(TURN) <= reached).drop(TURN))
        corrected = self._corrections(name)
        if corrected is None:
            return rows
        changes, key = corrected
        return rows.join(changes.select(key), key, "left_anti").select(*rows.columns).unionByName(
            changes.where(~F.col(REMOVED)).select(*rows.columns)
        )

    def _corrections(self, name: str) -> tuple[DataFrame, str] | None:
        """Rows that stand in for stored ones, and the column that tells which."""
        latest, replaced = self._latest(f"{name}/corrections"), self._latest(name)
        if latest is None or (replaced is not None and replaced.switched > latest.switched):
            return None
        return self.spark.read.parquet(f"{self.root}/{latest.folder}"), latest.key

    def create(self, name: str, schema: T.StructType) -> bool:
        """Create an empty table when absent; True when it was created."""
        if self.exists(name):
            return False
        self.spark.createDataFrame([], schema).write.mode("errorifexists").parquet(self.path(name))
        return True

    def append(self, name: str, rows: DataFrame) -> None:
        rows.write.mode("append").parquet(self.path(name))

    def unseen(self, name: str, rows: DataFrame, key: str) -> DataFrame:
        """The rows whose key the table doesn't hold yet; all of them while there is no table."""
        return rows.join(self.read(name).select(key), key, "left_anti") if self.exists(name) else rows

    def append_all(self, batches: dict[str, DataFrame]) -> None:
        """Append to several tables at once, as concurrent Spark jobs; returns
        when every append has committed."""
        concurrently(*[(lambda n=name, r=rows: self.append(n, r)) for name, rows in batches.items()])

    def append_in_turns(self, tables: dict[str, DataFrame], turn: str) -> None:
        """Append the rows of turn 1 to all tables, then those of turn 2, and so on.

        ``turn`` is an integer column that isn't stored. All rows are written beside the tables first, where readers
        don't see them; a turn is appended by one renamed file, to all tables at once, so very many short turns stay
        cheap. After a failure the tables hold all turns up to there.
        """
        folder = f"{self.root}/{TURNS}/{time.time_ns()}-{uuid.uuid4().hex[:12]}"
        for name, rows in tables.items():
            self.create(name, rows.drop(turn).schema)
        write = lambda name, rows: materialise(self.spark, rows.withColumnRenamed(turn, TURN), f"{folder}/{name}").agg(F.max(TURN)).first()[0]
        lasts = concurrently(*[(lambda n=name, r=rows: write(n, r)) for name, rows in tables.items()])
        path_of, system = self._files()
        system.create(path_of(f"{folder}/{REACHED}0")).close()
        for number in range(1, max(last or 0 for last in lasts) + 1):
            self._reach(path_of, system, folder, number)

    def _reach(self, path_of, system, folder: str, number: int) -> None:
        if not system.rename(path_of(f"{folder}/{REACHED}{number - 1}"), path_of(f"{folder}/{REACHED}{number}")):
            raise OSError(f"could not append turn {number} of {folder}")

    def _files(self):
        """How to make a path, and the file system that holds the store."""
        context = self.spark.sparkContext
        path_of = context._jvm.org.apache.hadoop.fs.Path
        return path_of, path_of(self.root).getFileSystem(context._jsc.hadoopConfiguration())

    def _reached(self, name: str) -> list[tuple[str, int]]:
        """Folders with rows that were appended to the table in turns, and the last turn that counts."""
        path_of, system = self._files()
        names = lambda path: [file.getPath().getName() for file in system.listStatus(path_of(path))]
        top, latest, found = f"{self.root}/{TURNS}", self._latest(name), []
        for folder in names(top) if system.exists(path_of(top)) else []:
            if latest is None or latest.switched < int(folder.split("-")[0]):
                inside = names(f"{top}/{folder}")
                reached = max([int(file.removeprefix(REACHED)) for file in inside if file.startswith(REACHED)], default=0)
                found += [(f"{top}/{folder}/{name}", reached)] if name in inside and reached else []
        return found

    def stage(self, name: str, rows: DataFrame) -> tuple[str, DataFrame]:
        """Write rows beside the table; returns their folder's name and the rows as written."""
        folder = f"{name}.{uuid.uuid4().hex[:12]}"
        return folder, materialise(self.spark, rows, f"{self.root}/{folder}")

    def switch(self, folders: dict[str, str], key: str | None = None) -> None:
        """Let staged folders take the place of tables, all at once.

        Appending one file with their names does it. Until then, and after a
        failure, the old tables are in place and complete. Old versions are kept.
        """
        now = time.time_ns()
        rows = self.spark.createDataFrame([(now, name, folder, key) for name, folder in folders.items()], VERSION_COLUMNS)
        rows.coalesce(1).write.mode("append").parquet(f"{self.root}/{VERSIONS}")
        self._versions = None

    def replace_all(self, tables: dict[str, DataFrame]) -> None:
        """Replace several tables at once; the rows may come from the tables themselves."""
        staged = concurrently(*[(lambda n=name, r=rows: self.stage(n, r)[0]) for name, rows in tables.items()])
        self.switch(dict(zip(tables, staged)))

    def correct(self, name: str, key: str, changed: DataFrame, removed: DataFrame | None = None) -> None:
        """Change and remove stored rows, found by the unique column ``key``.

        ``changed`` holds whole rows and ``removed`` keys. Only they and earlier
        corrections are written; readers put them in the place of the stored rows
        from the moment they are complete. ``replace_all`` merges them for good.
        """
        rows = changed.withColumn(REMOVED, F.lit(False))
        if removed is not None:
            rows = rows.unionByName(removed.select(key, F.lit(True).alias(REMOVED)), allowMissingColumns=True)
        earlier = self._corrections(name)
        if earlier is not None:
            rows = rows.unionByName(earlier[0].join(rows.select(key), key, "left_anti"))
        folder, _ = self.stage(f"{name}.corrections", rows)
        self.switch({f"{name}/corrections": folder}, key)

    def seed(self, name: str, rows: DataFrame, schema: T.StructType) -> None:
        """Start a new table from rows cast to its declared schema."""
        rows.select([rows[f.name].cast(f.dataType) for f in schema.fields]).write.mode("errorifexists").parquet(self.path(name))


def open_store(spark: SparkSession, data_dir: str, store_dir: str | None = None, label: str = "store") -> TableStore:
    """The store in ``store_dir`` that starts from the landed store tables of ``data_dir``.

    Without ``store_dir`` it is a new one under the shared folder.
    """
    return TableStore(spark, store_dir or new_run_dir(spark, label), landed=data_dir)


def concurrently(*tasks):
    """Run independent Spark actions at once (each submits its own jobs) and
    return their results in order."""
    if len(tasks) <= 1:
        return [task() for task in tasks]
    with ThreadPoolExecutor(max_workers=len(tasks)) as pool:
        return [f.result() for f in [pool.submit(task) for task in tasks]]


def materialise(spark: SparkSession, rows: DataFrame, path: str) -> DataFrame:
    """Write rows once and read them back, cutting lineage.

    A batch must be fixed before it is appended anywhere: re-evaluating it
    afterwards would see its own rows and come out empty.
    """
    rows.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


class Steps:
    """Results that the steps of one job hand on, in a new folder of their own.

    Removing each as soon as no later step reads it bounds the disk space of long jobs.
    """

    def __init__(self, spark: SparkSession, label: str):
        self.spark, self.folder, self._made = spark, new_run_dir(spark, label), set()

    def path(self, name: str) -> str:
        """Where a step that writes its own files puts them."""
        self._made.add(name)
        return f"{self.folder}/{name}"

    def write(self, name: str, rows: DataFrame) -> DataFrame:
        return materialise(self.spark, rows, self.path(name))

    def remove(self, *names: str) -> None:
        """Delete results of these steps; names that weren't given out here are refused."""
        context = self.spark.sparkContext
        for name in names:
            self._made.remove(name)
            path = context._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{name}")
            path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)
