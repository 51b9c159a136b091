"""Tables of a warehouse root, replaced as a whole by each load.

A load writes an ordinary parquet table to a new folder.  One row of the layer's load log then makes
it the current one, together with all other tables of the same release.  A failed or stopped load
leaves the previous folder current, and a rerun never appends to half a table.

    <root>/<layer>/<table>/<version>/   the rows of one load
    <root>/<layer>/_releases/           the load log, one JSON row per table and release

Tables can also be published under catalog names such as ``gold.fact_sales``.  A name belongs to the
root that first published it; another root is refused.  The name moves to each new version in one
step, so readers find either the old table or the new one.  Old versions are kept; removing them is
left to the storage's retention policy.
"""

from __future__ import annotations

import datetime as dt
import threading
import time
import uuid
from dataclasses import dataclass
from itertools import zip_longest

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# One row per table attempted in a release.  Rows with status 'ok' publish their version;
# the others record a failed load (the table keeps its previous version).  The records of a
# layer are also its load audit, and carry the run's load time and as_of for restarts.
RELEASE_SCHEMA = T.StructType(
    [
        T.StructField("release", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("version", T.StringType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("committed_at", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("seconds", T.DoubleType()),
        T.StructField("error", T.StringType()),
        T.StructField("load_time", T.StringType()),
        T.StructField("as_of", T.StringType()),
    ]
)


@dataclass(frozen=True)
class Commit:
    version: str
    run_id: str
    row_count: int
    committed_at: str
    # Order of the commit among all commits of the table (a release commits several tables).
    sequence: str = ""


def new_version() -> str:
    """Sortable, unique version name."""
    return f"v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def _now() -> str:
    return dt.datetime.now(dt.timezone.utc).isoformat()


def _quoted(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


# Table property that names the root a published table belongs to.
OWNER = "ingot.root"


class NameTaken(RuntimeError):
    """A published name belongs to another root."""


class OtherColumns(ValueError):
    """Rows do not have the columns and types that their table declares."""


class TableStore:
    """Tables of one warehouse root, addressed by (layer, name).

    ``names`` publishes them in catalog databases: the layer's name after this prefix, which may be
    empty; None publishes nothing.  ``declared`` holds the schemas of tables by (layer, name); rows
    with other columns or types are refused before anything is written.  A store reads the load log
    once and then follows its own releases.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        names: str | None = None,
        declared: dict[tuple[str, str], T.StructType] | None = None,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.names = names
        self.declared = declared or {}
        self._log: dict[str, list[tuple]] = {}
        self._reading = threading.Lock()

    def table_path(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def data_path(self, layer: str, name: str, version: str) -> str:
        return f"{self.table_path(layer, name)}/{version}"

    def release_log(self, layer: str) -> list[tuple]:
        """The load log of a layer, oldest first (fields as in RELEASE_SCHEMA)."""
        with self._reading:  # tables of a layer may be released from several threads
            if layer not in self._log:
                self._log[layer] = self._read_log(layer)
        return list(self._log[layer])

    def _read_log(self, layer: str) -> list[tuple]:
        try:
            rows = self.spark.read.schema(RELEASE_SCHEMA).json(f"{self.root}/{layer}/_releases/*").collect()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return []
        return sorted(map(tuple, rows), key=lambda row: row[0])

    def current(self, layer: str, name: str) -> Commit | None:
        """The latest successful load of a table."""
        fields = RELEASE_SCHEMA.fieldNames()
        for values in reversed(self.release_log(layer)):
            row = dict(zip(fields, values, strict=True))
            if row["table_name"] == name and row["status"] == "ok":
                return Commit(row["version"], row["run_id"], row["row_count"], row["committed_at"], row["release"])
        return None

    def exists(self, layer: str, name: str) -> bool:
        return self.current(layer, name) is not None

    def read(self, layer: str, name: str) -> DataFrame:
        """The current version of a table."""
        commit = self.current(layer, name)
        if commit is None:
            raise FileNotFoundError(f"no version of {layer}.{name} under {self.root}")
        return self.spark.read.parquet(self.data_path(layer, name, commit.version))

    def write_data(self, df: DataFrame, layer: str, name: str) -> tuple[str, int]:
        """Write a new, not yet visible version; returns its name and row count.

        The row count comes from the written files (a scan without columns), so it is the
        count of exactly what was published.
        """
        self._check_columns(df, layer, name)
        version = new_version()
        path = self.data_path(layer, name, version)
        df.write.mode("errorifexists").option("compression", "zstd").parquet(path)
        return version, self.spark.read.schema(df.schema).parquet(path).count()

    def _check_columns(self, df: DataFrame, layer: str, name: str) -> None:
        schema = self.declared.get((layer, name))
        if schema is None:
            return
        expected = [(f.name, f.dataType.simpleString()) for f in schema.fields]
        if df.dtypes != expected:
            wrong = [f"{a} instead of {b}" for a, b in zip_longest(df.dtypes, expected) if a != b]
            raise OtherColumns(f"{layer}.{name} declares other columns: {wrong[0]}")

    def write(self, df: DataFrame, layer: str, name: str, run_id: str) -> Commit:
        """Write a new version and make it current."""
        return self.release(layer, {name: self.write_data(df, layer, name)}, run_id)[name]

    def release(
        self,
        layer: str,
        versions: dict[str, tuple[str, int]],
        run_id: str,
        failures: dict[str, str] | None = None,
        seconds: dict[str, float] | None = None,
        run_info: dict[str, str] | None = None,
    ) -> dict[str, Commit]:
        """Make written versions of several tables current together, with one entry of the load log.

        Readers see either all of them or none.  ``failures`` (table -> error) are recorded in
        the same entry without publishing anything for those tables.
        """
        failures = failures or {}
        if not versions and not failures:
            return {}
        seconds = seconds or {}
        run_info = run_info or {}
        release = new_version()
        at = _now()
        rows = [
            (release, name, version, run_id, count, at, "ok", seconds.get(name), None,
             run_info.get("load_time"), run_info.get("as_of"))
            for name, (version, count) in versions.items()
        ] + [
            (release, name, None, run_id, 0, at, "failed", seconds.get(name), error,
             run_info.get("load_time"), run_info.get("as_of"))
            for name, error in failures.items()
        ]
        self.release_log(layer)
        record = self.spark.createDataFrame(rows, RELEASE_SCHEMA)
        record.coalesce(1).write.mode("errorifexists").json(f"{self.root}/{layer}/_releases/{release}")
        self._log[layer].extend(rows)
        if self.names is not None:
            for name, (version, _) in versions.items():
                self.publish_name(layer, name, self.data_path(layer, name, version))
        return {name: Commit(version, run_id, count, at, release) for name, (version, count) in versions.items()}

    def full_name(self, layer: str, name: str) -> str:
        return f"`{self.names}{layer}`.`{name}`"

    def owner_of(self, layer: str, name: str) -> str | None:
        """The root that a published name belongs to; empty for a table made by others, None if it is free."""
        full = self.full_name(layer, name)
        if not self.spark.catalog.tableExists(full):
            return None
        found = self.spark.sql(f"SHOW TBLPROPERTIES {full}").where(F.col("key") == OWNER).first()
        return found["value"] if found else ""

    def publish_name(self, layer: str, name: str, path: str) -> None:
        """Point the catalog name of a table at the folder ``path``.

        The location changes in one step, so the name never disappears and readers find a whole table.
        """
        full, owner = self.full_name(layer, name), self.owner_of(layer, name)
        if owner not in (None, self.root):
            raise NameTaken(f"{full} belongs to {owner or 'a table that no warehouse published'}, not to {self.root}")
        if owner is None:
            schema = self.declared.get((layer, name)) or self.spark.read.parquet(path).schema
            columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.names}{layer}`")
            self.spark.sql(
                f"CREATE TABLE {full} ({columns}) USING parquet LOCATION {_quoted(path)} "
                f"TBLPROPERTIES ('{OWNER}' = {_quoted(self.root)})"
            )
        else:
            self.spark.sql(f"ALTER TABLE {full} SET LOCATION {_quoted(path)}")

    def claim_names(self) -> None:
        """Publish all declared tables: their current versions, or no rows where nothing was loaded.

        If any of the names belongs to another root, none is changed.
        """
        for layer, name in self.declared:
            owner = self.owner_of(layer, name)
            if owner not in (None, self.root):
                raise NameTaken(f"{self.full_name(layer, name)} belongs to {owner or 'a table that no warehouse published'}")
        for layer, name in self.declared:
            commit = self.current(layer, name)
            if commit or self.owner_of(layer, name) is None:
                version = commit.version if commit else "_empty"
                self.publish_name(layer, name, self.data_path(layer, name, version))
