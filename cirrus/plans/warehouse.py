"""A Parquet warehouse of three layers and six tables with keyed writes.

Layout: ``<root>/<layer>/<table>/<partition column>=<value>/part-*.parquet``.

Parquet has no constraints and no MERGE, so keys are enforced by the writers here:

* ``append`` checks the batch's keys against the stored rows (semi/anti join) and
  either skips, rejects or replaces conflicting rows;
* ``append_versions`` adds new versions of rows and rewrites nothing; readers choose the
  version that counts, and ``rewrite_partitions`` drops the others later;
* ``upsert`` rebuilds only the partitions its batch touches.  Merged rows are staged
  under the checkpoint root first, so the lineage is cut and a lost executor re-reads
  the staged files rather than the partitions being replaced; the staged rows then
  replace the touched partitions with a dynamic partition overwrite;
* ``replace`` overwrites the whole table (an empty result empties it);
* ``rewrite_partitions`` rebuilds every partition keeping one version per key;
* ``drop_partitions_before`` clears expired partitions one by one (Spark's static
  partition overwrite), leaving every other partition untouched.

Every step can be re-run: the same batch merged twice gives the same table.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping, Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import StringType, StructField, StructType

from cirrus.operators.rollups import replace_by_key
from cirrus.operators.versions import latest_per_key
from cirrus.schemas import SERVING_TABLES, TableSpec, conform
from cirrus.schemas import TABLES as WAREHOUSE_TABLES
from cirrus.session import configure, scratch_path

# The six warehouse tables plus the tables the streaming and ingestion jobs keep.
TABLES = {**WAREHOUSE_TABLES, **SERVING_TABLES}


class KeyConflictError(RuntimeError):
    """A batch repeats a key, or meets a stored key, under ``on_conflict='error'``."""


def _not_in(rows: DataFrame, stored: DataFrame, same: Sequence[str]) -> DataFrame:
    """``rows`` without those that ``stored`` has with equal ``same`` columns; nulls are equal."""
    known = stored.select(*[F.col(name).alias(f"_stored_{name}") for name in same])
    return rows.join(known, [F.col(name).eqNullSafe(F.col(f"_stored_{name}")) for name in same], "left_anti")


class Warehouse:
    """The tables below ``root``.

    ``base`` may name tables to start from.  They are read and never written: a partition
    comes from its base until the first write to it, so nothing is copied that doesn't change.
    """

    def __init__(self, spark: SparkSession, root: str, base: Mapping[str, DataFrame] | None = None):
        self.spark = configure(spark)
        self.root = root.rstrip("/")
        self.base = dict(base or {})
        self._published: dict[str, str] = {}  # table -> staged rows of its last write

    # ---------------------------------------------------------------- layout
    def path(self, table: str) -> str:
        spec = TABLES[table]
        return f"{self.root}/{spec.layer}/{spec.name}"

    def _stored_schema(self, spec: TableSpec) -> StructType:
        fields = list(spec.schema.fields)
        if spec.partition_column:
            fields.append(StructField(spec.partition_column, StringType(), True))
        return StructType(fields)

    def _fs_exists(self, path: str) -> bool:
        fs, hpath = self._fs(path)
        return fs.exists(hpath)

    def _fs_delete_own(self, path: str) -> None:
        """Remove a staging folder or note that this warehouse wrote."""
        fs, hpath = self._fs(path)
        fs.delete(hpath, True)

    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        return hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), hpath

    def _fs_list(self, path: str) -> list[str]:
        fs, hpath = self._fs(path)
        return sorted(str(s.getPath()) for s in fs.listStatus(hpath)) if fs.exists(hpath) else []

    def _fs_write(self, path: str, text: str) -> None:
        fs, hpath = self._fs(path)
        out = fs.create(hpath, True)
        out.write(bytearray(text.encode()))
        out.close()

    def _fs_read(self, path: str) -> str:
        fs, hpath = self._fs(path)
        file = fs.open(hpath)
        try:
            return bytes(file.readAllBytes()).decode()
        finally:
            file.close()

    def exists(self, table: str) -> bool:
        """Whether the table has been written, or has a base to start from."""
        return table in self.base or self._has_rows(table) or self._unfinished(table) is not None

    def _has_rows(self, table: str) -> bool:
        """A table exists once a write committed: a ``_SUCCESS`` marker, or (after a
        first dynamic partition overwrite, which leaves no marker) a partition folder."""
        if self._fs_exists(self.path(table) + "/_SUCCESS"):
            return True
        return TABLES[table].partition_column is not None and bool(self._stored_partitions(table))

    def _stored_partitions(self, table: str) -> set[str]:
        """Partition values present on storage: one directory listing of the table root."""
        spec = TABLES[table]
        jvm = self.spark.sparkContext._jvm
        root = jvm.org.apache.hadoop.fs.Path(self.path(table))
        fs = root.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(root):
            return set()
        prefix = f"{spec.partition_column}="
        return {
            st.getPath().getName()[len(prefix):]
            for st in fs.listStatus(root)
            if st.isDirectory() and st.getPath().getName().startswith(prefix)
        }

    def read_partitions(self, table: str, values: Sequence[str]) -> DataFrame:
        """Only the given partitions of a table, with the partition column.

        The partition folders are read by path, so the cost does not grow with the
        number of partitions the table holds (no full listing per batch).
        """
        spec = TABLES[table]
        written = self._stored_partitions(table)
        cols = [f.name for f in spec.schema.fields] + [spec.partition_column]
        unfinished = self._unfinished(table)
        if unfinished is not None:
            return self.read(table, with_partition=True).where(F.col(spec.partition_column).isin(list(values)))
        unchanged = sorted(set(values) - written)
        if table in self.base and unchanged:
            rows = self._base_rows(table).where(F.col(spec.partition_column).isin(unchanged))
            changed = set(values) & written
            return rows.unionByName(self.read_partitions(table, sorted(changed))) if changed else rows
        present = sorted(set(values) & written)
        if not present:
            return spec.with_partition(self.spark.createDataFrame([], spec.schema)).select(*cols)
        root = self.path(table)
        paths = [f"{root}/{spec.partition_column}={v}" for v in present]
        df = (self.spark.read.schema(self._stored_schema(spec)).option("basePath", root).parquet(*paths))
        return df.select(*cols)

    # ---------------------------------------------------------------- DDL
    def create_tables(self) -> list[str]:
        """Create the three layer folders and six tables if absent (idempotent).

        Returns the qualified names (``layer.table``) of tables created by this call.
        """
        created = []
        for name, spec in WAREHOUSE_TABLES.items():
            if self.exists(name):
                continue
            empty = self.spark.createDataFrame([], spec.schema)
            self._write(spec, spec.with_partition(empty), self.path(name), "overwrite")
            created.append(spec.qualified_name)
        return created

    def register(self) -> None:
        """Expose every table as a view ``<layer>_<table>`` and as ``<table>``."""
        for name, spec in WAREHOUSE_TABLES.items():
            df = self.read(name)
            df.createOrReplaceTempView(name)
            df.createOrReplaceTempView(f"{spec.layer}_{spec.name}")

    # ---------------------------------------------------------------- reads
    def read(self, table: str, with_partition: bool = False) -> DataFrame:
        """The stored table with its declared schema; a missing table reads as empty.

        Reading never writes.  While rows are being replaced, or after that was interrupted, the
        new rows are read from where they were staged, so a reader sees each row once.
        """
        spec = TABLES[table]
        if not self.exists(table):
            empty = self.spark.createDataFrame([], spec.schema)
            return spec.with_partition(empty) if with_partition else empty
        df = self._stored(table) if self._has_rows(table) else None
        if table in self.base and (df is None or spec.partition_column):
            rows = self._base_rows(table)
            if df is not None:
                written = sorted(self._stored_partitions(table))
                unchanged = ~F.coalesce(F.col(spec.partition_column).isin(written), F.lit(False))
                rows = rows.where(unchanged).unionByName(df)
            df = rows
        unfinished = self._unfinished(table)
        if unfinished is not None:
            staged, values = unfinished
            if values is not None and df is not None:
                kept = ~F.coalesce(F.col(spec.partition_column).isin(values), F.lit(False))
                staged = df.where(kept).unionByName(staged)
            df = staged
        cols = [f.name for f in spec.schema.fields]
        if with_partition and spec.partition_column:
            cols.append(spec.partition_column)
        return df.select(*cols)

    def _stored(self, table: str) -> DataFrame:
        return self.spark.read.schema(self._stored_schema(TABLES[table])).parquet(self.path(table))

    # ---------------------------------------------------------------- writes
    def _write(self, spec: TableSpec, df: DataFrame, path: str, mode: str,
               partitions: str = "static") -> None:
        if spec.partition_column:
            # Range-partition on (partition value, key): each task writes a contiguous
            # slice, so a partition directory gets few files and a very large day is
            # still split over several tasks.
            df = df.repartitionByRange(spec.partition_column, *spec.key)
        writer = df.write.mode(mode).option("partitionOverwriteMode", partitions)
        if spec.partition_column:
            writer = writer.partitionBy(spec.partition_column)
        writer.parquet(path)

    def _staged(self, spec: TableSpec, df: DataFrame) -> tuple[DataFrame, str]:
        """Write ``df`` to a fresh staging folder and read it back (cuts the lineage).

        Staged rows are written flat (the partition value is an ordinary column), so
        staging costs a few files per task, whatever the number of partitions.
        """
        staging = scratch_path(self.spark, f"staging-{spec.name}")
        df.write.mode("overwrite").parquet(staging)
        staged = self.spark.read.schema(df.schema).parquet(staging)
        return staged.select(*df.columns), staging

    def _publish(self, spec: TableSpec, staged: DataFrame, staging: str, mode: str, partitions: str,
                 values: Sequence[str] | None = None, same: Sequence[str] | None = None) -> None:
        """Write staged rows into the table.  ``values`` names the partitions that they replace,
        ``same`` the columns that tell whether an appended row is already there (default: the key).

        A note beside the tables says what is being published.  If the write fails, the note and
        the staged rows stay, readers use them, and the table's next write publishes them first.
        The staged rows of the write before go only now, since a reader may still have used them.
        """
        note = f"{self._notes(spec.name)}/{uuid.uuid4().hex}"
        self._fs_write(note, json.dumps(
            {"staging": staging, "mode": mode, "partitions": partitions, "values": values and list(values),
                        "same": list(same or spec.key)}))
        self._write(spec, staged, self.path(spec.name), mode, partitions)
        self._fs_delete_own(note)
        if spec.name in self._published:
            self._fs_delete_own(self._published[spec.name])
        self._published[spec.name] = staging

    def _unfinished(self, table: str) -> tuple[DataFrame, list[str] | None] | None:
        """The staged rows that are replacing rows of ``table`` just now, with the partitions they
        replace (None for all).  Appended rows count only once they are in the table."""
        for note in self._fs_list(self._notes(table)):
            left = json.loads(self._fs_read(note))
            if left and left["mode"] == "overwrite":
                return self.spark.read.parquet(left["staging"]), left["values"]
        return None

    def _base_rows(self, table: str) -> DataFrame:
        """The base of ``table`` without the partitions that were dropped from it."""
        spec = TABLES[table]
        rows = self._prepare(spec, self.base[table])
        if spec.partition_column and self._fs_exists(self._first_kept(table)):
            first_kept = self._fs_read(self._first_kept(table))
            rows = rows.where(F.coalesce(F.col(spec.partition_column) >= first_kept, F.lit(True)))
        return rows

    def _first_kept(self, table: str) -> str:
        return f"{self.root}/_first_kept/{table}"

    def _notes(self, table: str) -> str:
        return f"{self.root}/_publishing/{table}"

    def _finish(self, table: str) -> None:
        """Publish what an interrupted write of ``table`` left."""
        spec = TABLES[table]
        for note in self._fs_list(self._notes(table)):
            left = json.loads(self._fs_read(note))
            if left:
                staged = self.spark.read.parquet(left["staging"])
                if left["mode"] == "append" and self._has_rows(table):
                    staged = _not_in(staged, self._stored(table), left["same"])
                self._write(spec, staged, self.path(table), left["mode"], left["partitions"])
                self._fs_write(note, "{}")  # nothing left to do; what another run made is not removed

    def _prepare(self, spec: TableSpec, batch: DataFrame) -> DataFrame:
        return spec.with_partition(conform(batch, spec.schema))

    def load(self, table: str, rows: DataFrame) -> None:
        """Store ``rows`` as the whole table (used to seed a warehouse from a snapshot)."""
        spec = TABLES[table]
        self._finish(table)
        self._write(spec, self._prepare(spec, rows), self.path(table), "overwrite")
        self.base.pop(table, None)

    def replace(self, table: str, rows: DataFrame, reads_target: bool = True) -> None:
        """Full refresh: the table becomes exactly ``rows`` (empty rows empty it).

        When ``rows`` is computed from the table itself it is staged first, because a
        path cannot be overwritten while it is being read; ``reads_target=False``
        skips that copy.
        """
        spec = TABLES[table]
        self._finish(table)
        if not reads_target:
            self._write(spec, self._prepare(spec, rows), self.path(table), "overwrite", "static")
        else:
            staged, staging = self._staged(spec, self._prepare(spec, rows))
            self._publish(spec, staged, staging, "overwrite", "static")
        self.base.pop(table, None)

    def _touched(self, spec: TableSpec, batch: DataFrame) -> list[str]:
        # The distinct partition values of a batch: one value per day or month touched,
        # bounded by the batch's time span, not by its row count.
        return [r[0] for r in batch.select(spec.partition_column).distinct().collect()]

    def upsert(
        self,
        table: str,
        batch: DataFrame,
        latest_by: Sequence[str | Column] | None = None,
    ) -> list[str]:
        """Insert the batch's rows or replace stored rows with the same key; returns the
        partition values rewritten (empty for an unpartitioned table).

        With ``latest_by`` (raw tables) stored and new versions compete together and the
        greatest ``latest_by`` wins, so an old batch replayed late cannot overwrite a
        newer reading.  Without it the batch's rows replace their keys outright.
        Only partitions that the batch touches are read and rewritten.
        """
        spec = TABLES[table]
        self._finish(table)
        new = self._prepare(spec, batch)
        if spec.partition_column is None:
            stored = self.read(table)
            if latest_by is not None:
                merged = latest_per_key(stored.unionByName(new), list(spec.key), latest_by)
            else:
                merged = replace_by_key(stored, new, spec.key)
            self.replace(table, merged)
            return []
        # The batch is used twice (its partition values, then the merge); keep it rather
        # than recompute it (for ingestion that would parse every payload again).
        new = new.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            touched = self._touched(spec, new)
            if not touched:
                return []
            old = self.read_partitions(table, touched)
            if latest_by is not None:
                merged = latest_per_key(old.unionByName(new), list(spec.key), latest_by)
            else:
                merged = replace_by_key(old, new, spec.key)
            staged, staging = self._staged(spec, merged)
        finally:
            new.unpersist()
        self._publish(spec, staged, staging, "overwrite", "dynamic", touched)
        return sorted(touched)

    def append(self, table: str, batch: DataFrame, on_conflict: str = "ignore",
               latest_by: Sequence[str | Column] = ("extracted_at",)) -> DataFrame:
        """Append rows whose key is not stored yet; returns the rows appended.

        ``on_conflict``: ``'ignore'`` drops batch rows whose key is stored and keeps one
        row per key within the batch (greatest ``latest_by``); ``'error'`` raises
        :class:`KeyConflictError` and writes nothing when any batch key is stored or
        repeated; ``'replace'`` upserts instead.
        """
        spec = TABLES[table]
        self._finish(table)
        keys = list(spec.key)
        new = conform(batch, spec.schema)
        if on_conflict == "replace":
            self.upsert(table, new, latest_by)
            return new
        stored = self.read(table)
        if spec.partition_column:
            touched = self._touched(spec, spec.with_partition(new))
            stored = self.read_partitions(table, touched).select(*stored.columns)
        stored_keys = stored.select(*keys).distinct()
        if on_conflict == "error":
            repeated = new.groupBy(*keys).count().where("count > 1").limit(1).count()
            clashing = new.join(stored_keys, keys, "left_semi").limit(1).count()
            if repeated or clashing:
                raise KeyConflictError(f"{table}: batch keys repeat or already exist")
            kept = new
        elif on_conflict == "ignore":
            kept = latest_per_key(new.join(stored_keys, keys, "left_anti"), keys, latest_by)
        else:
            raise ValueError(f"on_conflict must be 'ignore', 'error' or 'replace', not {on_conflict!r}")
        rows = spec.with_partition(kept)
        if spec.partition_column:
            rows = self._with_base_rows(table, rows, touched)
        elif table in self.base and not self._has_rows(table):
            rows = rows.unionByName(stored)
        staged, staging = self._staged(spec, rows)
        self._publish(spec, staged, staging, "append", "static")
        return kept

    def _with_base_rows(self, table: str, rows: DataFrame, touched: Sequence[str]) -> DataFrame:
        """``rows`` to append; the first write to a partition takes its base rows along."""
        fresh = sorted(set(touched) - self._stored_partitions(table)) if table in self.base else []
        return rows.unionByName(self.read_partitions(table, fresh)) if fresh else rows

    def append_versions(self, table: str, batch: DataFrame, version: Sequence[str] = ("extracted_at",)) -> list[str]:
        """Add the versions of rows that a partitioned table doesn't hold yet; returns the partition
        values of the whole batch, so that a repeated batch can repeat what follows from it.

        Stored rows stay as they are: the cost follows the batch, not the partitions it falls in.
        Of those partitions only the key and ``version`` columns are read.  A key may then have
        several versions, of which readers take the latest.
        """
        spec = TABLES[table]
        self._finish(table)
        same = [*spec.key, *version]
        new = self._prepare(spec, batch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            touched = self._touched(spec, new)
            if not touched:
                return []
            fresh = latest_per_key(_not_in(new, self.read_partitions(table, touched), same), same, version)
            staged, staging = self._staged(spec, self._with_base_rows(table, fresh, touched))
        finally:
            new.unpersist()
        self._publish(spec, staged, staging, "append", "static", same=same)
        return sorted(touched)

    def rewrite_partitions(self, table: str, latest_by: Sequence[str | Column]) -> None:
        """Rebuild every partition from its own rows, keeping one row per key (the greatest
        ``latest_by``).  Keys never span partitions."""
        spec = TABLES[table]
        self._finish(table)
        stored = self.read(table, with_partition=True)
        staged, staging = self._staged(spec, latest_per_key(stored, list(spec.key), latest_by))
        self._publish(spec, staged, staging, "overwrite", "dynamic")

    def drop_partitions_before(self, table: str, first_kept: str) -> list[str]:
        """Remove every partition whose value sorts before ``first_kept``; rows of kept
        partitions are not touched.  Returns the written partition values removed; those that
        still come from a base are no longer read.

        Each expired partition is overwritten with no rows through a static
        ``INSERT OVERWRITE ... PARTITION`` on a temporary external catalog table over
        the table's folder: Spark clears only that partition, so the cost follows the
        number of expired days, not the size of the table.  Dropping the temporary
        table leaves the data in place.
        """
        spec = TABLES[table]
        self._finish(table)
        if table in self.base:
            self._fs_write(self._first_kept(table), first_kept)
        expired = sorted(v for v in self._stored_partitions(table) if v < first_kept)
        if not expired:
            return []
        name = f"cirrus_retention_{uuid.uuid4().hex[:12]}"
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in self._stored_schema(spec).fields)
        nothing = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in spec.schema.fields)
        self.spark.sql(
            f"CREATE TABLE {name} ({columns}) USING parquet PARTITIONED BY (`{spec.partition_column}`) "
            f"LOCATION '{self.path(table)}'")
        try:
            self.spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
            for value in expired:
                self.spark.sql(
                    f"INSERT OVERWRITE TABLE {name} PARTITION (`{spec.partition_column}` = '{value}') "
                    f"SELECT {nothing} WHERE false")
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")
        return expired

    # ---------------------------------------------------------------- SQL
    def sql(self, query: str, args: dict | None = None) -> DataFrame:
        """Run caller SQL (Spark dialect) over the registered tables."""
        self.register()
        return self.spark.sql(query, args=args)
