"""Parquet tables in one catalog schema that can be shared by batch jobs, streams and separate applications."""

from __future__ import annotations

import math
import threading
import uuid
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coppice.errors import NotFoundError
from coppice.functions.sql_text import listed, literal, quoted
from coppice.runtime import create_local_df, create_scratch_folder
from coppice.sources.folders import Folder
from coppice.sources.snapshots import Part, Snapshot, SnapshotLog

# Compact a level once it has this many small parts, so a row is rewritten at most once per 16x growth.
FAN_IN = 16
# Pending changes are compacted into the base data once they exceed both this fraction of it and this many bytes.
SETTLE_SHARE, SETTLE_BYTES = 0.1, 64 << 20
_SMALL_PART_BYTES = 4 << 30
_FILE_BYTES = 128 << 20
_CHANGE_COLUMNS = {"deleted": "boolean", "merge_no": "bigint"}
_TABLE_COMMENT = "Kept in step with its snapshots by coppice."
_PUBLISH_LOCK = threading.Lock()


class Batch(NamedTuple):
    """Identifies a micro-batch, so that a table commits it only once even if it is replayed."""

    stream: str
    number: int


def scratch_schema(spark: SparkSession, purpose: str) -> str:
    """Create a uniquely named schema in the shared scratch space to isolate a run from real tables."""
    folder = create_scratch_folder(spark, purpose)
    name = folder.path.rsplit("/", 1)[1]
    spark.sql(f"CREATE SCHEMA {quoted(name)} LOCATION {literal(folder.path)}")
    return name


def scratch_warehouse(spark: SparkSession, purpose: str) -> Warehouse:
    return Warehouse(spark, scratch_schema(spark, purpose))


class Warehouse:
    """Manages the tables in one schema (`schema` or `catalog.schema`), creating the schema if needed.

    Overwrites, appends and merges can be applied in any order. Writes are atomic: each goes to a new directory and is
    committed only when complete, so an interruption leaves either the old or the new table intact. Every call resolves
    the table from storage; the catalog is kept in sync only to support SQL queries.
    """

    def __init__(self, spark: SparkSession, schema_name: str):
        self.spark = spark
        self.schema_name = schema_name
        self._schema = ".".join(map(quoted, schema_name.split(".")))
        self._logs: dict[str, SnapshotLog] = {}
        self._in_catalog: dict[str, int] = {}
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {self._schema}")
        self.folder = Folder(
            spark, unquote(spark.catalog.getDatabase(self._schema).locationUri)
        )

    def name(self, table: str) -> str:
        """Return the qualified table name, quoted for SQL."""
        return f"{self._schema}.{quoted(table)}"

    def log(self, table: str) -> SnapshotLog:
        return self._logs.setdefault(table, SnapshotLog(self.folder / table))

    def has_table(self, table: str) -> bool:
        return self.log(table).latest().number > 0 or self.spark.catalog.tableExists(
            self.name(table)
        )

    def load_table(self, table: str) -> DataFrame:
        """Read the current snapshot of a table. Later writes do not affect the result."""
        if (snapshot := self.log(table).latest()).number:
            with _PUBLISH_LOCK:
                self._enter_in_catalog(table, snapshot)
            return self._rows(table, snapshot)
        if not self.spark.catalog.tableExists(self.name(table)):
            raise NotFoundError(f"There is no table {self.name(table)}.")
        return self.spark.table(self.name(table))

    def load_or_empty(self, table: str, schema: str) -> DataFrame:
        """Read a table, or return an empty DataFrame with `schema` if the table does not exist."""
        return (
            self.load_table(table)
            if self.has_table(table)
            else create_local_df(self.spark, [], schema)
        )

    def load_changes(self, table: str) -> DataFrame | None:
        """Return the latest change per key merged since the last overwrite, or None if there have been no merges."""
        snapshot = self.log(table).latest()
        return snapshot.key and self._winners(table, snapshot).drop("merge_no")

    def save_table(
        self, table: str, rows: DataFrame, batch: Batch | None = None
    ) -> DataFrame:
        """Overwrite a table with `rows`, which may be derived from the table itself, and return the saved table."""

        def overwrite(previous: Snapshot, part: Part) -> Snapshot:
            return Snapshot(
                columns=dict(rows.dtypes), parts=[part], batches=previous.batches
            )

        return self._rows(table, self._save(table, rows, batch, overwrite))

    def append(self, table: str, rows: DataFrame, batch: Batch | None = None) -> None:
        """Append rows to a table, creating it if needed. Schemas are merged, and missing columns are read as null."""
        self._tidy(
            table,
            self._save(
                table,
                rows,
                batch,
                lambda previous, part: _append_part(previous, rows, part),
            ),
        )

    def append_once(self, table: str, rows: DataFrame, ids: Mapping[str, int]) -> None:
        """Append rows with `ids` added as columns, unless those IDs are already present. Retries are idempotent."""
        id_filter = " AND ".join(
            f"{quoted(name)} = {value}" for name, value in ids.items()
        )
        if (
            not self.has_table(table)
            or self.load_table(table).filter(id_filter).isEmpty()
        ):
            self.append(
                table,
                rows.withColumns(
                    {name: F.lit(value).cast("bigint") for name, value in ids.items()}
                ),
            )

    def merge(
        self,
        table: str,
        changes: DataFrame,
        key: str,
        order: Sequence[str] = (),
        batch: Batch | None = None,
    ) -> None:
        """Upsert the latest change per key, replacing all rows with that key, or deleting them if `deleted` is set.

        Changes from this and all earlier merges are ranked by `order` descending, with ties going to the latest merge.
        This is merge-on-read: only the changes are written, and readers apply them until enough have accumulated to
        justify rewriting the table.
        """

        def append_changes(previous: Snapshot, part: Part) -> Snapshot:
            updated = _append_part(
                previous, changes.drop("deleted"), replace(part, holds_changes=True)
            )
            return replace(updated, key=key, order=list(order))

        versioned_changes = changes.withColumn(
            "merge_no", F.lit(self.log(table).latest().number).cast("bigint")
        )
        self._tidy(table, self._save(table, versioned_changes, batch, append_changes))

    def _save(
        self,
        table: str,
        rows: DataFrame,
        batch: Batch | None,
        update: Callable[[Snapshot, Part], Snapshot],
    ) -> Snapshot:
        snapshot = self.log(table).latest()
        if not snapshot.number:
            with _PUBLISH_LOCK:
                self._own_entry(self.name(table))
        if batch and snapshot.batches.get(batch.stream, -1) >= batch.number:
            # Streaming state is committed only when the batch is evaluated, so run a no-op write for replayed batches.
            rows.write.format("noop").mode("append").save()
            return snapshot
        part = self._write(table, rows)
        batch_ids = dict([batch] if batch else [])
        return self._publish(
            table,
            lambda previous: update(
                replace(previous, batches=previous.batches | batch_ids), part
            ),
            [part],
        )

    def _write(self, table: str, rows: DataFrame, **kind) -> Part:
        folder = self.folder / table / (name := f"part_{uuid.uuid4().hex[:16]}")
        rows.write.parquet(folder.path)
        return Part(name, folder.size(), **kind)

    def _publish(
        self,
        table: str,
        update: Callable[[Snapshot], Snapshot],
        new_parts: Sequence[Part],
    ) -> Snapshot:
        with _PUBLISH_LOCK:
            snapshot = self.log(table).publish(update, new_parts)
            self._enter_in_catalog(table, snapshot)
        return snapshot

    def _tidy(self, table: str, snapshot: Snapshot) -> None:
        """Compact the table to keep reads fast: apply accumulated changes to the base data and combine small parts."""
        data_parts = [part for part in snapshot.parts if not part.holds_changes]
        pending_bytes = sum(
            part.size
            for part in snapshot.parts
            if part.holds_changes and not part.settled
        )
        if pending_bytes > max(
            SETTLE_SHARE * sum(part.size for part in data_parts), SETTLE_BYTES
        ):
            changes_part = self._write(
                table, self._winners(table, snapshot), holds_changes=True, settled=True
            )
            base_part = self._write(
                table, self._untouched(table, snapshot), settled=True
            )
            snapshot = self._exchange(table, snapshot.parts, [base_part, changes_part])
        while group := _find_parts_to_compact(snapshot):
            compacted = self._scan(table, snapshot, group).coalesce(
                math.ceil(sum(p.size for p in group) / _FILE_BYTES)
            )
            part = self._write(
                table,
                compacted,
                holds_changes=group[0].holds_changes,
                level=group[0].level + 1,
            )
            snapshot = self._exchange(table, group, [part])

    def _exchange(
        self, table: str, old_parts: Sequence[Part], new_parts: Sequence[Part]
    ) -> Snapshot:
        """Replace `old_parts` with equivalent `new_parts`, unless a concurrent writer has removed any old part."""

        def replace_parts(previous: Snapshot) -> Snapshot:
            retained = [part for part in previous.parts if part not in old_parts]
            return (
                replace(previous, parts=[*retained, *new_parts])
                if set(old_parts) <= set(previous.parts)
                else previous
            )

        return self._publish(table, replace_parts, new_parts)

    def _scan(self, table: str, snapshot: Snapshot, parts: Sequence[Part]) -> DataFrame:
        paths = [(self.folder / table / part.name).path for part in parts]
        schema = _stored_columns_ddl(snapshot)
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else create_local_df(self.spark, [], schema)
        )

    def _rows(self, table: str, snapshot: Snapshot) -> DataFrame:
        if not snapshot.key:
            return self._scan(table, snapshot, snapshot.parts)
        current = self._untouched(table, snapshot).unionByName(
            self._winners(table, snapshot).filter("NOT deleted")
        )
        return current.select(*map(quoted, snapshot.columns))

    def _untouched(self, table: str, snapshot: Snapshot) -> DataFrame:
        """Return rows with no matching change. The compacted base is anti-joined with only the few pending changes."""

        def scan(holds_changes: bool, *settled_flags: bool) -> DataFrame:
            candidate_parts = (
                part for part in snapshot.parts if part.holds_changes == holds_changes
            )
            return self._scan(
                table,
                snapshot,
                [part for part in candidate_parts if part.settled in settled_flags],
            )

        base_df = scan(False, True).join(scan(True, False), snapshot.key, "left_anti")
        return base_df.unionByName(
            scan(False, False).join(scan(True, False, True), snapshot.key, "left_anti")
        )

    def _winners(self, table: str, snapshot: Snapshot) -> DataFrame:
        changes = self._scan(
            table, snapshot, [part for part in snapshot.parts if part.holds_changes]
        )
        return (
            changes.withColumn("recency", F.expr(_recency_rank_sql(snapshot)))
            .filter("recency = 1")
            .drop("recency")
        )

    def _own_entry(self, name: str) -> str | None:
        """Return the catalog entry's type ('TABLE' or 'VIEW'), if it exists. Raise if a Warehouse did not create it."""
        if not self.spark.catalog.tableExists(name):
            return None
        entry = self.spark.catalog.getTable(name)
        if entry.description != _TABLE_COMMENT:
            raise ValueError(
                f"{name} was not made by a Warehouse, so it is left alone."
            )
        return "VIEW" if entry.tableType == "VIEW" else "TABLE"

    def _enter_in_catalog(self, table: str, snapshot: Snapshot) -> None:
        """Register an external table over the snapshot's parts.

        If the table has merged changes, the external table is `<table>_parts` and `<table>` is a view that applies them.
        """
        name = self.name(table)
        if self._in_catalog.get(
            table, 0
        ) >= snapshot.number and self.spark.catalog.tableExists(name):
            return
        external_table = self.name(f"{table}_parts") if snapshot.key else name
        for stale_name in {name, external_table}:
            if entry_type := self._own_entry(stale_name):
                self.spark.sql(f"DROP {entry_type} {stale_name}")

        part_names = ",".join(part.name for part in snapshot.parts)
        location = (
            self.folder
            / table
            / (part_names if len(snapshot.parts) == 1 else f"{{{part_names}}}")
        )
        self.spark.sql(f"""
            CREATE TABLE {external_table} ({_stored_columns_ddl(snapshot)}) USING parquet
            LOCATION {literal(location.path)} COMMENT {literal(_TABLE_COMMENT)}
        """)
        if snapshot.key:
            self.spark.sql(f"""
                CREATE OR REPLACE VIEW {name} COMMENT {literal(_TABLE_COMMENT)} AS
                WITH changes AS (SELECT *, {_recency_rank_sql(snapshot)} AS recency FROM {external_table} WHERE merge_no IS NOT NULL)
                SELECT {listed(snapshot.columns)} FROM {external_table} ANTI JOIN changes USING ({quoted(snapshot.key)})
                WHERE merge_no IS NULL
                UNION ALL
                SELECT {listed(snapshot.columns)} FROM changes WHERE recency = 1 AND NOT deleted
            """)
        self._in_catalog[table] = snapshot.number


def _append_part(previous: Snapshot, rows: DataFrame, part: Part) -> Snapshot:
    if mismatched_columns := [
        name
        for name, dtype in rows.dtypes
        if previous.columns.get(name, dtype) != dtype
    ]:
        raise ValueError(
            f"These columns have another type in the table: {', '.join(mismatched_columns)}."
        )
    return replace(
        previous,
        columns=previous.columns | dict(rows.dtypes),
        parts=[*previous.parts, part],
    )


def _find_parts_to_compact(snapshot: Snapshot) -> list[Part] | None:
    parts_by_level = defaultdict(list)
    for part in snapshot.parts:
        if part.size < _SMALL_PART_BYTES and not part.settled:
            parts_by_level[part.holds_changes, part.level].append(part)
    return next(
        (parts for parts in parts_by_level.values() if len(parts) >= FAN_IN), None
    )


def _stored_columns_ddl(snapshot: Snapshot) -> str:
    columns = snapshot.columns | (_CHANGE_COLUMNS if snapshot.key else {})
    return ", ".join(f"{quoted(name)} {dtype}" for name, dtype in columns.items())


def _recency_rank_sql(snapshot: Snapshot) -> str:
    order_by = ", ".join(
        f"{quoted(name)} DESC" for name in [*snapshot.order, "merge_no"]
    )
    return (
        f"row_number() OVER (PARTITION BY {quoted(snapshot.key)} ORDER BY {order_by})"
    )
