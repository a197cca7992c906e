"""Managed Parquet tables in the Spark catalog, partitioned by day and load ID.

Parquet tables have no ``MERGE`` or ``DELETE``, and overwriting a partition in place deletes the
old rows before the new ones are committed. Each write therefore creates new partitions under a
unique ``load_id``, and a rewrite drops superseded partitions only after their replacement is
complete. A job interrupted at any point can be rerun without data loss.

SQL consumers should query a table through its view (see ``Table.expose``). The underlying table
contains both the old and the new rows while a rewrite is in progress.

All operations use Spark SQL on managed tables; files are never accessed directly. A table
supports any number of concurrent appends, but only one rewrite at a time.
"""

import re
from collections import Counter
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple, Self
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from candlemill.functions.times import collect_distinct_dates, utc_date
from candlemill.schemas import DATE
from candlemill.sources.scratch import cached, new_scratch_path

LOAD_ID = "load_id"
DERIVED_DATE_COLUMN = "trade_date"
MAX_LOADS_PER_DAY = 64

# Duplicate rows compress very well, so file size alone would not bound the work per read task.
MAX_ROWS_PER_FILE = 2_000_000

# List partitions per day for up to this many days; beyond that, one full listing is faster.
_PER_DAY_LISTING_THRESHOLD = 4

# Table properties: uncommitted loads or superseded partitions awaiting cleanup, the label of the
# last committed rewrite, the number of rewrites started, and whether the table has a view.
_HIDDEN_PROPERTY = "candlemill.hidden"
_LAST_REWRITE_PROPERTY = "candlemill.last_rewrite"
_REWRITES_PROPERTY = "candlemill.rewrites"
_EXPOSED_PROPERTY = "candlemill.exposed"

Days = Collection[date] | None


@dataclass(frozen=True)
class Layout:
    """A table's name, schema and storage layout.

    ``dated_by`` is the date partition column, or a timestamp column whose UTC date is used as the
    partition value. Without it, rewrites always cover the whole table. ``small_days`` indicates
    that each day has only a few rows regardless of input size, as in a top-k report.

    ``revised_by`` is the key of a merge-on-read table, which is written with ``append_once``. Only
    the latest appended row per key is visible. If that row matches the SQL predicate ``void``, it
    is a tombstone and the key is treated as deleted.
    """

    name: str
    schema: StructType
    dated_by: str | None = None
    sorted_by: tuple[str, ...] = ()
    small_days: bool = False
    revised_by: tuple[str, ...] = ()
    void: str = "false"
    view: str | None = None

    @property
    def day_column(self) -> str | None:
        if self.dated_by is None or self.schema[self.dated_by].dataType == DATE:
            return self.dated_by
        return DERIVED_DATE_COLUMN

    @property
    def partition_columns(self) -> list[str]:
        return [self.day_column, LOAD_ID] if self.dated_by else [LOAD_ID]

    @property
    def file_schema(self) -> StructType:
        return StructType(
            [field for field in self.schema if field.name != self.day_column]
        )

    def day(self) -> Column:
        """Return the expression for a row's partition date."""
        return (
            F.col(self.dated_by)
            if self.day_column == self.dated_by
            else utc_date(self.dated_by)
        )

    def days_of(self, df: DataFrame) -> Days:
        """Return the distinct partition dates in ``df``, or None if not partitioned by date."""
        if self.dated_by is None:
            return None
        return collect_distinct_dates(df, self.day())

    def regrouped(self, df: DataFrame) -> DataFrame:
        """Rebalance by partition date to avoid writing one small file per task and day.

        Rebalancing assigns a small day to a single task and splits a large one across many.
        """
        if self.dated_by is None or self.small_days:
            return df
        return df.withColumn("_day", self.day()).hint("rebalance", "_day").drop("_day")


@dataclass(frozen=True)
class Warehouse:
    """A catalog database, created at ``location`` or at the catalog's default location."""

    spark: SparkSession
    database: str
    location: str | None = None

    @classmethod
    def scratch(cls, spark: SparkSession) -> Self:
        """Return a new, empty warehouse in the session's scratch storage."""
        return cls(
            spark, f"candlemill_{uuid4().hex}", new_scratch_path(spark, "warehouse")
        )

    def create(self) -> None:
        location = f" LOCATION {_quote_literal(self.location)}" if self.location else ""
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {_validate_identifier(self.database)}{location}"
        )

    def qualified(self, name: str) -> str:
        return f"{_validate_identifier(self.database)}.{_validate_identifier(name)}"

    def define_view(self, qualified_name: str, query: str) -> None:
        """Create or alter a permanent view. Avoids ``OR REPLACE``, which briefly drops it."""
        command = (
            "ALTER" if self.spark.catalog.tableExists(qualified_name) else "CREATE"
        )
        self.spark.sql(f"{command} VIEW {qualified_name} AS {query}")

    def table(self, layout: Layout) -> "Table":
        return Table(self, layout)


class _Partition(NamedTuple):
    day: date | None
    load_id: str

    def __str__(self) -> str:
        return f"{self.day}/{self.load_id}" if self.day else self.load_id


class Table:
    """A warehouse table. In methods that accept ``days``, None selects all days."""

    def __init__(self, warehouse: Warehouse, layout: Layout):
        self.warehouse = warehouse
        self.spark = warehouse.spark
        self.layout = layout
        self.name = warehouse.qualified(layout.name)
        self.view = warehouse.qualified(layout.view or f"{layout.name}_view")

    def create(self) -> Self:
        """Create the database and the table if they do not exist."""
        if not self.spark.catalog.tableExists(self.name):
            layout = self.layout
            day_ddl = f"{layout.day_column} DATE, " if layout.dated_by else ""
            self.warehouse.create()
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {self.name} ({layout.file_schema.toDDL()})"
                " USING parquet OPTIONS"
                f" (partitionOverwriteMode 'dynamic', maxRecordsPerFile {MAX_ROWS_PER_FILE})"
                f" PARTITIONED BY ({day_ddl}{LOAD_ID} STRING)"
            )
        return self

    def read(self, days: Days = None) -> DataFrame:
        """Read the given days. Other partitions are pruned without being listed or scanned."""
        return self._newest(self.read_partitioned().filter(self._on(days)))

    def matching(self, df: DataFrame, key_cols: Sequence[str], days: Days) -> DataFrame:
        """Return the stored rows for the given days whose key appears in ``df``.

        If the key includes the timestamp, files and row groups outside the time range of ``df``
        are skipped.
        """
        stored_df = self.read_partitioned().filter(self._on(days))
        ts_col = self.layout.dated_by
        if ts_col in key_cols and self.layout.day_column == DERIVED_DATE_COLUMN:
            bounds = df.agg(
                F.unix_micros(F.min(ts_col)), F.unix_micros(F.max(ts_col))
            ).first()
            min_ts, max_ts = (
                F.timestamp_micros(F.lit(bound).cast("long")) for bound in bounds
            )
            stored_df = stored_df.filter(F.col(ts_col).between(min_ts, max_ts))
        return self._newest(
            stored_df.join(df.select(*key_cols).distinct(), list(key_cols), "left_semi")
        )

    def expose(self) -> str:
        """Create a permanent view that excludes superseded rows, and return its name."""
        self._set_properties({_EXPOSED_PROPERTY: "true"})
        self._define_view(self._hidden())
        return self.view

    def read_partitioned(self) -> DataFrame:
        """Read all visible partitions, keeping the partition columns for downstream pruning."""
        df = self.spark.table(self.name)
        hidden = self._hidden()
        if hidden:
            df = df.filter(
                ~F.col(LOAD_ID).isin(hidden) & ~self._partition_name().isin(hidden)
            )
        return df

    def days(self) -> list[date]:
        """Return the sorted dates of all visible partitions, using only catalog metadata."""
        hidden = self._hidden()
        return sorted(
            {
                part.day
                for part in self._partitions()
                if not _partition_matches(part, hidden)
            }
        )

    def last_rewrite(self) -> str | None:
        """Return the label of the last committed rewrite, or None if there is none."""
        return self._properties().get(_LAST_REWRITE_PROPERTY)

    def append(self, df: DataFrame, one_day: bool = False) -> DataFrame:
        """Append ``df``, matching columns by name, and return the new rows as stored.

        Set ``one_day`` when all rows share a partition date to skip the rebalance shuffle.

        Counting the result scans no columns. An ``Observation`` would avoid that count, but in
        Spark 4.1 it leaves the session unable to apply an MLlib model that has a training summary.
        """
        load_id = uuid4().hex
        self._insert(df if one_day else self.layout.regrouped(df), load_id)
        stored_df = self.spark.table(self.name).filter(F.col(LOAD_ID) == load_id)
        return stored_df.select(self.layout.schema.names)

    def append_once(self, df: DataFrame, label: str) -> None:
        """Append ``df`` atomically, skipping the write if the last rewrite had the same label."""
        self.rewrite_once(lambda _: self.layout.regrouped(df), [], label)

    def unstored(
        self, df: DataFrame, key_cols: Sequence[str], days: Days = None
    ) -> DataFrame:
        """Return the rows of ``df`` whose key is not in the table.

        The key must determine the partition date. Only the dates in ``df`` are scanned; pass them
        as ``days`` to avoid an extra pass to collect them.
        """
        if not self._partitions(days):
            return df
        days = self.layout.days_of(df) if days is None else days
        return df.join(
            self.read(days).select(*key_cols).distinct(), list(key_cols), "left_anti"
        )

    def replace(self, df: DataFrame, days: Days = None) -> None:
        """Overwrite the given days with ``df``. Any of them with no rows in ``df`` are emptied."""
        self.rewrite(lambda _: self.layout.regrouped(df), days)

    def upsert(self, df: DataFrame, key_cols: Sequence[str]) -> Days:
        """Upsert ``df``, replacing all stored rows with a matching key and inserting new keys.

        The key must determine the partition date. Rewrites only the dates in ``df`` and returns
        those dates.
        """

        def merge(stored_df: DataFrame) -> DataFrame:
            unmatched_df = stored_df.join(df, list(key_cols), "left_anti")
            return unmatched_df.unionByName(self.layout.regrouped(df))

        with cached(df):
            days = self.layout.days_of(df)
            self.rewrite(merge, days)
        return days

    def rewrite(
        self,
        transform: Callable[[DataFrame], DataFrame],
        days: Days = None,
        label: str | None = "done",
    ) -> None:
        """Atomically replace the rows for the given days with ``transform`` applied to them.

        The result is written without a shuffle, so a transform that shuffles should end with
        ``Layout.regrouped``.

        The label is stored by the same statement that commits the new rows, so a non-idempotent
        transform can check ``last_rewrite`` to avoid being applied twice. Pass None to keep the
        existing label.
        """
        properties = self.finish_rewrite()
        old_partitions = self._partitions(days)
        old_names = [str(part) for part in old_partitions]
        stored_df = self.spark.table(self.name).filter(
            self._on(days) & self._partition_name().isin(old_names)
        )
        version = int(properties.get(_REWRITES_PROPERTY, 0)) + 1
        load_id = f"r{version:012}_{uuid4().hex}"
        self._hide(
            [load_id],
            {_REWRITES_PROPERTY: str(version)},
            _EXPOSED_PROPERTY in properties,
        )
        self._insert(transform(self._newest(stored_df)), load_id)
        self._hide(
            old_names, {_LAST_REWRITE_PROPERTY: label}, _EXPOSED_PROPERTY in properties
        )
        if old_partitions:
            self._drop(old_partitions)
            self._set_properties({_HIDDEN_PROPERTY: ""})

    def rewrite_once(
        self, transform: Callable[[DataFrame], DataFrame], days: Days, label: str
    ):
        """Finish any pending cleanup, then ``rewrite`` unless the last rewrite had this label."""
        if self.finish_rewrite().get(_LAST_REWRITE_PROPERTY) != label:
            self.rewrite(transform, days, label)

    def finish_rewrite(self) -> dict[str, str]:
        """Drop partitions left by an interrupted rewrite and return the table properties."""
        properties = self._properties()
        if hidden := set(properties.get(_HIDDEN_PROPERTY, "").split()):
            if _EXPOSED_PROPERTY in properties:
                self._define_view(hidden)
            self._drop(
                [
                    part
                    for part in self._partitions()
                    if _partition_matches(part, hidden)
                ]
            )
            self._set_properties({_HIDDEN_PROPERTY: ""})
        return properties

    def drop_days(self, days: Collection[date]) -> None:
        """Drop all partitions for the given days without reading them."""
        self._drop(self._partitions(days))

    def merge_loads(
        self, days: Days = None, max_per_day: int = MAX_LOADS_PER_DAY
    ) -> None:
        """Compact each day with more than ``max_per_day`` loads into a single load."""
        load_counts = Counter(part.day for part in self._partitions(days))
        if days_to_compact := [
            day for day, count in load_counts.items() if count > max_per_day
        ]:
            self.rewrite(
                self.layout.regrouped,
                days_to_compact if self.layout.dated_by else None,
                None,
            )

    def _newest(self, df: DataFrame) -> DataFrame:
        """Filter out superseded rows and tombstones, and select the table's schema columns."""
        if self.layout.revised_by:
            df = df.withColumn("_stands", F.expr(self._stands())).filter("_stands")
        return df.select(self.layout.schema.names)

    def _stands(self) -> str:
        key_sql = ", ".join(self.layout.revised_by)
        is_latest = (
            f"{LOAD_ID} = max({LOAD_ID}) OVER (PARTITION BY {key_sql})"
            if key_sql
            else "true"
        )
        return f"{is_latest} AND NOT ({self.layout.void})"

    def _hide(
        self, names: Collection[str], properties: dict, update_view: bool
    ) -> None:
        updates = {key: value for key, value in properties.items() if value is not None}
        self._set_properties({_HIDDEN_PROPERTY: " ".join(names), **updates})
        if update_view:
            self._define_view(names)

    def _define_view(self, hidden: Collection[str]) -> None:
        layout = self.layout
        hidden_sql = ", ".join(map(_quote_literal, ["", *sorted(hidden)]))
        columns = dict.fromkeys([*layout.schema.names, *layout.partition_columns[:-1]])
        self.warehouse.define_view(
            self.view,
            f"SELECT {', '.join(columns)} FROM ("
            f" SELECT *, {self._stands()} AS _stands FROM {self.name}"
            f" WHERE {LOAD_ID} NOT IN ({hidden_sql})"
            f" AND concat_ws('/', {', '.join(layout.partition_columns)}) NOT IN ({hidden_sql})"
            ") WHERE _stands",
        )

    def _insert(self, df: DataFrame, load_id: str) -> None:
        layout = self.layout
        day_cols = [layout.day().alias(layout.day_column)] if layout.dated_by else []
        df = df.select(*layout.file_schema.names, *day_cols)
        if layout.small_days:
            # With size-based partitioning, a single task would write the files for all days.
            df = df.repartition(
                self.spark.sparkContext.defaultParallelism, layout.day_column
            )
        df = df.withColumn(LOAD_ID, F.lit(load_id))
        # The partitions are new, so nothing is overwritten. Dynamic overwrite is used because it
        # stages files per job, which stops a later job from committing a killed job's output.
        sorted_df = df.sortWithinPartitions(
            *layout.partition_columns, *layout.sorted_by
        )
        sorted_df.write.insertInto(self.name, overwrite=True)

    def _drop(self, partitions: Sequence[_Partition]) -> None:
        specs = []
        for part in partitions:
            day_spec = f"{self.layout.day_column} = '{part.day}', " if part.day else ""
            specs.append(
                f"PARTITION ({day_spec}{LOAD_ID} = {_quote_literal(part.load_id)})"
            )
        if specs:
            self.spark.sql(f"ALTER TABLE {self.name} DROP IF EXISTS {', '.join(specs)}")

    def _on(self, days: Days) -> Column:
        if days is None:
            # Spark only computes file sizes for join planning when a partition filter is present.
            return F.col(LOAD_ID).isNotNull()
        if not days:
            return F.lit(False)
        date_literals = ", ".join(f"DATE'{day}'" for day in days)
        return F.expr(f"{self.layout.day_column} IN ({date_literals})")

    def _partition_name(self) -> Column:
        return F.concat_ws("/", *self.layout.partition_columns)

    def _partitions(self, days: Days = None) -> list[_Partition]:
        queries = [f"SHOW PARTITIONS {self.name}"]
        if days is not None and len(days) <= _PER_DAY_LISTING_THRESHOLD:
            day_col = self.layout.day_column
            queries = [
                f"{queries[0]} PARTITION ({day_col} = '{day}')" for day in set(days)
            ]
        partitions = []
        for (spec,) in (
            row for query in queries for row in self.spark.sql(query).collect()
        ):
            values = dict(pair.split("=") for pair in spec.split("/"))
            day = values.get(self.layout.day_column)
            partitions.append(
                _Partition(day and date.fromisoformat(day), values[LOAD_ID])
            )
        return [part for part in partitions if days is None or part.day in days]

    def _hidden(self) -> set[str]:
        """Return the load IDs and partition names that are hidden from readers."""
        return set(self._properties().get(_HIDDEN_PROPERTY, "").split())

    def _properties(self) -> dict[str, str]:
        return dict(self.spark.sql(f"SHOW TBLPROPERTIES {self.name}").collect())

    def _set_properties(self, properties: dict[str, str]) -> None:
        pairs = ", ".join(
            f"'{key}' = {_quote_literal(value)}" for key, value in properties.items()
        )
        self.spark.sql(f"ALTER TABLE {self.name} SET TBLPROPERTIES ({pairs})")


def _partition_matches(partition: _Partition, names: set[str]) -> bool:
    return partition.load_id in names or str(partition) in names


def _validate_identifier(name: str) -> str:
    if not re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", name):
        raise ValueError(f"{name!r} is not a valid database or table name")
    return name


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
