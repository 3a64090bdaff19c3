"""The warehouse: four layers of Parquet tables under one root folder.

``raw`` holds append-only logs, ``staging`` the replaced snapshot,
``processed`` the star schema and ``analytics`` the marts.  Tables are plain
Parquet folders ``<root>/<layer>/<table>`` read with their declared schema, so
several warehouses can live side by side in one session.  ``attach`` also
registers them in the session catalog for ad hoc SQL.

A table's rows lie in a numbered version folder, ``<root>/<layer>/<table>/v000001``.
Replacing a table writes the next version, which becomes current by a marker file
once it is complete: a write that fails half-way leaves the old rows readable, and
a plan that reads the table while it is replaced keeps its files.  Of the versions
that one ``Warehouse`` object wrote, it removes those before the last two; others
stay until someone removes them.  One writer at a time is assumed.

The large tables that grow with time have such versions for every month of sale,
``<root>/<layer>/<table>/sale_month=202512/v000001``.  So a load that touches one
day reads and rewrites one month, and the files of all other months stay as they are.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart import schemas
from salesmart.operators.clean import conform_schema
from salesmart.session import COMPRESSION, empty_frame, hadoop_files


COMPLETE = "_complete-"  # with a version: its marker, beside the folder, so that overwriting the rows by SQL keeps it
COMMENT = "salesmart warehouse table"
KEPT_VERSIONS = 2
SMALL_FILE = 32 << 20  # bytes

MONTH = "sale_month"
#: Tables kept by month: the month of a row, and the columns its files are ordered by.
MONTHLY = {
    "processed.fact_sales": ("date_key DIV 100", ("date_key", "transaction_id")),
    "analytics.product_performance": ("year(summary_date) * 100 + month(summary_date)", ("summary_date", "product_id")),
}
FOLLOWED = "_followed"  # notes of follow_months
CREATED = "_created"  # marks a table kept by month, which may have no month yet


def _folder_name(month: int | None) -> str:
    return f"{MONTH}={month or '__HIVE_DEFAULT_PARTITION__'}"


class Warehouse:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._written: dict[str, list[int]] = defaultdict(list)
        self._borrowed: dict[str, Warehouse] = {}  # tables of a branch that it has not written to yet

    # -- naming -------------------------------------------------------------
    @staticmethod
    def schema_of(table: str):
        return schemas.WAREHOUSE_TABLES[table]

    def _base(self, table: str) -> str:
        if table in self._borrowed:
            return self._borrowed[table]._base(table)
        layer, name = table.split(".", 1)
        return f"{self.root}/{layer}/{name}"

    def _files(self, path: str):
        return hadoop_files(self.spark, path)

    def _months(self, table: str, since: dt.date | None = None) -> dict[str, str]:
        """Folder of each month of a table kept by month, or of those from ``since`` on (without rows that have no date)."""
        fs, base = self._files(self._base(table))
        names = sorted(f.getPath().getName() for f in fs.listStatus(base)) if fs.exists(base) else []
        first = f"{MONTH}={since:%Y%m}" if since else ""
        return {n: f"{self._base(table)}/{n}" for n in names if n.startswith(MONTH) and n >= first and not (since and not n[-1].isdigit())}

    def _versions(self, base: str) -> tuple[list[int], int | None]:
        """(all version numbers in a folder, the newest complete one)."""
        fs, at = self._files(base)
        if not fs.exists(at):
            return [], None
        names = [f.getPath().getName() for f in fs.listStatus(at)]
        found = sorted(int(n[1:]) for n in names if n[0] == "v" and n[1:].isdigit())
        complete = [v for v in found if f"{COMPLETE}{v:06d}" in names]
        if complete:
            return found, complete[-1]
        # files put there by hand are version 0
        return found, 0 if not found and any(n[0] not in "_." for n in names) else None

    def _current(self, base: str) -> str:
        version = self._versions(base)[1]
        return f"{base}/v{version:06d}" if version else base

    def paths(self, table: str, since: dt.date | None = None, months: Iterable[int | None] | None = None) -> list[str]:
        """The folders with the table's current rows, of tables kept by month only those from the month of ``since`` on, or of the given months."""
        if table in MONTHLY:
            chosen = None if months is None else {_folder_name(m) for m in months}
            return [self._current(folder) for name, folder in self._months(table, since).items() if (chosen is None or name in chosen) and self._versions(folder)[1]]
        return [self._current(self._base(table))]

    # -- reading ------------------------------------------------------------
    def exists(self, table: str) -> bool:
        if table in MONTHLY:
            fs, marker = self._files(f"{self._base(table)}/{CREATED}")
            return fs.exists(marker)
        return self._versions(self._base(table))[1] is not None

    def read(self, table: str, since: dt.date | None = None, months: Iterable[int | None] | None = None) -> DataFrame:
        """The table with its declared schema; one that was never created reads as empty.

        Of a table kept by month, ``since`` leaves out the months before that date
        (its rows still have to be filtered), and ``months`` (202512, None: no date)
        all but the ones named.
        """
        schema = schemas.TABLES.get(table)
        if schema is None:
            return self.spark.read.parquet(*self.paths(table))
        paths = self.paths(table, since, months) if self.exists(table) else []
        return self.spark.read.schema(schema).parquet(*paths) if paths else empty_frame(self.spark, schema)

    # -- writing ------------------------------------------------------------
    def _conform(self, table: str, df: DataFrame) -> DataFrame:
        return conform_schema(df, schemas.TABLES[table]) if table in schemas.TABLES else df

    def _own(self, table: str, replaced: Iterable[str] = ()) -> None:
        """Copy a borrowed table before a part of it changes, but for the months that are replaced anyway."""
        if lender := self._borrowed.pop(table, None):
            if table in MONTHLY:
                kept = lender._months(table).keys() - set(replaced)
                self._write_months(table, lender.read(table, months=[int(n[-6:]) if n[-1].isdigit() else None for n in kept]), None)
            elif lender.exists(table):
                self.replace(table, lender.read(table))

    def append(self, table: str, df: DataFrame) -> None:
        self._own(table)
        if table in MONTHLY:
            self._write_months(table, df, None)
        elif self.exists(table):
            self._conform(table, df).write.mode("append").parquet(*self.paths(table), compression=COMPRESSION)
        else:
            self.replace(table, df)

    def replace(self, table: str, df: DataFrame) -> None:
        """Write the new contents beside the old ones and switch over once they are complete."""
        self._borrowed.pop(table, None)
        if table in MONTHLY:
            self._write_months(table, df, self._months(table))
            return
        base = self._base(table)
        version = max(self._versions(base)[0], default=0) + 1
        self._conform(table, df).write.parquet(f"{base}/v{version:06d}", compression=COMPRESSION)
        self._switch(base, version)

    def replace_months(self, table: str, df: DataFrame, months: Iterable[int | None] = ()) -> None:
        """Replace the months that ``df`` has rows of, and those in ``months``, which may end up empty.

        Other months keep their files.  Each month switches over by itself, so after
        a stop in between some are new and some old, and doing it again completes it.
        """
        replaced = [_folder_name(m) for m in months]
        self._own(table, replaced)
        self._write_months(table, df, replaced)

    def remove_old_versions(self, table: str) -> list[str]:
        """Remove the versions before the current one that this object wrote; returns the folders of others, which stay."""
        left = []
        for base in self._months(table).values() if table in MONTHLY else [self._base(table)]:
            found, current = self._versions(base)
            for version in found:
                if version == current:
                    continue
                if version in self._written[base]:
                    self._written[base].remove(version)
                    self._remove_version(base, version)
                else:
                    left.append(f"{base}/v{version:06d}")
        return left

    def _remove_version(self, base: str, version: int) -> None:
        fs, _ = self._files(base)
        for name in (f"{COMPLETE}{version:06d}", f"v{version:06d}"):
            fs.delete(self._files(f"{base}/{name}")[1], True)

    def _many_small_files(self, base: str) -> int | None:
        """How many files would do for a folder's current rows, if it has many more."""
        fs, at = self._files(self._current(base))
        sizes = [f.getLen() for f in fs.listStatus(at) if f.isFile() and f.getLen() and f.getPath().getName()[0] not in "_."]
        needed = -(-sum(sizes) // SMALL_FILE)
        return max(1, sum(sizes) // (4 * SMALL_FILE)) if len(sizes) > 2 * needed else None

    def merge_files(self, table: str) -> None:
        """Write the table, or those of its months, that consist of many small files as few large ones."""
        if table in MONTHLY:
            scattered = [n for n, folder in self._months(table).items() if self._versions(folder)[1] and self._many_small_files(folder)]
            months = [int(n[-6:]) if n[-1].isdigit() else None for n in scattered]
            if months:
                self.replace_months(table, self.read(table, months=months), months)
        elif files := self._many_small_files(self._base(table)):
            self.replace(table, self.read(table).coalesce(files))

    def _month_files(self, table: str) -> dict[str, str]:
        """The current files of each month by name and size; any change of a month's rows changes them."""
        found = {}
        for name, folder in self._months(table).items():
            if self._versions(folder)[1]:
                fs, at = self._files(self._current(folder))
                found[name] = " ".join(sorted(f"{f.getPath().getName()}:{f.getLen()}" for f in fs.listStatus(at)))
        return found

    def follow_months(self, table: str, source: Warehouse, source_table: str, derive: Callable[[DataFrame, list[int | None]], DataFrame]) -> list[int | None]:
        """Derive the months of ``table`` anew whose source has changed; returns them.

        ``derive`` gets the source rows of these months, and the months.  For each month
        a small file notes which source files its present rows come from.  It is written last, so
        months of a run that stopped are derived again, as are months that something else wrote to.
        """
        self._own(table)
        notes = f"{self._base(table)}/{FOLLOWED}"

        def states() -> dict[str, str]:
            given, own = source._month_files(source_table), self._month_files(table)
            return {n: hashlib.sha256(f"{given.get(n)}|{own.get(n)}".encode()).hexdigest() for n in given.keys() | own.keys()}

        fs, at = self._files(notes)
        noted = {f.getPath().getName() for f in fs.listStatus(at)} if fs.exists(at) else set()
        changed = sorted(n for n, state in states().items() if f"{n}.{state}" not in noted)
        months = [int(n[-6:]) if n[-1].isdigit() else None for n in changed]
        if changed:
            stored = self._months(table)
            rows = derive(source.read(source_table, months=months), months)
            self.replace_months(table, rows, [m for n, m in zip(changed, months) if n in stored])
            for n, state in states().items():
                if n in changed:
                    fs.mkdirs(at)
                    fs.createNewFile(self._files(f"{notes}/{n}.{state}")[1])
        return months

    def _switch(self, base: str, version: int) -> None:
        """Make a version current; of those written by this object keep only the last ones."""
        fs, marker = self._files(f"{base}/{COMPLETE}{version:06d}")
        fs.createNewFile(marker)
        own = self._written[base]
        own.append(version)
        while len(own) > KEPT_VERSIONS:
            self._remove_version(base, own.pop(0))

    def _write_months(self, table: str, df: DataFrame, replaced: Iterable[str] | None) -> None:
        """Write all rows in one job, then put each month's files in place; ``None`` adds to what is there."""
        base, (month, order) = self._base(table), MONTHLY[table]
        staged = f"{base}/_staged-{uuid.uuid4().hex[:12]}"
        rows = self._conform(table, df).withColumn(MONTH, F.expr(month))
        # by ranges, so a task writes few months and a busy day is still several files
        rows.repartitionByRange(*order).sortWithinPartitions(MONTH, *order).write.partitionBy(MONTH).parquet(staged, compression=COMPRESSION)
        fs, source = self._files(staged)
        new = {f.getPath().getName() for f in fs.listStatus(source)} - {"_SUCCESS"}
        for name in sorted(new.union(replaced or ())):
            folder = f"{base}/{name}"
            versions, current = self._versions(folder)
            if replaced is None and current:
                for file in fs.listStatus(self._files(f"{staged}/{name}")[1]):
                    self._move(file.getPath(), f"{folder}/v{current:06d}/{file.getPath().getName()}")
                continue
            version = max(versions, default=0) + 1
            target = f"{folder}/v{version:06d}"
            fs.mkdirs(self._files(folder if name in new else target)[1])
            if name in new:
                self._move(self._files(f"{staged}/{name}")[1], target)
            self._switch(folder, version)
        fs.delete(source, True)
        fs.createNewFile(self._files(f"{base}/{CREATED}")[1])

    def _move(self, source, target: str) -> None:
        fs, to = self._files(target)
        if not fs.rename(source, to):
            raise OSError(f"could not move {source.toString()} to {target}")

    def take_in(self, table: str, folder: str) -> None:
        """Move the data files of ``folder`` into the table.

        Doing it again moves only what is left, so a stop in between neither loses
        nor doubles rows.  Folder and table must lie in one file system.
        """
        self._own(table)
        self.create_if_absent(table)
        fs, source = self._files(folder)
        (folder,) = self.paths(table)
        for path in [f.getPath() for f in fs.listStatus(source)]:
            if path.getName().startswith("part-"):
                self._move(path, f"{folder}/{path.getName()}")

    def create_if_absent(self, table: str) -> bool:
        """Create an empty table with its declared schema; True if it was created."""
        if self.exists(table):
            return False
        self.replace(table, empty_frame(self.spark, self.schema_of(table)))
        return True

    def init(self) -> list[str]:
        """Create every absent layer table; existing tables keep columns and rows."""
        return [t for t in schemas.WAREHOUSE_TABLES if self.create_if_absent(t)]

    def copied_to(self, root: str) -> Warehouse:
        """A warehouse below ``root`` with the same tables."""
        other = Warehouse(self.spark, root)
        with ThreadPoolExecutor(max_workers=4) as pool:
            list(pool.map(lambda t: other.replace(t, self.read(t)), [t for t in schemas.TABLES if self.exists(t)]))
        return other

    def branched_to(self, root: str) -> Warehouse:
        """A warehouse below ``root`` that starts with the same tables, and copies one only when a part of it changes.

        Until then it reads the files of this one, which should stay as it is meanwhile.
        Only the returned object knows these tables; ``copied_to`` makes them independent.
        """
        other = Warehouse(self.spark, root)
        other._borrowed = {t: self for t in schemas.TABLES if self.exists(t)}
        return other

    def truncate(self, tables: Iterable[str]) -> None:
        """Empty the tables, keeping their schemas."""
        for t in tables:
            self.replace(t, empty_frame(self.spark, self.schema_of(t)))

    # -- catalog ------------------------------------------------------------
    def attach(self) -> None:
        """Register the layer tables in the session catalog as ``layer.table``.

        The catalog entries are external tables over this warehouse's folders;
        attaching another warehouse re-points them.  Tables kept by month have one more
        column there, ``sale_month``, by which a query can leave out months.  A table of the same name that
        no warehouse registered is left alone, and raises an error.
        """
        catalog = self.spark.catalog
        for layer in schemas.LAYERS:
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {layer}")
        taken = [t for t in schemas.WAREHOUSE_TABLES if catalog.tableExists(t) and (catalog.getTable(t).tableType, catalog.getTable(t).description) != ("EXTERNAL", COMMENT)]
        if taken:
            raise ValueError(f"the catalog has other tables of these names: {', '.join(taken)}")
        for table in schemas.WAREHOUSE_TABLES:
            self._own(table)  # statements may write to it
            self.create_if_absent(table)
            self.spark.sql(f"DROP TABLE IF EXISTS {table}")
            if table in MONTHLY:
                self._attach_months(table)
            else:
                catalog.createTable(table, path=self.paths(table)[0], source="parquet", schema=self.schema_of(table), description=COMMENT)

    def _attach_months(self, table: str) -> None:
        columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in self.schema_of(table).fields)
        self.spark.sql(f"CREATE TABLE {table} ({columns}, {MONTH} INT) USING parquet PARTITIONED BY ({MONTH}) LOCATION '{self._base(table)}' COMMENT '{COMMENT}'")
        parts = [(n.split("=")[1], self._current(folder)) for n, folder in self._months(table).items() if self._versions(folder)[1]]
        if parts:
            self.spark.sql(f"ALTER TABLE {table} ADD " + " ".join(f"PARTITION ({MONTH}={m if m.isdigit() else 'null'}) LOCATION '{path}'" for m, path in parts))

    def sql(self, query: str, params: Mapping[str, Any] | None = None) -> DataFrame:
        """Run parameterised Spark SQL over the attached layers (``:name`` markers)."""
        self.attach()
        return self.spark.sql(query, args=dict(params or {}))

    def execute(self, statement: str, params: Mapping[str, Any] | None = None) -> int | None:
        """Run a statement that is not a query; the number of rows it wrote, or None if it writes none.

        Spark has no public call for that number, so it is taken from the metrics of the finished command.
        """
        done = self.sql(statement, params)._jdf.queryExecution().commandExecuted()
        if done.nodeName() != "CommandResult":
            raise ValueError("the statement is a query; use sql() for its rows")
        plan = done.commandPhysicalPlan()
        if plan.nodeName() == "AdaptiveSparkPlan":  # a statement that shuffles; the command is inside
            plan = plan.executedPlan().plan()
        metrics = plan.metrics()
        return metrics.apply("numOutputRows").value() if metrics.contains("numOutputRows") else None

    def count_files(self, table: str) -> int:
        """Non-empty data files stored for the table, those of superseded versions included."""
        from salesmart.sources.lake import file_sizes

        return file_sizes(self.spark, self._base(table)).count()

    # -- sizes --------------------------------------------------------------
    def stored_bytes(self, tables: Iterable[str] | None = None) -> DataFrame:
        """``layer, size_bytes`` summed over the data files of each table.

        Listing goes through the ``binaryFile`` source without reading file
        contents; hidden (``_``/``.``) and empty files are not counted.
        """
        from salesmart.sources.lake import file_sizes

        frames = []
        for t in tables or schemas.WAREHOUSE_TABLES:
            if not self.exists(t) or not self.paths(t):
                continue
            frames.append(
                file_sizes(self.spark, self.paths(t)).agg(F.sum("size_bytes").alias("size_bytes"))
                .select(F.lit(t).alias("layer"), F.coalesce(F.col("size_bytes"), F.lit(0)).cast("bigint").alias("size_bytes"))
            )
        if not frames:
            return self.spark.createDataFrame([], "layer string, size_bytes bigint")
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f)
        return out


def layer_counts(wh: Warehouse, tables: Iterable[str]) -> DataFrame:
    """``layer, count`` per named table; a table that does not exist counts 0."""
    spark = wh.spark
    frames = []
    for t in tables:
        if wh.exists(t):
            frames.append(wh.read(t).agg(F.count(F.lit(1)).alias("count"))
                          .select(F.lit(t).alias("layer"), F.col("count").cast("bigint")))
        else:
            frames.append(spark.range(1).select(F.lit(t).alias("layer"), F.lit(0).cast("bigint").alias("count")))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def layer_sizes(wh: Warehouse, tables: Iterable[str] | None = None) -> DataFrame:
    """Row count and stored bytes per table."""
    tables = list(tables or schemas.WAREHOUSE_TABLES)
    counts = layer_counts(wh, tables)
    sizes = wh.stored_bytes(tables)
    return counts.join(sizes, "layer", "left").select(
        "layer", "count", F.coalesce(F.col("size_bytes"), F.lit(0)).cast("bigint").alias("size_bytes")
    )
