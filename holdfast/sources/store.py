"""A Parquet table store with atomic multi-table commits.

Overwriting Parquet in place leaves a partial table if the job fails. Instead, writes go to new
directories and become visible when a JSON manifest listing them is added under ``_commits``. A run
that fails before committing leaves the previous state intact, and readers keep a consistent
snapshot during writes. The listed directories contain exactly a table's rows, so any Parquet
reader can open them.

Merge targets are hash-partitioned into buckets, and a merge rewrites only the affected buckets.
A store supports one writer job at a time.
"""

import json
import logging
import math
import re
import threading
import time
import uuid
from collections import deque
from collections.abc import Collection, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, least, left, length, lit, pmod, xxhash64
from pyspark.sql.types import StringType, StructType

from holdfast.functions.exact import div
from holdfast.operators.joins import union_all, anti_join_changes
from holdfast.sources.files import Files
from holdfast.sources.scratch import NO_SUCCESS_FILE, materialize, scratch_path
from holdfast.sources.tables import conform_to_schema, small_table

# Merge targets use buckets of about BUCKET_BYTES. If that would give fewer than FEW_BUCKETS,
# buckets may be as small as LEAST_ROWS or LEAST_BYTES.
BUCKET_BYTES = 64 << 20
LEAST_ROWS, LEAST_BYTES = 512, 64 << 10
FEW_BUCKETS, MAX_BUCKETS = 32, 1 << 16

# How long a running job retains directories it wrote and then replaced, for in-flight readers.
GRACE_SECONDS = 3600

_BYTES_PER_CONSECUTIVE_ID = 1 << 10
_PART = "part"
_WRITE_NAME = re.compile("write-[0-9a-f]{32}")

_log = logging.getLogger(__name__)
_registration_lock = threading.Lock()


@dataclass(frozen=True)
class _Table:
    """Table metadata: schema, bucket layout and ``folders`` (relative path to size in bytes)."""

    schema: dict
    folders: Mapping[str, int] = field(default_factory=dict)
    spread_by: Sequence[str] = field(default_factory=list)
    buckets: int = 1
    ignored_characters: int = 0
    row_bytes: int = 8

    @property
    def struct(self) -> StructType:
        return StructType.fromJson(self.schema)

    def bucket(self) -> Column:
        """Return the bucket ID expression.

        Strings are hashed by prefix to co-locate new IDs, which often differ only in their suffix.
        """
        columns = []
        for name in self.spread_by:
            # Equal numbers of different types hash differently.
            column = col(name).cast(data_type := self.struct[name].dataType)
            if isinstance(data_type, StringType):
                suffix_length = least(
                    lit(self.ignored_characters), div(length(column), 2)
                )
                column = left(column, length(column) - suffix_length)
            columns.append(column)
        return pmod(xxhash64(*columns), lit(self.buckets))

    def buckets_for(self, size_bytes: int) -> int:
        """Return the bucket count for a table of ``size_bytes``, always a power of two."""
        bucket_limit = size_bytes // min(LEAST_ROWS * self.row_bytes, LEAST_BYTES)
        target_buckets = max(
            1, min(bucket_limit, FEW_BUCKETS), size_bytes // BUCKET_BYTES
        )
        return min(1 << (target_buckets.bit_length() - 1), MAX_BUCKETS)

    def cut_for(self, size_bytes: int, df: DataFrame) -> "_Table":
        """Compute the bucket layout for ``df``, given its size in bytes.

        The ignored suffix is sized so that IDs sharing a prefix fill a small part of a bucket.
        """
        table = replace(self, row_bytes=1 + size_bytes // max(df.count(), 1))
        buckets = table.buckets_for(size_bytes)
        suffix_length = int(
            math.log10(max(size_bytes // buckets // _BYTES_PER_CONSECUTIVE_ID, 1))
        )
        return replace(table, buckets=buckets, ignored_characters=suffix_length)

    def folders_of(self, partition_values: Iterable[object]) -> list[str]:
        names = {f"{_PART}={value}" for value in partition_values}
        return [folder for folder in self.folders if folder.rpartition("/")[2] in names]

    def folders_near(self, df: DataFrame) -> list[str]:
        if self.buckets == 1:
            return list(self.folders)
        return self.folders_of(
            row[0] for row in df.select(self.bucket()).distinct().collect()
        )


class Snapshot:
    """A store's tables as of one commit, with its SQL ``views`` and key-value ``notes``."""

    def __init__(self, spark: SparkSession, root: str, commit: dict):
        self.spark = spark
        self.root = root
        self.views = dict(commit["views"])
        self.notes = dict(commit["notes"])
        self._tables = {
            name: _Table(**table) for name, table in commit["tables"].items()
        }

    def has(self, name: str) -> bool:
        return name in self._tables

    def names(self) -> list[str]:
        return sorted(self._tables)

    def folders(self, name: str) -> list[str]:
        """List a table's data directories, relative to the root. Every write changes the list."""
        return list(self._table(name).folders)

    def read(self, name: str) -> DataFrame:
        return self._scan(self._table(name), self.folders(name))

    def read_near(self, name: str, df: DataFrame) -> DataFrame:
        """Read only the buckets that ``df`` hashes to. It must have the ``spread_by`` columns."""
        table = self._table(name)
        return self._scan(table, table.folders_near(df))

    def register(self, names: Collection[str] | None = None) -> dict[str, DataFrame]:
        """Register and return temp views for the given tables (default: all) and all SQL views."""
        dataframes = {name: self.read(name) for name in names or self.names()}
        # Temp views are session-scoped, and other threads may be registering them concurrently.
        with _registration_lock:
            for name, df in dataframes.items():
                df.createOrReplaceTempView(f"`{name}`")
            for name, statement in self.views.items():
                dataframes[name] = self.spark.sql(statement)
                dataframes[name].createOrReplaceTempView(name)
        return dataframes

    def forget(self, *names: str) -> None:
        """Drop tables from this snapshot and any resulting commit without deleting their files."""
        for name in names:
            self._tables.pop(name, None)

    def _table(self, name: str) -> _Table:
        if not self.has(name):
            raise KeyError(f"{self.root} holds no table {name}")
        return self._tables[name]

    def _scan(self, table: _Table, folders: Collection[str]) -> DataFrame:
        schema = table.struct
        if not folders:
            return small_table(self.spark, [], schema.toDDL())
        paths = [f"{self.root}/{folder}" for folder in folders]
        df = self.spark.read.schema(schema).parquet(*paths)
        return df if df.columns == schema.names else df.select(*schema.names)


class Transaction(Snapshot):
    """Staged writes that become visible on commit. Each returns its rows, read back from storage.

    Different tables may be written from different threads.
    """

    def replace(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite the table with ``df``, written to a single directory."""
        table = _Table(df.schema.jsonValue())
        return self._swap(name, table, [], self._write_whole(name, df, partition_by))

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append ``df`` as a new directory, creating the table if it is missing."""
        if not self.has(name):
            return self.replace(name, df)
        table = replace(self._tables[name], buckets=1)
        df = conform_to_schema(df, table.struct, name)
        return self._swap(name, table, [], self._write_whole(name, df))

    def merge(
        self,
        name: str,
        df: DataFrame,
        key: Sequence[str],
        removing: DataFrame | None = None,
        spread_by: Sequence[str] | None = None,
    ) -> DataFrame:
        """Upsert ``df`` by ``key``, using null-safe key matching.

        Existing rows with a key in ``removing`` are deleted. The table is created if it is missing
        and bucketed by ``spread_by``, which defaults to the key and must not change between
        versions of a row. It is rebucketed once its buckets reach four times the target size.
        """
        spread_by = list(spread_by or key)
        if not self.has(name):
            return self._create(name, df, spread_by)
        previous = self._tables[name]
        folder = scratch_path(self.spark)
        df = materialize(
            conform_to_schema(df, previous.struct, name), self.spark, folder
        )
        size_bytes = sum(previous.folders.values()) + Files(self.spark, folder).size(
            folder
        )
        table = replace(previous, spread_by=spread_by)
        if table.buckets_for(size_bytes // 2) > table.buckets:
            table = table.cut_for(size_bytes, union_all(self.read(name), df))

        lookup_cols = list(dict.fromkeys([*key, *spread_by]))
        changes = union_all(
            *[src.select(lookup_cols) for src in (df, removing) if src is not None]
        )
        affected = (
            table.folders_near(changes) if table == previous else list(previous.folders)
        )
        unchanged = anti_join_changes(self._scan(table, affected), changes, key)
        self._swap(
            name,
            table,
            affected,
            self._write_spread(name, table, union_all(unchanged, df)),
        )
        return df

    def replace_partitions(
        self, name: str, df: DataFrame, column: str, values: Collection[object]
    ) -> DataFrame:
        """Overwrite the partitions in ``values``, partitioning by a date or numeric ``column``."""
        table = self._tables.get(name) or _Table(df.schema.jsonValue())
        output_df = conform_to_schema(df, table.struct, name).withColumn(
            _PART, col(column)
        )
        new_folders = self._write_parts(name, output_df.hint("rebalance", _PART))
        return self._swap(name, table, table.folders_of(values), new_folders)

    def snapshot(self) -> Snapshot:
        """Return a snapshot of the current state, isolated from this transaction's later writes."""
        return Snapshot(self.spark, self.root, self.as_commit())

    def as_commit(self) -> dict:
        tables = {name: asdict(table) for name, table in dict(self._tables).items()}
        return {"tables": tables, "views": self.views, "notes": self.notes}

    def _create(self, name: str, df: DataFrame, spread_by: list[str]) -> DataFrame:
        """Write a new table unbucketed to measure its size, then bucket it if large enough."""
        df = self.replace(name, df)
        ((initial_folder, size_bytes),) = self._tables[name].folders.items()
        table = replace(self._tables[name], spread_by=spread_by)
        if table.buckets_for(size_bytes) > 1:
            table = self._tables[name] = table.cut_for(size_bytes, df)
        if table.buckets > 1:
            df = self._swap(
                name, table, [initial_folder], self._write_spread(name, table, df)
            )
            Files(self.spark, self.root).remove_own(f"{self.root}/{initial_folder}")
        return df

    def _swap(
        self,
        name: str,
        table: _Table,
        removed: Collection[str],
        added: Mapping[str, int],
    ) -> DataFrame:
        removed = set(removed)
        retained = {
            folder: size
            for folder, size in table.folders.items()
            if folder not in removed
        }
        self._tables[name] = replace(table, folders=retained | added)
        return self._scan(table, added)

    def _write_spread(self, name: str, table: _Table, df: DataFrame) -> dict[str, int]:
        if table.buckets == 1:
            return self._write_whole(name, df.coalesce(1))
        df = df.withColumn(_PART, table.bucket().cast("int"))
        if table.buckets <= FEW_BUCKETS:
            return self._write_parts(name, df.repartitionById(table.buckets, _PART))
        # The rebalance hint yields one file per partition but splits skewed partitions.
        return self._write_parts(name, df.hint("rebalance", _PART))

    def _write_parts(self, name: str, df: DataFrame) -> dict[str, int]:
        folder = self._write(name, df, [_PART])
        files = Files(self.spark, self.root)
        path = f"{self.root}/{folder}"
        partitions = [
            part for part in files.names(path) if part.startswith(f"{_PART}=")
        ]
        return {f"{folder}/{part}": files.size(f"{path}/{part}") for part in partitions}

    def _write_whole(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> dict[str, int]:
        folder = self._write(name, df, partition_by)
        return {folder: Files(self.spark, self.root).size(f"{self.root}/{folder}")}

    def _write(self, name: str, df: DataFrame, partition_by: Sequence[str]) -> str:
        folder = f"{name}/write-{uuid.uuid4().hex}"
        writer = df.write.options(**NO_SUCCESS_FILE).partitionBy(*partition_by)
        writer.parquet(f"{self.root}/{folder}")
        _log.info("wrote %s", folder)
        return folder


class Store:
    """A table store at ``root``. Defaults to a scratch directory deleted on application exit."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = str(root) if root else scratch_path(spark)
        self._files = Files(spark, self.root)
        self._last_seen = 0
        self._own_folders: set[str] = set()
        self._replaced: deque[tuple[float, str]] = deque()

    def snapshot(self) -> Snapshot:
        return Snapshot(self.spark, self.root, self._latest()[1])

    def read(self, name: str) -> DataFrame:
        return self.snapshot().read(name)

    def replace(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite one table in its own transaction and read it back."""
        with self.transaction() as tables:
            return tables.replace(name, df, partition_by)

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Open a transaction that commits if the block exits without an exception.

        Raises ``FileExistsError`` if another job has committed in the meantime.
        """
        version, before = self._latest()
        transaction = Transaction(self.spark, self.root, before)
        yield transaction
        if (after := transaction.as_commit()) != before:
            self._files.create_text(self._commit_path(version + 1), json.dumps(after))
            _log.info(
                "commit %d in %s, with the notes %s",
                version + 1,
                self.root,
                after["notes"],
            )
            self._clear_own_replaced(
                _referenced_folders(before), _referenced_folders(after)
            )

    def unused_folders(self) -> Iterator[str]:
        """Yield replaced or uncommitted directories, safe to delete while no job is running."""
        referenced = _referenced_folders(self._latest()[1])
        referenced_parents = {folder.rpartition("/")[0] for folder in referenced}
        for name in self._files.names(self.root):
            for write_dir in self._files.matching(f"{self.root}/{name}", "write-*"):
                folder = f"{name}/{write_dir}"
                if folder in referenced_parents:
                    partitions = self._files.matching(
                        f"{self.root}/{folder}", f"{_PART}=*"
                    )
                    unreferenced = {
                        f"{folder}/{part}" for part in partitions
                    } - referenced
                    yield from (f"{self.root}/{part}" for part in sorted(unreferenced))
                elif folder not in referenced and _WRITE_NAME.fullmatch(write_dir):
                    yield f"{self.root}/{folder}"

    def _clear_own_replaced(self, before: set[str], after: set[str]) -> None:
        """Delete this run's replaced directories once their grace period expires.

        This bounds storage for long-running streams. Other runs' directories are never deleted.
        """
        now = time.monotonic()
        replaced = self._own_folders - after
        self._own_folders = (self._own_folders - replaced) | (after - before)
        self._replaced.extend((now, folder) for folder in replaced)
        while self._replaced and self._replaced[0][0] + GRACE_SECONDS <= now:
            self._files.remove_own(f"{self.root}/{self._replaced.popleft()[1]}")

    def _commit_path(self, version: int) -> str:
        return f"{self.root}/_commits/{version:012d}.json"

    def _latest(self) -> tuple[int, dict]:
        # Use exponential search: versions are contiguous, and streams create too many to list.
        version, step = self._last_seen, 1
        while step:
            if self._files.exists(self._commit_path(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        self._last_seen = version
        if not version:
            return 0, {"tables": {}, "views": {}, "notes": {}}
        return version, json.loads(self._files.read_text(self._commit_path(version)))


def _referenced_folders(commit: dict) -> set[str]:
    return {
        folder for table in commit["tables"].values() for folder in table["folders"]
    }
