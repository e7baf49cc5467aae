"""A directory of Parquet tables with atomic multi-table commits.

Each job run writes to new partitions, `<root>/<table>/run=<id>.<mode>`, and commits by creating
the next numbered file in the commit log, `<root>/_runs`, which lists each table's current partitions.
A job that fails before committing has no visible effect and is safe to rerun. Table data is never
overwritten or deleted, and runs are found without directory listings, however many there are.
Concurrent jobs are safe only if they use every table they share in append-only fashion.
"""

import json
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotematch.operators.skew import prefilter_by_keys
from quotematch.schemas import Table
from quotematch.session import TuningConfig, run_concurrently
from quotematch.sources.filesystem import HadoopPath
from quotematch.sources.tables import conform_to_schema, create_literal_df

# Number of writes compacted into one. Each must contain the same number of original writes.
_MERGE_FAN_IN = 8
# For a table up to 1/N of the broadcast limit, a shuffle is cheaper than the extra jobs needed to avoid it.
_SMALL_PART_THRESHOLD = 64


class Transaction:
    """The staged writes of one job. Each write method returns its rows, read back from storage.

    Metadata added to `notes` is committed atomically with the writes; see `Store.note`.
    """

    def __init__(self, store: "Store", run_id: str):
        self._store = store
        self._run_id = run_id
        self._written: list[tuple[Table, str]] = []
        self.notes: dict[str, str | int] = {}

    def append(self, table: Table, df: DataFrame) -> DataFrame:
        return self._write(table, df, "append")

    def append_all(self, tables: Mapping[Table, DataFrame]) -> dict[Table, DataFrame]:
        """Append to multiple tables concurrently."""
        actions = [partial(self.append, table, df) for table, df in tables.items()]
        return dict(
            zip(tables, run_concurrently(self._store.spark, *actions), strict=True)
        )

    def upsert(self, table: Table, df: DataFrame) -> DataFrame:
        """Upsert `df`, replacing all earlier rows with the same `table.key`."""
        return self._write(table, df, "upsert")

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        """Replace the table's entire contents with `df`."""
        return self._write(table, df, "replace")

    def _write(self, table: Table, df: DataFrame, mode: str) -> DataFrame:
        partition_path = f"{self._store.root}/{table.name}/run={self._run_id}.{mode}"
        conform_to_schema(df, table).write.parquet(partition_path)
        self._written.append((table, f"{self._run_id}.{mode}"))
        return self._store.spark.read.schema(table.ddl).parquet(partition_path)


class Store:
    """A transactional store for the tables under `root`.

    `seed_data` provides a table's initial rows, such as an external catalog. They are
    read in place rather than copied, and are never modified.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        seed_data: Mapping[Table, DataFrame] | None = None,
    ):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._opening = dict(seed_data or {})
        self._opening_names: dict[Table, str] = {}
        self._version = 0
        self._changed: set[Table] = set()

    @contextmanager
    def run(self, label: str, merging: Sequence[str] = ()) -> Iterator[Transaction]:
        """Open a transaction and commit its writes atomically unless the block raises.

        `label` describes the run and becomes part of its partition names. For a single-table
        compaction, `merging` lists the earlier writes that this run replaces.
        """
        txn = Transaction(
            self, f"{self._latest()['version'] + 1:09d}-{uuid.uuid4().hex[:12]}-{label}"
        )
        yield txn
        while True:
            snapshot = self._latest()
            snapshot["version"] += 1
            snapshot["notes"] |= txn.notes
            for table, write_id in txn._written:
                write_counts = (
                    {}
                    if write_id.endswith(".replace")
                    else snapshot["tables"].get(table.name, {})
                )
                write_counts[write_id] = sum(map(write_counts.pop, merging)) or 1
                snapshot["tables"][table.name] = write_counts
                self._changed.add(table)
            commit_file = self._record(snapshot["version"])
            if commit_file.publish(json.dumps(snapshot).encode()):
                return
            if not commit_file.exists():
                raise OSError(f"Cannot create {commit_file.uri}")

    def note(self, key: str) -> str | int | None:
        """Return the latest committed metadata value for `key`, or None if it is unset."""
        return self._latest()["notes"].get(key)

    def writes(self, table: Table) -> list[str]:
        """Return the ids of the committed writes that make up the table, oldest first."""
        return list(self._latest()["tables"].get(table.name, ()))

    def parts(self, table: Table) -> list[str]:
        """Return ids for all parts of the table. They are stable while the table is unchanged.

        These are a checksum of any seed data, computed once and cached, followed by the table's `writes`.
        """
        if table not in self._opening:
            return self.writes(table)
        if table not in self._opening_names:
            hashes_df = conform_to_schema(self._opening[table], table).select(
                F.xxhash64("*").alias("hash")
            )
            checksum = hashes_df.agg(F.sum(F.col("hash").cast("decimal(20)"))).first()[
                0
            ]
            self._opening_names[table] = f"opening {checksum}"
        return [self._opening_names[table], *self.writes(table)]

    def read_beyond(self, table: Table, processed_parts: Sequence[str]) -> DataFrame:
        """Read incrementally, skipping `processed_parts`. Rows compacted since then are returned again."""
        processed_runs = [
            "" if part == self._opening_names.get(table) else part
            for part in processed_parts
        ]
        return (
            self.read_with_run(table)
            .where(~F.col("run").isin(processed_runs))
            .drop("run")
        )

    def create(self, *tables: Table) -> None:
        """Create each table that has no writes yet as an empty table with its schema."""
        missing_tables = [table for table in tables if not self.writes(table)]
        if missing_tables:
            with self.run("create") as txn:
                txn.append_all(
                    {table: self.read(table).limit(0) for table in missing_tables}
                )

    def read(self, table: Table) -> DataFrame:
        """Return a snapshot of the table, unaffected by later runs. Empty if never written."""
        return self.read_with_run(table).drop("run")

    def read_with_run(self, table: Table) -> DataFrame:
        """Like `read`, plus a `run` column with each row's write id (an empty string for seed rows)."""
        write_ids = self.writes(table)
        return self._newest(table, self._all_versions(table, write_ids), write_ids)

    def read_for(
        self, table: Table, keys_df: DataFrame, join_keys: Sequence[str]
    ) -> DataFrame:
        """Return a superset of the table's rows that match `keys_df` on `join_keys`.

        When `keys_df` is small, a large table is only scanned, so a batch does not shuffle the full history.
        """
        if not self.is_large(table):
            return self.read(table)
        write_ids = self.writes(table)
        filtered_df = prefilter_by_keys(
            self._all_versions(table, write_ids),
            conform_to_schema(keys_df, table),
            join_keys,
        )
        return self._newest(table, filtered_df, write_ids, are_few=True).drop("run")

    def is_large(self, table: Table) -> bool:
        """Return whether the table's written data is large enough that a shuffle is worth avoiding."""
        partition_paths = (
            f"{self.root}/{table.name}/run={write_id}"
            for write_id in self.writes(table)
        )
        total_bytes = sum(
            HadoopPath(self.spark, path).total_bytes() for path in partition_paths
        )
        return (
            total_bytes
            > TuningConfig.BROADCAST_BYTES.of(self.spark) // _SMALL_PART_THRESHOLD
        )

    def compact(self, table: Table) -> None:
        """Rewrite the table as a single write, so that reading it takes only one scan."""
        with self.run("compact") as txn:
            txn.replace(table, self.read(table))

    def merge_recent_writes(self) -> None:
        """Compact recent writes to tables modified through this instance, once enough have accumulated.

        When called after every small run, this tiered compaction keeps n runs in O(log n) partitions
        and rewrites each row O(log n) times.
        """
        while self._changed:
            table = self._changed.pop()
            write_counts = self._latest()["tables"][table.name]
            recent_ids = list(write_counts)[-_MERGE_FAN_IN:]
            modes_and_counts = {
                (write_id.rpartition(".")[2], write_counts[write_id])
                for write_id in recent_ids
            }
            if len(recent_ids) == _MERGE_FAN_IN and len(modes_and_counts) == 1:
                merged_df = self._newest(
                    table, self._scan(table, recent_ids), recent_ids
                )
                with self.run("merge", merging=recent_ids) as txn:
                    txn._write(table, merged_df, modes_and_counts.pop()[0])

    def _record(self, version: int) -> HadoopPath:
        return HadoopPath(self.spark, f"{self.root}/_runs/{version:09d}.json")

    def _latest(self) -> dict:
        """Return the latest commit, found by exponential search from the last known version.

        For each table, the commit maps write ids to the number of original writes they contain.
        """
        version, step = self._version, 1
        while step:
            if self._record(version + step).exists():
                version, step = version + step, 2 * step
            else:
                step //= 2
        self._version = version
        if not version:
            return {"version": 0, "tables": {}, "notes": {}}
        return json.loads(self._record(version).read_bytes())

    def _all_versions(self, table: Table, write_ids: list[str]) -> DataFrame:
        if table in self._opening and not (
            write_ids and write_ids[0].endswith(".replace")
        ):
            seed_df = conform_to_schema(self._opening[table], table).withColumn(
                "run", F.lit("")
            )
        else:
            seed_df = create_literal_df(self.spark, [], f"{table.ddl}, run string")
        return (
            seed_df.unionByName(self._scan(table, write_ids)) if write_ids else seed_df
        )

    def _newest(
        self, table: Table, df: DataFrame, write_ids: list[str], are_few: bool = False
    ) -> DataFrame:
        """Drop rows superseded by a later upsert of the same key among `write_ids`."""
        upsert_ids = [
            write_id for write_id in write_ids if write_id.endswith(".upsert")
        ]
        if not upsert_ids:
            return df
        upserts_df = self._scan(table, upsert_ids)
        if are_few:
            upserts_df = prefilter_by_keys(upserts_df, df, table.key)
        latest_df = upserts_df.groupBy(*table.key).agg(F.max("run").alias("latest_run"))
        key_conditions = [
            df[column].eqNullSafe(latest_df[column]) for column in table.key
        ]
        return df.join(
            latest_df, [*key_conditions, df.run < latest_df.latest_run], "left_anti"
        )

    def _scan(self, table: Table, write_ids: list[str]) -> DataFrame:
        table_path = f"{self.root}/{table.name}"
        reader = self.spark.read.schema(f"{table.ddl}, run string").option(
            "basePath", table_path
        )
        return reader.parquet(
            *(f"{table_path}/run={write_id}" for write_id in write_ids)
        )
