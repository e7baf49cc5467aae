"""Exact similarity joins on embeddings, without materializing candidate pairs as Spark rows.

Each task compares two blocks of vectors with one matrix product and emits only the matching pairs.
If the indexed side is measured to be small, it is broadcast and the probes are compared without a
shuffle. If only the probes are small, they are broadcast and the index is scanned without a shuffle.
Otherwise a *stripe sweep* is used: probes are partitioned into blocks of bounded size, and each task
streams a stripe (a group of files) of the stored index against its block. This avoids shuffling a
vector once for every block it is compared with.

Probes may have `terms` instead of an `embedding`; see `word_sums`. Their vectors are then never
stored or shuffled, except in a tile join.

If tasks cannot read the stored index directly, a *tile join* splits both sides into blocks and
shuffles each pair of blocks (a tile) to a task. Rows may be assigned `cells` (blocking keys), so that
the tile join compares only rows that share a cell; a skewed cell gets more tiles.

Cells are only an optimization. Bundles (rows grouped by identical vector) may also list their
`clusters` on both sides, in which case every join strategy skips pairs that share no cluster.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cached_property, partial

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, BinaryType, StringType, StructType

from quotematch.operators.blocks import (
    TopScoreTracker,
    VectorBlock,
    top_k_indices,
    round_scores,
)
from quotematch.operators.frames import existing_columns, union_all
from quotematch.operators.skew import (
    sort_into_even_partitions,
    top_per_group,
    with_salt_bucket,
)
from quotematch.operators.stripes import (
    coalesce_batches,
    read_stripe,
    split_into_stripes,
    is_arrow_readable,
)
from quotematch.operators.word_sums import SummedBlock, materialize_embeddings
from quotematch.session import (
    TuningConfig,
    materialize,
    new_scratch_path,
    cpu_partition_count,
)

# A kernel takes an index block and returns a function that searches it for a block of probes.
Search = Callable[[VectorBlock], Iterator[pa.Table]]
Kernel = Callable[[VectorBlock], Search]
# Adds the column `cells`, an array of distinct bigints.
CellRule = Callable[[DataFrame], DataFrame]

_MIN_BLOCK_BYTES = 4 << 20
_ROWS_PER_CELL = 500
_FIELD_BYTES = 16
_DEFAULT_CELL = 0
_TILE_KEY = ("task", "cell", "probe", "indexed")
# Approximate memory used while searching a block, as a multiple of the block's size.
_WORKING_COPIES = 4
# Stripes are streamed rather than fully loaded, so they may be this many times the broadcast limit.
_BROADCASTS_PER_STRIPE = 4
# Each stripe emits its own top matches per probe, so cap the stripe count and let stripes grow instead.
_MAX_STRIPES = 4
# Bundles with more members than this are salted rather than co-located with others of the same vector.
_LARGE_BUNDLE_THRESHOLD = 32
# Groups of more rows than this with identical terms are salted too.
_LARGE_SUM_THRESHOLD = 1024


def choose_cell_count(df: DataFrame) -> int:
    """Return the number of cells to hash fine-grained keys into, so each amortizes a NumPy call."""
    return (
        df.count() // min(_ROWS_PER_CELL, TuningConfig.GROUP_ROWS.of(df.sparkSession))
        + 1
    )


def in_one_cell(df: DataFrame) -> DataFrame:
    return df.withColumn("cells", F.array(F.lit(_DEFAULT_CELL).cast("bigint")))


def cell_for_name(name: Column) -> Column:
    """Hash a name to a cell. The empty name maps to the default cell used by `in_one_cell`."""
    return F.when(name == "", _DEFAULT_CELL).otherwise(F.xxhash64(name))


def with_clusters(bundles: DataFrame, clusters: Column) -> DataFrame:
    """Add `clusters`, an array of distinct ids, so that only bundles sharing a cluster are compared."""
    default_cell = F.lit(_DEFAULT_CELL).cast("bigint").alias("cell")
    return bundles.select(
        default_cell,
        "embedding",
        "members",
        clusters.cast("array<bigint>").alias("clusters"),
    )


def partition_by_vector(df: DataFrame, size: int | None = None) -> DataFrame:
    """Co-locate identical embeddings in partitions of about one block; a hot embedding spans several.

    Pass `size`, the total size of the rows in bytes, to skip measuring their vectors.
    """
    if size is None:
        is_packed = isinstance(df.schema["embedding"].dataType, BinaryType)
        vector_bytes = (
            F.octet_length("embedding") if is_packed else 4 * F.array_size("embedding")
        )
        size = df.agg(F.sum(vector_bytes)).first()[0] or 0
    row_hash = F.xxhash64(*df.drop("embedding").columns)
    keyed_df = df.withColumns({"_vector": F.xxhash64("embedding"), "_row": row_hash})
    return sort_into_even_partitions(keyed_df, "_vector", "_row", size=size).drop(
        "_vector", "_row"
    )


def bundle(df: DataFrame, dimension: int) -> DataFrame:
    """Group adjacent rows with identical vectors into `(cell, embedding, members)`. Requires `cells`."""
    member_schema = df.drop("embedding", "cells").schema.toNullable()
    schema = StructType.fromDDL("cell bigint, embedding binary").add(
        "members", ArrayType(member_schema)
    )

    def bundle_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in VectorBlock.each_of(batches, dimension):
            yield block.bundles()

    return df.mapInArrow(bundle_partition, schema)


def _is_bundled(df: DataFrame) -> bool:
    return "members" in df.columns


def _is_term_encoded(df: DataFrame) -> bool:
    return "embedding" not in df.columns


def _byte_size(df: DataFrame, dimension: int) -> Column:
    """Estimate the in-memory size of each row or bundle in bytes."""

    def add_field_bytes(total: Column, row: Column, fields: StructType) -> Column:
        string_cols = [
            row[field.name]
            for field in fields
            if isinstance(field.dataType, StringType)
        ]
        return (
            total
            + F.octet_length(F.concat_ws("", *string_cols))
            + _FIELD_BYTES * len(fields)
        )

    vector_bytes = F.lit(4 * dimension).cast("bigint")
    if _is_term_encoded(df):
        binary_cols = [
            field.name for field in df.schema if isinstance(field.dataType, BinaryType)
        ]
        vector_bytes = sum(F.octet_length(name).cast("bigint") for name in binary_cols)
    if _is_bundled(df):
        member_schema = df.schema["members"].dataType.elementType
        return F.aggregate(
            "members",
            vector_bytes,
            lambda acc, row: add_field_bytes(acc, row, member_schema),
        )
    payload_df = df.drop("embedding")
    return add_field_bytes(
        vector_bytes, F.struct(*payload_df.columns), payload_df.schema
    )


def _compute_block_grid(
    probes: DataFrame, indexed: DataFrame, dimension: int
) -> DataFrame:
    """Return the number of probe blocks and index blocks for each cell present on both sides."""
    spark = probes.sparkSession

    def measure_cells(bundles: DataFrame, side: str) -> DataFrame:
        # Rows that share a vector use little memory but still cost compute, so each has a minimum size.
        min_size = F.sum(F.size("members")) * dimension
        size = F.greatest(F.sum(_byte_size(bundles, dimension)), min_size)
        return bundles.groupBy("cell").agg(size.cast("double").alias(side))

    cell_sizes = materialize(
        measure_cells(probes, "probe").join(measure_cells(indexed, "indexed"), "cell")
    )

    # Larger blocks mean less replication, so shrink them only enough to keep every core busy.
    total_work = (
        cell_sizes.agg(F.sum(F.col("probe") * F.col("indexed"))).first()[0] or 0
    )
    target_bytes = max(
        math.sqrt(total_work / (2 * cpu_partition_count(spark))), _MIN_BLOCK_BYTES
    )
    block_bytes = min(target_bytes, TuningConfig.BLOCK_BYTES.of(spark))
    return cell_sizes.select(
        "cell",
        F.ceil(F.col("probe") / block_bytes).alias("probe_blocks"),
        F.ceil(F.col("indexed") / block_bytes).alias("indexed_blocks"),
    )


def tile_join(
    probes: DataFrame,
    indexed: DataFrame,
    kernel: Kernel,
    schema: StructType,
    dimension: int,
) -> DataFrame:
    """Run the kernel on each pair of blocks within each cell of two tables of bundles.

    Both inputs must be materialized: bundles recomputed after an executor loss could contain
    different rows and be assigned to different blocks. Kernel output is streamed in batches, so a
    tile may produce far more pairs than fit in a task's memory.
    """
    grid = _compute_block_grid(probes, indexed, dimension)
    num_tasks = cpu_partition_count(probes.sparkSession)
    arrow_schema = to_arrow_schema(schema)

    def assign_tiles(bundles: DataFrame, side: str, other_side: str) -> DataFrame:
        block_id = F.pmod(F.xxhash64(F.col("members")[0]), f"{side}_blocks")
        other_block_id = F.explode(
            F.sequence(F.lit(0), F.col(f"{other_side}_blocks") - 1)
        )
        # Assign tiles round-robin, since hash partitioning a few large tiles would leave tasks idle.
        cell_offset = F.hash(F.col("cell").cast("bigint"))
        tile_index = (
            cell_offset + F.col("probe") * F.col("indexed_blocks") + F.col("indexed")
        )
        return (
            bundles.join(grid, "cell")
            .select("*", block_id.alias(side), other_block_id.alias(other_side))
            .withColumn("task", F.pmod(tile_index, F.lit(num_tasks)).cast("int"))
            .select(*_TILE_KEY, "embedding", F.col("members").alias(f"{side}_members"))
        )

    def extract_block(tile: pa.Table, side: str) -> VectorBlock:
        bundles = pa.table(
            {"embedding": tile["embedding"], "members": tile[f"{side}_members"]}
        )
        return VectorBlock.of(bundles.filter(bundles["members"].is_valid()), dimension)

    def search_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile = pa.Table.from_batches(batches)
        search = kernel(extract_block(tile, "indexed"))
        probe_block = extract_block(tile, "probe")
        del tile
        for matches in search(probe_block):
            yield from matches.cast(arrow_schema).to_batches()

    tiles_df = assign_tiles(probes, "probe", "indexed").unionByName(
        assign_tiles(indexed, "indexed", "probe"), allowMissingColumns=True
    )
    return (
        tiles_df.repartitionById(num_tasks, "task")
        .groupBy(*_TILE_KEY)
        .applyInArrow(search_tile, schema)
    )


def _explode_clusters(bundles: DataFrame) -> DataFrame:
    """If bundles have `clusters`, emit one row per cluster with that cluster as its cell."""
    return (
        bundles.withColumn("cell", F.explode("clusters"))
        if "clusters" in bundles.columns
        else bundles
    )


def _scan_block_bytes(df: DataFrame) -> int:
    return max(TuningConfig.BLOCK_BYTES.of(df.sparkSession) // _WORKING_COPIES, 1)


def _partition_into_blocks(bundles: DataFrame, size: int) -> DataFrame:
    """Repartition `size` bytes of bundles into partitions of at most a block, equally many per core.

    Rows with `terms` are also grouped into `(terms, members)` bundles.
    """
    num_cores = bundles.sparkSession.sparkContext.defaultParallelism
    num_partitions = num_cores * max(
        math.ceil(size / _scan_block_bytes(bundles) / num_cores), 1
    )
    if _is_term_encoded(bundles):
        salted = with_salt_bucket(bundles, ["terms"], _LARGE_SUM_THRESHOLD).repartition(
            num_partitions, "terms", "piece"
        )
        members = F.collect_list(F.struct(*bundles.drop("terms").columns)).alias(
            "members"
        )
        return salted.groupBy("terms", "piece").agg(members).drop("piece")
    salt = F.when(F.size("members") > _LARGE_BUNDLE_THRESHOLD, F.col("members")[0])
    return bundles.repartition(num_partitions, F.xxhash64("embedding", salt))


def _build_probe_blocks(
    probes: pa.Table, dimension: int, word_vectors: Broadcast | None
) -> list[VectorBlock]:
    if word_vectors:
        return SummedBlock.all_of(probes, word_vectors.value)
    return [VectorBlock.of(probes, dimension)]


def _search_blocks(
    search: Search, blocks: Iterable[VectorBlock]
) -> Iterator[pa.RecordBatch]:
    for block in blocks:
        for matches in search(block):
            yield from matches.to_batches()


def _scan_stripe(
    probes: DataFrame,
    stripe: list[str],
    kernel: Kernel,
    schema: StructType,
    dimension: int,
    word_vectors: Broadcast | None,
) -> DataFrame:
    """Run the kernel on every pair of probe and stripe blocks, keeping one of each in memory."""
    block_bytes = _scan_block_bytes(probes)
    to_index_block = partial(VectorBlock.of, dimension=dimension)
    to_probe_blocks = partial(
        _build_probe_blocks, dimension=dimension, word_vectors=word_vectors
    )

    def search_stripe(blocks: list[VectorBlock]) -> Iterator[pa.RecordBatch]:
        # The lookup table that the probes compute per index block must also fit within the block size.
        size = block_bytes * dimension // max(blocks[0].shared_cells, dimension)
        for search in map(
            kernel, map(to_index_block, coalesce_batches(read_stripe(stripe), size))
        ):
            pa.default_memory_pool().release_unused()
            yield from _search_blocks(search, blocks)
            del search

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Allow 25% headroom so that a slightly oversized partition does not read the stripe twice.
        for matches in map(
            search_stripe,
            map(
                to_probe_blocks,
                coalesce_batches(batches, block_bytes + block_bytes // 4),
            ),
        ):
            yield from matches
        pa.default_memory_pool().release_unused()

    return probes.mapInArrow(search_partition, schema)


class VectorIndex:
    """A reusable search index over rows with an `embedding` or over materialized bundles.

    For fixed-width rows of known count, pass `max_rows` to skip measuring the table. Set
    `all_in_common` if `cells` also assigns every row to the default cell. Only that cell is then
    broadcast or swept, and the other cells are used only by tile joins.
    """

    def __init__(
        self,
        rows: DataFrame,
        dimension: int,
        cells: CellRule = in_one_cell,
        max_rows: int | None = None,
        all_in_common: bool = False,
    ):
        self.rows = rows
        self.dimension = dimension
        self._cells = cells
        self._max_rows = max_rows
        self._all_in_common = all_in_common or cells is in_one_cell
        self._folder = new_scratch_path(rows.sparkSession, "index")
        self._prepared: Broadcast | DataFrame | None = None

    def prepare(self) -> Broadcast | DataFrame:
        """Return the rows as bundles, broadcast if within the size limit and materialized otherwise."""
        if self._prepared is None:
            size = self._size(self.rows, self._max_rows)
            df, can_broadcast = self.rows, self._fits(size)
            if not can_broadcast and not _is_bundled(df):
                cells = in_one_cell if self.is_swept else self._cells
                df = materialize(
                    bundle(partition_by_vector(cells(df), size), self.dimension),
                    within=self._folder,
                )
                default_cell_df = df.where(F.col("cell") == _DEFAULT_CELL)
                if self._all_in_common and self._fits(self._size(default_cell_df)):
                    df, can_broadcast = default_cell_df, True
            self._prepared = self._broadcast(df) if can_broadcast else df
        return self._prepared

    def _size(self, df: DataFrame, max_rows: int | None = None) -> int:
        if max_rows is None:
            return df.agg(F.sum(_byte_size(df, self.dimension))).first()[0] or 0
        return max_rows * (_FIELD_BYTES * len(df.columns) + 4 * self.dimension)

    def _fits(self, size: int) -> bool:
        """Whether to broadcast `size` bytes. Each worker holds a full copy, so above a block prefer a sweep."""
        if size > TuningConfig.BROADCAST_BYTES.of(self.rows.sparkSession):
            return False
        return size <= _scan_block_bytes(self.rows) or not self.is_swept

    @cached_property
    def _stripe_bytes(self) -> int:
        return _BROADCASTS_PER_STRIPE * TuningConfig.BROADCAST_BYTES.of(
            self.rows.sparkSession
        )

    @cached_property
    def is_swept(self) -> bool:
        """Whether the index uses a stripe sweep rather than a tile join when it is not broadcast."""
        is_allowed = self._all_in_common and self._stripe_bytes > 0
        return is_allowed and is_arrow_readable(self.rows.sparkSession, self._folder)

    @cached_property
    def _stripes(self) -> list[list[str]]:
        index_df = self.prepare()
        size = self._size(index_df)
        if _is_bundled(self.rows):
            # Caller-supplied bundles may not be backed by plain files, and may repeat a vector once per load.
            order = (
                *existing_columns(index_df, "clusters"),
                F.xxhash64("embedding"),
                F.xxhash64(F.col("members")[0]),
            )
            index_df = materialize(
                sort_into_even_partitions(index_df, *order, size=size),
                within=self._folder,
            )
        num_stripes = math.ceil(size / self._stripe_bytes)
        return split_into_stripes(index_df, min(max(num_stripes, 1), _MAX_STRIPES))

    def _broadcast(self, df: DataFrame) -> Broadcast:
        if _is_bundled(df):
            bundles = df.toArrow()
        else:
            bundles = VectorBlock.of(
                in_one_cell(df).toArrow(), self.dimension
            ).bundles()
        return df.sparkSession.sparkContext.broadcast(bundles)

    def search(
        self,
        probes: DataFrame,
        kernel: Kernel,
        schema: StructType,
        cells: CellRule = in_one_cell,
        bundle_cell: Column | None = None,
        word_vectors: Broadcast | None = None,
    ) -> DataFrame:
        """Return the kernel's matches for `probes`: rows with an `embedding`, or materialized bundles.

        The search is fastest when probes with identical vectors are adjacent. `bundle_cell` reassigns
        each probe bundle to a cell computed from all of its `members`. Rows with `terms` require the
        `word_vectors` that those terms reference.
        """
        indexed = self.prepare()
        dimension = self.dimension
        if _is_term_encoded(probes):
            if isinstance(indexed, Broadcast) or self.is_swept:
                return self._search_sums(probes, kernel, schema, word_vectors)
            probes = materialize_embeddings(probes, word_vectors)
        if isinstance(indexed, DataFrame):
            cells = in_one_cell if self.is_swept else cells
            if not _is_bundled(probes):
                cell = F.col("cell") if bundle_cell is None else bundle_cell
                probes = materialize(
                    bundle(cells(probes), dimension).withColumn("cell", cell)
                )
            if self._all_in_common and cells is in_one_cell:
                size = self._size(probes)
                if self._fits(size):
                    return self._scan(self._broadcast(probes), kernel, schema)
                if self.is_swept:
                    return self._sweep_stripes(
                        _partition_into_blocks(probes, size), kernel, schema
                    )
            return tile_join(
                _explode_clusters(probes),
                _explode_clusters(indexed),
                kernel,
                schema,
                dimension,
            )

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            search = None
            for block in VectorBlock.each_of(batches, dimension):
                search = search or kernel(VectorBlock.of(indexed.value, dimension))
                for matches in search(block):
                    yield from matches.to_batches()

        return probes.mapInArrow(search_partition, schema)

    def _search_sums(
        self,
        probes: DataFrame,
        kernel: Kernel,
        schema: StructType,
        word_vectors: Broadcast,
    ) -> DataFrame:
        """Search a broadcast or swept index with term-encoded probes."""
        indexed = self.prepare()
        dimension = self.dimension
        if isinstance(indexed, DataFrame):
            probes = materialize(probes)
            size = self._size(probes)
            # Use a stricter limit: every scan task prepares all probes, and many narrow rows fit in a block.
            if self._fits(size * _WORKING_COPIES):
                broadcast_probes = probes.sparkSession.sparkContext.broadcast(
                    probes.toArrow().sort_by("terms")
                )
                return self._scan(broadcast_probes, kernel, schema, word_vectors)
            return self._sweep_stripes(
                _partition_into_blocks(probes, size), kernel, schema, word_vectors
            )
        batch_bytes = _scan_block_bytes(probes) // _WORKING_COPIES

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            search = None
            for rows in coalesce_batches(batches, batch_bytes):
                search = search or kernel(VectorBlock.of(indexed.value, dimension))
                yield from _search_blocks(
                    search, _build_probe_blocks(rows, dimension, word_vectors)
                )

        return probes.mapInArrow(search_partition, schema)

    def _sweep_stripes(
        self,
        blocks: DataFrame,
        kernel: Kernel,
        schema: StructType,
        word_vectors: Broadcast | None = None,
    ) -> DataFrame:
        return union_all(
            *(
                _scan_stripe(
                    blocks, files, kernel, schema, self.dimension, word_vectors
                )
                for files in self._stripes
            )
        )

    def _scan(
        self,
        probes: Broadcast,
        kernel: Kernel,
        schema: StructType,
        word_vectors: Broadcast | None = None,
    ) -> DataFrame:
        """Compare the broadcast probes with each batch of the stored index, without shuffling it."""
        dimension = self.dimension

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            blocks = _build_probe_blocks(probes.value, dimension, word_vectors)
            for indexed in VectorBlock.each_of(batches, dimension):
                yield from _search_blocks(kernel(indexed), blocks)

        default_cell_df = self.prepare().where(
            (F.col("cell") == _DEFAULT_CELL) & F.lit(len(probes.value) > 0)
        )
        return default_cell_df.mapInArrow(search_partition, schema)

    def merge_ranks(
        self,
        matches: DataFrame,
        probe_key: Column | str,
        order: Sequence[Column | str],
        limit: int | None,
    ) -> DataFrame:
        """Merge per-tile `match_rank` values into a global rank. A broadcast index already ranks globally."""
        if isinstance(self.prepare(), Broadcast) or limit is None:
            return matches
        return top_per_group(matches, [probe_key], order, limit)

    def nearest(
        self,
        probes: DataFrame,
        probe_key: Column | str,
        limit: int,
        keep_vectors: bool = False,
        word_vectors: Broadcast | None = None,
    ) -> DataFrame:
        """Join each probe row to its `limit` nearest neighbours in the index.

        Adds the index's first column (its id, also the tie-breaker), `vector_similarity` and
        `match_rank`. `probe_key` identifies a probe. Rows without a usable vector are excluded.
        """
        id_field = self.rows.schema[0]
        match_ddl = f"{id_field.name} {id_field.dataType.simpleString()}, "
        match_ddl += (
            "vector_similarity double, match_rank int"
            + ", embedding binary" * keep_vectors
        )
        passthrough_schema = probes.drop(
            "terms" if _is_term_encoded(probes) else "embedding"
        ).schema.toNullable()
        schema = StructType([*passthrough_schema, *StructType.fromDDL(match_ddl)])
        column_names = schema.names

        def kernel(indexed: VectorBlock) -> Search:
            indexed = indexed.with_vectors()
            indexed = indexed.lowest_copies([], id_field.name, limit)
            ids = indexed.rows[id_field.name].to_numpy()

            def search(block: VectorBlock) -> Iterator[pa.Table]:
                block = block.with_vectors()
                top_scores = block.state(
                    partial(TopScoreTracker, len(block.rows), limit)
                )
                for probe_idx, match_idx, _ in block.near_pairs(
                    indexed, top_scores.bars, limit
                ):
                    cosine = round_scores(block.cosines(probe_idx, indexed, match_idx))
                    top_k, rank = top_k_indices(
                        probe_idx, cosine, ids[match_idx], limit
                    )
                    is_admitted = top_scores.admit(
                        probe_idx[top_k], rank, cosine[top_k]
                    )
                    top_k = top_k[is_admitted]
                    rank = rank[is_admitted]
                    columns = [
                        *block.rows.take(probe_idx[top_k]).columns,
                        ids[match_idx[top_k]],
                        cosine[top_k],
                    ]
                    vectors = (
                        [block.packed_vectors(probe_idx[top_k])] if keep_vectors else []
                    )
                    yield pa.table([*columns, rank, *vectors], column_names)

            return search

        matches = self.search(probes, kernel, schema, word_vectors=word_vectors)
        return self.merge_ranks(
            matches, probe_key, [F.desc("vector_similarity"), id_field.name], limit
        )
