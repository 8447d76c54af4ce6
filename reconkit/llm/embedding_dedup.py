"""Embedding near-dedup: exact cosine links by tiled comparison in PCA order.

Copies of a vector become one node. Nodes are turned into the basis of the
corpus' principal components, where the leading dimensions hold most of every
product. They are sorted by those dimensions and cut into blocks, and two blocks
are only compared if their ranges lie close enough. A comparison adds up
products from the leading dimensions on. The lengths of what is left of two
vectors bound the rest of their product, so rows and columns without any pair
that can still reach the threshold drop out of the tile early.

No pair of vectors ever leaves a tile: a tile gives the number of links and the
smallest linked node for each of its vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reconkit.llm.components import connected_components
from reconkit.llm.staging import bound_batches, staged
from reconkit.llm.vectors import binary_matrix, binary_rows, complete_vectors

BLOCK = 2048
"""Vectors in a block at most."""
STRIP = 512
"""Rows of a tile that are multiplied at once."""
BOX = 8
"""Leading dimensions whose ranges are kept for each block."""
SALTS = 16
_SLACK = 1e-9
"""More than the rounding error of a product of unit vectors."""


def unit_vectors(vectors: np.ndarray) -> np.ndarray:
    """Vectors of length 1; scaled by their largest component first, so that squares neither vanish nor overflow."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt((vectors ** 2).sum(axis=1, keepdims=True))


def _by_length(batch: pa.RecordBatch, column: str) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers and unit vectors, for each number of components."""
    sizes = np.diff(batch.column(column).offsets.to_numpy())
    for size in np.unique(sizes):
        rows, vectors = complete_vectors(batch.column(column), int(size))
        yield rows, unit_vectors(vectors)


def _moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for _, vectors in _by_length(batch, "_vector"):
            totals[vectors.shape[1]] = totals.get(vectors.shape[1], 0) + vectors.T @ vectors
    for size, total in totals.items():
        yield pa.RecordBatch.from_arrays([pa.array(np.full(total.size, size)), pa.array(np.arange(total.size)), pa.array(total.ravel())],
                                         ["size", "cell", "total"])


def principal_axes(nodes: DataFrame) -> dict[int, np.ndarray]:
    """For each number of components, the axes of largest second moment first, over all vectors."""
    cells = nodes.select("_vector").mapInArrow(_moments, "size long, cell long, total double")
    moments: dict[int, np.ndarray] = {}
    for r in cells.groupBy("size", "cell").agg(F.sum("total").alias("total")).collect():
        moments.setdefault(r["size"], np.zeros((r["size"], r["size"]))).flat[r["cell"]] = r["total"]
    return {size: np.linalg.eigh(m)[1][:, ::-1] for size, m in moments.items()}


def _leading(vectors: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """The first coordinates in the basis of ``axes``; missing ones are 0."""
    found = vectors @ axes[:, :BOX]
    return np.pad(found, ((0, 0), (0, BOX - found.shape[1])))


def _placed(axes: dict[int, np.ndarray], reach: float):
    """Unit vectors with a place: their leading coordinates in steps of ``reach``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, vectors in _by_length(batch, "_vector"):
                place = np.floor(_leading(vectors, axes[vectors.shape[1]])[:, :3] / reach).astype(np.int32)
                taken = batch.take(pa.array(rows))
                yield pa.RecordBatch.from_arrays(
                    [taken.column("_group"), pa.array(np.full(len(rows), vectors.shape[1], np.int32)), *map(pa.array, place.T),
                     taken.column("node"), taken.column("copies"), binary_rows(vectors)],
                    ["_group", "size", "p0", "p1", "p2", "node", "copies", "unit"])
    return run


def _packed(axes: dict[int, np.ndarray]):
    """Blocks of consecutive rows of one group and size."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            if not len(batch):
                continue
            group = batch.column("_group").dictionary_encode().indices.to_numpy()
            size = batch.column("size").to_numpy()
            changes = np.flatnonzero((np.diff(group) != 0) | (np.diff(size) != 0)) + 1
            bounds = [0, *changes.tolist(), len(batch)]
            for start, end in zip(bounds, bounds[1:], strict=False):
                for at in range(start, end, BLOCK):
                    part = batch.slice(at, min(BLOCK, end - at))
                    units = binary_matrix(part.column("unit"), np.float64)
                    leading = _leading(units, axes[units.shape[1]])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([block]), part.column("_group").slice(0, 1), part.column("size").slice(0, 1),
                         pa.array([leading.min(axis=0).tolist()], pa.list_(pa.float64())),
                         pa.array([leading.max(axis=0).tolist()], pa.list_(pa.float64())),
                         pa.array([part.column("node").to_numpy().tobytes()], pa.binary()),
                         pa.array([part.column("copies").to_numpy().tobytes()], pa.binary()), pa.array([units.tobytes()], pa.binary())],
                        ["block", "_group", "size", "low", "high", "nodes", "copies", "units"])
                    block += 1
    return run


def linked_rows(x: np.ndarray, y: np.ndarray, axes: np.ndarray, threshold: float) -> np.ndarray:
    """Which unit vectors of ``x`` have a cosine of ``threshold`` or more with which of ``y``."""
    size = x.shape[1]
    rows, columns = np.arange(len(x)), np.arange(len(y))
    left, right, products, done = x @ axes, y @ axes, 0.0, 0
    for end in sorted({-(-size // 4), -(-size // 2), size}):
        products = products + left[rows, done:end] @ right[columns, done:end].T
        rest = [np.sqrt((side[:, end:] ** 2).sum(axis=1)) for side in (left[rows], right[columns])]
        possible = products + np.outer(*rest) >= threshold - _SLACK
        keep_rows, keep_columns = possible.any(axis=1), possible.any(axis=0)
        rows, columns, products, done = rows[keep_rows], columns[keep_columns], products[np.ix_(keep_rows, keep_columns)], end
        if not len(rows):
            break
    found = np.zeros((len(x), len(y)), bool)
    if len(rows):
        close = products >= threshold
        # Decide pairs at the very threshold by the vectors as given, whatever the basis.
        for i, j in zip(*np.nonzero(np.abs(products - threshold) <= _SLACK), strict=True):
            close[i, j] = (x[rows[i]] * y[columns[j]]).sum() >= threshold
        found[np.ix_(rows, columns)] = close
    return found


def least_reachable(linked: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For the nodes ``left`` (rows) and ``right`` (columns), the smallest node that links within the tile reach."""
    left_least, right_least = left.copy(), right.copy()
    open_rows = linked.any(axis=1)
    while open_rows.any():
        new = np.array([open_rows.argmax()])
        rows, columns = np.zeros(len(left), bool), np.zeros(len(right), bool)
        while len(new):
            rows[new] = True
            reached = np.flatnonzero(linked[new].any(axis=0) & ~columns)
            columns[reached] = True
            new = np.flatnonzero(linked[:, reached].any(axis=1) & ~rows)
        least = min(left[rows].min(), right[columns].min())
        left_least[rows], right_least[columns] = least, least
        open_rows &= ~rows
    return left_least, right_least


def _compared(axes: dict[int, np.ndarray], threshold: float):
    """Links of each pair of blocks, as sums for their nodes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                a, b, size = (batch.column(c)[row].as_py() for c in ("a", "b", "size"))
                read = lambda name, kind, row=row: np.frombuffer(batch.column(name)[row].as_buffer(), kind)
                x, y = (read(name, np.float64).reshape(-1, size) for name in ("a_units", "b_units"))
                left, right = read("a_nodes", np.int64), read("b_nodes", np.int64)
                linked = np.concatenate([linked_rows(x[at:at + STRIP], y, axes[size], threshold) for at in range(0, len(x), STRIP)])
                if a == b:
                    np.fill_diagonal(linked, False)
                if not linked.any():
                    continue
                least = least_reachable(linked, left, right)
                counts = [sum_linked(linked, read("b_copies", np.int64)), sum_linked(linked.T, read("a_copies", np.int64))]
                for nodes, n, to in list(zip((left, right), counts, least, strict=True))[:1 if a == b else 2]:
                    used = n > 0
                    yield pa.RecordBatch.from_arrays([pa.array(nodes[used]), pa.array(n[used]), pa.array(to[used])], ["node", "n", "least"])
    return run


def sum_linked(linked: np.ndarray, copies: np.ndarray) -> np.ndarray:
    """Number of rows that each node is linked with, copies of a node counted."""
    weights = copies.astype(np.float64)
    return np.concatenate([linked[at:at + STRIP] @ weights for at in range(0, len(linked), STRIP)]).astype(np.int64)


def _usable(vector: Column) -> Column:
    number = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce((F.size(vector) > 0) & F.forall(vector, number) & F.exists(vector, lambda x: x != 0), F.lit(False))


def near_duplicate_vectors(embeddings: DataFrame, threshold: float = 0.98, vector: str = "embedding", key: str = "vec_id",
                           group: str = "label") -> DataFrame:
    """For every row of ``embeddings``: key, ``n_links``, ``component_id`` and ``kept``.

    Two rows are linked if they have the same value of ``group``, which is not
    null, as many components, and a cosine of ``threshold`` or more.
    ``component_id`` is the smallest key that links reach, and that row is kept.
    Keys are whole numbers. Vectors that are null, empty, zero or hold null or
    non-finite components link with nothing, as do rows without any keyed copy
    when their key is null. Rows that repeat a key count as one vector linked
    with what either is linked with. An empty table gives no rows.
    """
    spark = embeddings.sparkSession
    bound_batches(spark)
    rows = embeddings.select(F.col(key).alias("_key"), F.col(group).cast("string").alias("_group"), F.col(vector).alias("_vector"))
    nodes = staged(rows.where(F.col("_group").isNotNull() & _usable(F.col("_vector"))).groupBy("_group", "_vector")
                   .agg(F.min(F.col("_key").cast("long")).alias("node"), F.count(F.lit(1)).alias("copies"))
                   .where("node is not null"), "distinct-vectors")
    axes = principal_axes(nodes)
    reach = max(2 - 2 * threshold, 0.0) ** 0.5 + _SLACK  # how far apart linked unit vectors lie at most

    placed = nodes.mapInArrow(_placed(axes, reach), "_group string, size int, p0 int, p1 int, p2 int, node long, copies long, unit binary")
    order = ["_group", "size", "p0", "p1", "p2", "node"]
    blocks = staged(placed.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        _packed(axes), "block long, _group string, size int, low array<double>, high array<double>, nodes binary, copies binary, units binary"),
        "vector-blocks")

    ranges = blocks.select("block", "_group", "size", "low", "high")
    # One row for each block; the blocks of a large group are spread over several tasks.
    left = ranges.withColumn("_salt", F.pmod(F.xxhash64("block"), F.lit(SALTS)))
    right = ranges.withColumnsRenamed({"block": "b", "low": "_low", "high": "_high"}).withColumn(
        "_salt", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SALTS - 1).cast("long"))))
    gaps = [F.greatest(F.lit(0.0), F.col("_low")[i] - F.col("high")[i], F.col("low")[i] - F.col("_high")[i]) for i in range(BOX)]
    near = reduce(Column.__add__, [g * g for g in gaps]) <= reach * reach + _SLACK
    tiles = staged(left.join(right, ["_group", "size", "_salt"]).where((F.col("block") <= F.col("b")) & near)
                   .select(F.col("block").alias("a"), "b", "size"), "tiles")
    side = lambda name: blocks.select(F.col("block").alias(name), *[F.col(c).alias(f"{name}_{c}") for c in ("nodes", "copies", "units")])
    found = staged(tiles.join(side("a"), "a").join(side("b"), "b").mapInArrow(_compared(axes, threshold), "node long, n long, least long"),
                   "vector-links")

    linked = found.groupBy("node").agg(F.sum("n").alias("n"))
    components = connected_components(found.select(F.col("node").alias("a"), F.col("least").alias("b")))
    described = staged(nodes.join(linked, "node", "left").join(components, "node", "left").select(
        "_group", "_vector", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "node").alias("component_id")), "linked-vectors")
    kind = embeddings.schema[key].dataType
    return rows.join(described, ["_group", "_vector"], "left").select(
        F.col("_key").alias(key), F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
        F.coalesce(F.col("component_id").cast(kind), F.col("_key")).alias("component_id"),
        F.coalesce(F.col("component_id") == F.col("_key"), F.col("component_id").isNull()).alias("kept"))
