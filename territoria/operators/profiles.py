"""Exact nearest neighbours of long vectors, such as profiles of places.

Distances to a few reference vectors place every vector in a space of few
dimensions.  There, two vectors are never farther apart than in truth, so whole
cells whose vectors cannot be among the nearest are ruled out unseen.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from territoria.operators.neighbours import Cells

REFERENCES = 8
# Vectors from which references and cells are taken.
SAMPLE = 4000
CELL_VECTORS = 1024
COMPARED = 1 << 22


def _matrix(table: pa.Table) -> np.ndarray:
    return table.column("vector").combine_chunks().flatten().to_numpy().reshape(len(table), -1)


def far_apart(vectors: np.ndarray, count: int) -> np.ndarray:
    """Up to `count` vectors, each the farthest from those before it."""
    chosen = [0]
    apart = np.linalg.norm(vectors - vectors[0], axis=1)
    while len(chosen) < count and apart.max() > 0:
        chosen.append(int(np.argmax(apart)))
        apart = np.minimum(apart, np.linalg.norm(vectors - vectors[chosen[-1]], axis=1))
    return vectors[chosen]


def _closest(queries: np.ndarray, names: np.ndarray, vectors: np.ndarray, others: np.ndarray, k: int, digits: int,
             reach: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, neighbour and rounded distance of each query's k nearest within its reach."""
    parts = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    slack = 10.0 ** -digits
    for rows in np.array_split(np.arange(len(queries)), 1 + len(queries) * len(vectors) // COMPARED):
        own = queries[rows]
        rough = np.sqrt(np.maximum((own ** 2).sum(axis=1)[:, None] + (vectors ** 2).sum(axis=1) - 2 * own @ vectors.T, 0))
        rough[names[rows][:, None] == others] = np.inf
        limit = reach[rows]
        if len(vectors) > k:
            limit = np.minimum(limit, np.partition(rough, k - 1, axis=1)[:, k - 1])
        # The products above are exact to about 1e-7 only; whatever may belong is measured again.
        row, other = np.nonzero((rough <= limit[:, None] + 1e-6 + slack) & np.isfinite(rough))
        distance = np.round(np.sqrt(((own[row] - vectors[other]) ** 2).sum(axis=1)), digits)
        order = np.lexsort((others[other], distance, row))
        row, other, distance = row[order], other[order], distance[order]
        kept = np.arange(len(row)) - np.searchsorted(row, row) < k
        parts.append((rows[row[kept]], other[kept], distance[kept]))
    return tuple(np.concatenate(p) for p in zip(*parts))


def nearest_profiles(profiles: DataFrame, k: int, digits: int = 9) -> DataFrame:
    """The k nearest others of each row of `profiles` (id string, vector
    array<double>, all of one length): id, rank, other, distance.

    The distance is Euclidean, rounded to `digits` decimals; ties go to the smaller id.
    """
    profiles = profiles.select("id", "vector").checkpoint()
    total = profiles.count()
    drawn = profiles.where(F.pmod(F.xxhash64("id"), F.lit(max(1, total // SAMPLE))) == 0).select("vector").toArrow()
    if not len(drawn):
        drawn = profiles.select("vector").limit(1).toArrow()
    references = far_apart(_matrix(drawn), REFERENCES) if total else np.zeros((1, 1))

    def placed(vectors: np.ndarray) -> np.ndarray:
        return np.stack([np.linalg.norm(vectors - r, axis=1) for r in references])

    cells = Cells(placed(_matrix(drawn)), total / CELL_VECTORS) if total else None

    def visit(batches, away: bool):
        for batch in batches:
            table = pa.Table.from_batches([batch])
            reach = table.column("reach").to_numpy() + 2 * 10.0 ** -digits if away else np.full(len(table), -1.0)
            row, cell = cells.reached(placed(_matrix(table)), reach, np.inf)
            if away:
                other = cell != table.column("cell").to_numpy()[row]
                row, cell = row[other], cell[other]
                table = table.drop_columns(["cell"])
            yield from table.take(pa.array(row)).append_column("cell", pa.array(cell.astype(np.int32))).to_batches()

    def answer(asking: pa.Table, cell: pa.Table, reach: np.ndarray) -> pa.Table:
        names, others = (np.array(t.column("id").to_pylist(), object) for t in (asking, cell))
        row, other, distance = _closest(_matrix(asking), names, _matrix(cell), others, k, digits, reach)
        return pa.table({"id": pa.array(names[row], pa.string()), "other": pa.array(others[other], pa.string()),
                         "distance": pa.array(distance)})

    def elsewhere(asking: pa.Table, cell: pa.Table) -> pa.Table:
        if not len(asking) or not len(cell):
            return pa.table({"id": pa.array([], pa.string()), "other": pa.array([], pa.string()), "distance": pa.array([], pa.float64())})
        return answer(asking, cell, asking.column("reach").to_numpy())

    found = "id string, other string, distance double"
    homes = profiles.mapInArrow(lambda b: visit(b, False), "id string, vector array<double>, cell int").checkpoint()
    near = homes.groupBy("cell").applyInArrow(lambda cell: answer(cell, cell, np.full(len(cell), np.inf)), found).checkpoint()
    reach = near.groupBy("id").agg(F.count("*").alias("n"), F.max("distance").alias("far")).select(
        "id", F.when(F.col("n") == k, F.col("far")).alias("reach"))
    travelling = (homes.join(reach, "id", "left").withColumn("reach", F.coalesce("reach", F.lit(float("inf"))))
                  .mapInArrow(lambda b: visit(b, True), "id string, vector array<double>, reach double, cell int"))
    far = travelling.groupBy("cell").cogroup(homes.groupBy("cell")).applyInArrow(elsewhere, found)
    best = F.slice(F.sort_array(F.collect_list(F.struct("distance", "other"))), 1, k)
    return (near.unionByName(far).groupBy("id").agg(best.alias("best")).select("id", F.posexplode("best").alias("rank", "near"))
            .select("id", (F.col("rank") + 1).alias("rank"), "near.other", "near.distance"))
