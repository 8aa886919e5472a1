"""Nearest neighbours over many cells against a comparison of all points."""

import numpy as np
import pytest

from territoria.operators import neighbours
from territoria.operators.neighbours import Cells, nearest_neighbour_mean


def test_many_cells_stacks_and_far_points_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "CELL_POINTS", 40)
    monkeypatch.setattr(neighbours, "SAMPLE_PER_CELL", 4)
    rng = np.random.default_rng(6)
    dense, sparse = rng.normal(0, 0.01, (900, 2)), rng.uniform(-50, 50, (300, 2))
    xy = np.concatenate([np.round(dense, 3), sparse, np.tile([[1.0, 1.0]], (200, 1)), [[1e6, -1e6]]])
    group = rng.integers(0, 2, len(xy))
    value = np.where(rng.random(len(xy)) < 0.1, np.nan, rng.uniform(1, 9, len(xy)))
    rows = [(f"{k:04d}", int(group[k]), *map(float, xy[k]), None if np.isnan(value[k]) else float(value[k]))
            for k in range(len(xy))]
    table = spark.createDataFrame(rows, "id string, g int, x double, y double, v double")
    got = {r["id"]: r["m"] for r in nearest_neighbour_mean(table, "id", ["g"], "x", "y", "v", 3, "m").collect()}
    assert len(got) == len(xy)
    for k, (x, y) in enumerate(xy):
        others = np.flatnonzero((group == group[k]) & (np.arange(len(xy)) != k))
        apart = np.sqrt((xy[others, 0] - x) ** 2 + (xy[others, 1] - y) ** 2)
        near = value[others[np.lexsort((others, apart))[:3]]]
        want = None if np.isnan(near).all() else np.nanmean(near)
        assert got[f"{k:04d}"] == (want if want is None else pytest.approx(want))


def test_a_far_point_hardly_adds_visits():
    rng = np.random.default_rng(7)
    x, y = rng.random(4000), rng.random(4000)

    def visits(x, y):
        cells = Cells(np.stack([x, y]), 64)
        apart = np.sqrt((x - x[:, None]) ** 2 + (y - y[:, None]) ** 2)
        return len(cells.reached(np.stack([x, y]), np.partition(apart, 3, axis=1)[:, 3])[0]), cells.count

    (before, count), (after, same) = visits(x, y), visits(np.append(x, 1e7), np.append(y, 1e7))
    assert count == same == 64
    assert before < 2 * len(x) and after < before + 100


def test_home_is_the_one_cell_reached_without_moving():
    points = np.round(np.random.default_rng(8).random((2, 3000)), 2)
    cells = Cells(points, 100)
    row, cell = cells.reached(points, np.full(3000, -1.0))
    assert len(row) == 3000 and (cells.home(points)[row] == cell).all() and cells.count > 50


def test_points_are_computed_once(spark):
    seen = spark.sparkContext.accumulator(0)

    def count(frames):
        for frame in frames:
            seen.add(len(frame))
            yield frame

    points = spark.range(600).selectExpr("id", "rand(1) as x", "rand(2) as y", "1.0D as v")
    counted = points.mapInPandas(count, points.schema)
    assert nearest_neighbour_mean(counted, "id", [], "x", "y", "v", 2, "m").count() == 600
    assert seen.value == 600
