"""Price index, screening, vacancy trend and source profile on rows made up for the tests."""

import datetime
import math

import numpy as np
import pytest

from territoria.plans.census import vacancy_trend
from territoria.plans.price_index import price_index
from territoria.plans.profile import column_profile
from territoria.sources.sink import write_table
from tests import rows as R


def test_price_index_equals_least_squares_with_dummies(spark):
    random = np.random.default_rng(5)
    rows = [(float(random.uniform(500, 6000)), float(random.integers(10, 200)), f"{random.integers(4)}",
             ("Maison", "Appartement")[random.integers(2)], datetime.date(2018 + int(random.integers(4)), 1, 1))
            for _ in range(300)]
    # A year seen only with a department of its own cannot be compared with the others.
    rows.append((1000.0, 50.0, "alone", "Maison", datetime.date(2030, 1, 1)))
    sales = spark.createDataFrame(rows, "prix_m2 double, total_surface double, code_departement string, "
                                        "type_local string, millesime date")
    found = {r["year"]: r["price_index"] for r in price_index(sales).collect()}
    pairs = sorted({(r[2], r[3]) for r in rows[:-1]})
    design = np.array([[r[4].year == y for y in range(2019, 2022)] + [(r[2], r[3]) == p for p in pairs]
                       + [math.log(r[1])] for r in rows[:-1]], float)
    effects = np.linalg.lstsq(design, np.log([r[0] for r in rows[:-1]]), rcond=None)[0]
    assert found.pop(2030) is None and found.pop(2018) == 100
    assert [found[y] for y in sorted(found)] == pytest.approx(list(100 * np.exp(effects[:3])))


def test_vacancy_trend_counts_merged_communes_for_their_successor(spark):
    communes = R.communes(spark, [{"code": "01001"}, {"code": "01002", "type": "commune-deleguee", "chef_lieu": "01001"}])
    columns = ["commune", "arm", "iris", "catl", "ipondl"]
    before = R.table(spark, columns, [{"commune": "01002", "catl": "4", "ipondl": "1.5"},
                                      {"commune": "01001", "catl": "1", "ipondl": "2"},
                                      {"commune": "99999", "catl": "1", "ipondl": "1"}])
    after = R.table(spark, columns, [{"commune": "01001", "catl": "1", "ipondl": "3"}])
    rows = {r[0]: tuple(r)[1:] for r in vacancy_trend(before, after, communes).collect()}
    assert rows == {"01001": (4, 2, 0.5, 3, 0, 0.0, -0.5), "99999": (1, 0, 0.0, 0, 0, None, None)}


def test_profile_of_odd_values_and_of_an_empty_table(spark):
    table = spark.createDataFrame([("", 1e8, [1]), (" \t", 2.5, None), (None, None, [2]), ("é", 2.5, [2])],
                                  "t string, d double, l array<int>")
    rows = {r["column_name"]: tuple(r)[2:] for r in column_profile(table, "x").collect()}
    assert rows == {"t": (4, 1, 2, 3, "", "é"), "d": (4, 1, 0, 2, "2.5", "100000000"), "l": (4, 1, 0, None, None, None)}
    assert [tuple(r)[2:] for r in column_profile(table.limit(0), "x").select("*").collect()][0] == (0, 0, 0, 0, None, None)


def test_empty_partitioned_table_can_be_read_back(spark, tmp_path):
    path = str(tmp_path / "t")
    write_table(spark.range(0).selectExpr("id", "id as part"), path, ["part"])
    assert spark.read.parquet(path).columns == ["id", "part"]
