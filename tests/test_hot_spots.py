"""Price hot spots on a row of communes made up for the tests."""

import datetime
import math
import statistics

import pytest

from territoria.plans.hot_spots import commune_price_means, hot_spots
from territoria.plans.outlines import commune_neighbours
from tests import rows as R


def test_districts_count_for_their_city_and_odd_prices_do_not(spark):
    boundaries = R.boundaries(spark, [
        {"code": "01001", "layer": "commune", "geometry": R.square(0, 0)},
        {"code": "75056", "layer": "commune", "geometry": R.square(1, 0)},
        {"code": "75101", "layer": "arrondissement_municipal", "insee_com": "75056", "geometry": R.square(1, 0)},
        {"code": "75102", "layer": "arrondissement_municipal", "insee_com": "75056", "geometry": R.square(1, 0)}])
    day = datetime.date(2024, 1, 1)
    sales = spark.createDataFrame(
        [("75101", 1000.0, day), ("75101", 2000.0, day), ("75102", 6000.0, day), ("01001", 100.0, day),
         ("01001", 99.0, day), ("01001", 50_001.0, day), ("01001", None, day), ("99999", 500.0, day), (None, 500.0, day)],
        "code_commune string, prix_m2 double, millesime date")
    got = {(r["code_commune"], r["year"]): r["mean_prix_m2"] for r in commune_price_means(sales, boundaries).collect()}
    assert got == {("75056", 2024): 3000.0, ("01001", 2024): 100.0}


def test_scores_equal_the_formula(spark):
    """Twelve square communes in a row: the last three are dear in 2023, the one in
    their middle is absent in 2024, all prices are equal in 2022, 2021 has one commune."""
    codes = [f"{i:05d}" for i in range(12)]
    boundaries = R.boundaries(spark, [{"code": c, "layer": "commune", "geometry": R.square(i, 0)}
                                      for i, c in enumerate(codes)])
    prices = {(c, 2023): 9000.0 if i > 8 else 1000.0 + i for i, c in enumerate(codes)}
    prices |= {(c, 2024): p for (c, _), p in prices.items() if c != codes[10]}
    prices |= {(c, 2022): 1500.0 for c in codes} | {(codes[0], 2021): 700.0}
    means = spark.createDataFrame([(*k, v) for k, v in prices.items()], "code_commune string, year int, mean_prix_m2 double")
    got = {(r["code_commune"], r["year"]): r for r in hot_spots(means, commune_neighbours(boundaries)).collect()}
    assert set(got) == set(prices)
    for (code, year), row in got.items():
        values = [p for (_, y), p in prices.items() if y == year]
        i, n = codes.index(code), len(values)
        group = [prices[c, year] for c in codes[max(0, i - 1):i + 2] if (c, year) in prices]
        k = len(group)
        if k == n or len(set(values)) == 1:
            assert row["z_score"] is None and row["spot"] == "none"
            continue
        z = (sum(group) - k * statistics.fmean(values)) / (
            statistics.pstdev(values) * math.sqrt(k * (n - k) / (n - 1)))
        assert row["z_score"] == pytest.approx(z)
        assert row["spot"] == ("hot" if z >= 1.96 else "cold" if z <= -1.96 else "none")
    assert got[codes[10], 2023]["spot"] == "hot" and got[codes[0], 2023]["spot"] == "none"
