"""Price analysis of the per-sale table: screening of odd sales and a yearly
price index of homes of unchanged place, type and size."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from territoria.plans.geography import load_commune_attributes
from territoria.plans.sales import SALES_COLUMNS, property_sales, sale_price_knn_mean
from territoria.session import work_dir
from territoria.sources.raw import read_raw
from territoria.sources.sink import stored_table, write_table

SMALLEST_SURFACE = 9
NEIGHBOURS = 10
HIGHEST_RATIO = 1.5
PRICE_RANGE = (100, 50_000)


def screen_sales(sales: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Split the per-sale table into kept and rejected sales, stored in `out_dir`.

    Sales of a tiny or unknown surface go first (reason `surface`).  The others
    are compared with the mean price per m² of their nearest neighbours, and
    those far above it go too (reason `price`).  Without a price or neighbours
    there is nothing to compare, and the sale stays.
    """
    stored = os.path.join(out_dir, "all_sales")
    write_table(sales.select(*SALES_COLUMNS), stored)
    sales = sales.sparkSession.read.parquet(stored)
    large = F.coalesce(F.col("total_surface") > SMALLEST_SURFACE, F.lit(False))
    means = sale_price_knn_mean(sales.where(large), NEIGHBOURS)
    mean = means.columns[-1]
    reason = (F.when(~large, "surface")
              .when(F.col("prix_m2") > HIGHEST_RATIO * F.col(mean), "price"))
    judged = stored_table(sales.join(means, ["id_mutation", "millesime"], "left")
                          .select(*SALES_COLUMNS, mean, reason.alias("reason")), "judged_sales")
    kept, rejected = os.path.join(out_dir, "kept"), os.path.join(out_dir, "rejected")
    write_table(judged.where("reason is null").drop("reason"), kept)
    write_table(judged.where("reason is not null"), rejected)
    return sales.sparkSession.read.parquet(kept), sales.sparkSession.read.parquet(rejected)


def _year_effects(cells: pd.DataFrame) -> list[float | None]:
    """Log price of each year against the first, in the order of the years.

    `cells` has, per department, type and year, the number of sales and the sums
    of log price and log surface with their products.  Taking each department
    and type's mean away leaves normal equations in the years and the surface.
    """
    years = sorted(cells["year"].unique())
    size = len(years) + 1
    left, right = np.zeros((size, size)), np.zeros(size)
    for _, group in cells.groupby(["code_departement", "type_local"]):
        counts = np.zeros(size)
        cross, prices = np.zeros((size, size)), np.zeros(size)
        for row in group.itertuples():
            k = years.index(row.year)
            counts[k], counts[-1] = row.n, counts[-1] + row.x
            cross[k, k], prices[k] = row.n, row.y
            cross[k, -1] = cross[-1, k] = row.x
        cross[-1, -1], prices[-1] = group["xx"].sum(), group["xy"].sum()
        left += cross - np.outer(counts, counts) / group["n"].sum()
        right += prices - counts * group["y"].sum() / group["n"].sum()
    inverse = np.linalg.pinv(left, rcond=1e-11, hermitian=True)
    effects, known = inverse @ right, inverse @ left
    found = []
    for k in range(len(years)):
        difference = np.zeros(size)
        difference[k] += 1
        difference[0] -= 1
        determined = np.abs(difference @ known - difference).max() < 1e-6
        found.append(float(difference @ effects) if determined else None)
    return found


def price_index(sales: DataFrame) -> DataFrame:
    """Per year: n_sales and price_index, 100 in the first year.

    Least squares of the log price per m² on the year, the pair of department
    and type, and the log surface.  Spark sums up the sales per pair and year,
    a table that does not grow with the sales; the driver solves the rest.
    """
    used = (sales.where(F.col("prix_m2").between(*PRICE_RANGE) & F.col("code_departement").isNotNull())
            .select("code_departement", "type_local", F.year("millesime").alias("year"),
                    F.log("prix_m2").alias("y"), (F.log(F.col("total_surface").cast("double")) - 4).alias("x")))
    cells = (used.groupBy("code_departement", "type_local", "year")
             .agg(F.count("*").alias("n"), F.sum("x").alias("x"), F.sum("y").alias("y"),
                  F.sum(F.col("x") * F.col("x")).alias("xx"), F.sum(F.col("x") * F.col("y")).alias("xy"))).toPandas()
    sizes = cells.groupby("year")["n"].sum().sort_index()
    rows = [(int(year), int(n), None if effect is None else float(100 * np.exp(effect)))
            for (year, n), effect in zip(sizes.items(), _year_effects(cells) if len(cells) else [])]
    return sales.sparkSession.createDataFrame(rows, "year int, n_sales bigint, price_index double")


def _sales(spark: SparkSession, raw_dir: str) -> DataFrame:
    return property_sales(read_raw(spark, raw_dir, "property_mutations"), load_commune_attributes(spark, raw_dir))


def run_property_sales_screened(spark: SparkSession, raw_dir: str, out_dir: str | None = None) -> DataFrame:
    return screen_sales(_sales(spark, raw_dir), out_dir or work_dir(spark, "screened_sales", fresh=True))[0]


def run_residential_price_index(spark: SparkSession, raw_dir: str) -> DataFrame:
    return price_index(_sales(spark, raw_dir))
