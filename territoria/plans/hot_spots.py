"""Clusters of communes where homes are dear or cheap compared with the whole
country: the Getis-Ord statistic of each commune and its neighbours, per year."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from territoria.functions.codes import pad_code
from territoria.plans.outlines import commune_neighbours, commune_outlines
from territoria.plans.price_index import PRICE_RANGE
from territoria.plans.sales import reduce_sales
from territoria.session import work_dir
from territoria.sources.raw import read_raw
from territoria.sources.sink import write_table

# 95 of 100 communes lie within this many standard deviations if prices are spread by chance.
SPOT_SCORE = 1.96


def commune_price_means(sales: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Mean price per m² per outlined commune and year, without implausible prices.
    Sales of a municipal district count for its city."""
    districts = (boundaries.where("layer = 'arrondissement_municipal'").groupBy(F.col("code").alias("code_commune"))
                 .agg(F.min("insee_com").alias("city")))
    outlined = commune_outlines(boundaries).select("code_commune").distinct()
    per_code = (sales.where(F.col("prix_m2").between(*PRICE_RANGE))
                .groupBy(pad_code("code_commune", 5).alias("code_commune"), F.year("millesime").alias("year"))
                .agg(F.sum("prix_m2").alias("total"), F.count(F.lit(1)).alias("n")))
    return (per_code.join(districts, "code_commune", "left")
            .groupBy(F.coalesce("city", "code_commune").alias("code_commune"), "year")
            .agg((F.sum("total") / F.sum("n")).alias("mean_prix_m2"))
            .join(outlined, "code_commune", "left_semi"))


def hot_spots(means: DataFrame, neighbours: DataFrame) -> DataFrame:
    """Per row of `means` the score of its group, which is the commune and those of
    its neighbours with a mean in that year.  Every year stands alone.

    There is no score where the group is the whole country or all means are equal."""
    pairs = neighbours.select("code_a", "code_b")
    pairs = pairs.unionByName(pairs.select(F.col("code_b").alias("code_a"), F.col("code_a").alias("code_b")))
    others = means.select(F.col("code_commune").alias("code_b"), "year", F.col("mean_prix_m2").alias("other"))
    around = (pairs.join(others, "code_b").groupBy(F.col("code_a").alias("code_commune"), "year")
              .agg(F.count(F.lit(1)).alias("n_around"), F.sum("other").alias("around")))
    years = means.groupBy("year").agg(
        F.count(F.lit(1)).alias("n"), F.avg("mean_prix_m2").alias("m"), F.stddev_pop("mean_prix_m2").alias("s"),
        (F.min("mean_prix_m2") < F.max("mean_prix_m2")).alias("differ"))
    k = F.coalesce("n_around", F.lit(0)) + 1
    total = F.coalesce("around", F.lit(0.0)) + F.col("mean_prix_m2")
    spread = F.col("s") * F.sqrt(k * (F.col("n") - k) / (F.col("n") - 1))
    score = F.when(F.col("differ") & (k < F.col("n")), (total - k * F.col("m")) / spread)
    spot = (F.when(F.col("z_score") >= SPOT_SCORE, "hot").when(F.col("z_score") <= -SPOT_SCORE, "cold").otherwise("none"))
    return (means.join(around, ["code_commune", "year"], "left").join(years, "year")
            .withColumn("z_score", score)
            .select("code_commune", "year", "mean_prix_m2", "z_score", spot.alias("spot")))


def run_price_hot_spots(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The means are stored first, as several steps read them."""
    boundaries = read_raw(spark, raw_dir, "boundaries")
    path = work_dir(spark, "commune_price_means", fresh=True)
    write_table(commune_price_means(reduce_sales(read_raw(spark, raw_dir, "property_mutations")), boundaries), path)
    return hot_spots(spark.read.parquet(path), commune_neighbours(boundaries))
