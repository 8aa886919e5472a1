"""Homes sold more than once: time between two sales and change of price."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from territoria.plans.sales import RESIDENTIAL, SALE_KEY, reduce_sales
from territoria.sources.raw import read_raw

HOME = ["id_parcelle", "type_local", "lot1_numero"]


def single_homes(mutations: DataFrame) -> DataFrame:
    """The home and the earliest valid date of each transaction that covers exactly
    one known home.  A flat is known by its parcel and lot, a house by its parcel.

    The smallest and the largest home are equal where there is only one, so no
    list of a transaction's homes is ever gathered."""
    home = F.when(F.col("type_local").isin(*RESIDENTIAL), F.struct(*HOME))
    date = F.expr("try_to_date(date_mutation, 'yyyy-MM-dd')")
    return (mutations.where(F.col("id_mutation").isNotNull()).groupBy(*SALE_KEY)
            .agg(F.min(home).alias("home"), F.max(home).alias("last_home"), F.min(date).alias("sale_date"))
            .where(F.col("home").eqNullSafe(F.col("last_home")) & F.col("home.id_parcelle").isNotNull()
                   & ((F.col("home.type_local") == "Maison") | F.col("home.lot1_numero").isNotNull())
                   & F.col("sale_date").isNotNull())
            .select("id_mutation", F.make_date("millesime", F.lit(1), F.lit(1)).alias("millesime"), "home.*", "sale_date"))


def resales(mutations: DataFrame) -> DataFrame:
    """One row per residential sale of a home that was sold before, beside the sale
    just before it.  Sales of one day follow each other by vintage and id."""
    prices = reduce_sales(mutations).select("id_mutation", "millesime", F.col("valeur_fonciere").alias("price"))
    sales = single_homes(mutations).join(prices, ["id_mutation", "millesime"])
    earlier = Window.partitionBy(*HOME).orderBy("sale_date", "millesime", "id_mutation")
    before = F.lag(F.struct("id_mutation", "millesime", "sale_date", "price")).over(earlier)
    return (sales.withColumn("before", before).where(F.col("before").isNotNull())
            .select("id_mutation", "millesime", *HOME, "sale_date", "price",
                    F.col("before.id_mutation").alias("previous_id_mutation"),
                    F.col("before.millesime").alias("previous_millesime"),
                    F.col("before.sale_date").alias("previous_date"), F.col("before.price").alias("previous_price"),
                    F.datediff("sale_date", "before.sale_date").alias("days_between"),
                    F.when(F.col("before.price") != 0, F.col("price") / F.col("before.price")).alias("price_ratio")))


def run_property_resales(spark: SparkSession, raw_dir: str) -> DataFrame:
    return resales(read_raw(spark, raw_dir, "property_mutations"))
