"""Property transactions: one row per residential sale, neighbour prices and
the checks and profiles of the raw transaction rows.

A transaction spreads over several rows (main property, outbuildings, land).
All per-sale work is one ``groupBy`` on (vintage, transaction id): partial
aggregation on the map side collapses every transaction before the shuffle,
so even a transaction or city holding a large share of the rows never puts
its raw rows in a single task.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from territoria.functions.codes import pad_code
from territoria.functions.geo import WGS84, make_point
from territoria.functions.numbers import decimal_text
from territoria.operators.quality import compare_stored_tables
from territoria.operators.neighbours import nearest_neighbour_mean
from territoria.plans.geography import HIERARCHY, commune_lookup, load_commune_attributes, load_commune_reference
from territoria.session import work_dir
from territoria.sources.raw import read_raw

RESIDENTIAL = ("Maison", "Appartement")
SALE_NATURE = "Vente"
SALE_KEY = ["millesime", "id_mutation"]
KNN_K = 2

SALES_COLUMNS = ["id_mutation", "valeur_fonciere", "longitude", "latitude", "total_pieces",
                 "total_surface", "type_local", "code_postal", "code_commune", "geopoint",
                 "prix_m2", *HIERARCHY, "millesime"]

_SUM_TYPE = DecimalType(38, 2)


def partial_sales(mutations: DataFrame) -> DataFrame:
    """What the given rows say about each (vintage, transaction): flags, sums and
    the main row so far.  Such partial results of different rows can be merged.

    The main row is the house, else the flat, the largest built surface
    first (NULL before any value), then the smallest price, commune, postal
    code and position, so the choice is total.
    """
    rows = mutations.where(F.col("id_mutation").isNotNull()).select(
        "millesime", "id_mutation", "nature_mutation", "type_local",
        decimal_text("valeur_fonciere").alias("valeur"),
        decimal_text("surface_reelle_bati", _SUM_TYPE).alias("surface"),
        decimal_text("nombre_pieces_principales", _SUM_TYPE).alias("pieces"),
        "code_commune", pad_code("code_postal", 5).alias("code_postal"),
        decimal_text("longitude").alias("lon"),
        decimal_text("latitude").alias("lat"))
    type_rank = (F.when(F.col("type_local") == "Maison", 0)
                 .when(F.col("type_local") == "Appartement", 1).otherwise(2))
    main = F.struct(
        type_rank.alias("t"), F.col("surface").isNotNull().alias("s_set"), (-F.col("surface")).alias("s"),
        F.col("valeur").isNull().alias("v_null"), F.col("valeur").alias("v"),
        F.col("code_commune").isNull().alias("c_null"), F.col("code_commune").alias("c"),
        F.col("code_postal").isNull().alias("p_null"), F.col("code_postal").alias("p"),
        F.col("lon").isNull().alias("x_null"), F.col("lon").alias("x"),
        F.col("lat").isNull().alias("y_null"), F.col("lat").alias("y"),
        F.col("type_local").alias("type_local"))
    return rows.groupBy(*SALE_KEY).agg(
        F.max(F.col("type_local").isin(*RESIDENTIAL)).alias("residential"),
        F.max(F.col("nature_mutation").isNotNull() & (F.col("nature_mutation") != SALE_NATURE)).alias("other"),
        F.sum("surface").alias("total_surface"),
        F.sum("pieces").alias("total_pieces"),
        F.min(main).alias("m"))


def merged_sales(partials: DataFrame) -> DataFrame:
    """One partial result per transaction from those of several sets of rows."""
    return partials.groupBy(*SALE_KEY).agg(
        *[F.max(c).alias(c) for c in ("residential", "other")],
        *[F.sum(c).alias(c) for c in ("total_surface", "total_pieces")], F.min("m").alias("m"))


def finished_sales(per_sale: DataFrame) -> DataFrame:
    """The residential sales among transactions whose rows are all counted.

    A transaction is kept when one of its rows is a house or a flat and none
    has a nature other than a plain sale (NULL natures do not disqualify).
    """
    lon, lat = F.col("m.x"), F.col("m.y")
    surface = F.col("total_surface")
    return (per_sale.where(F.coalesce("residential", F.lit(False)) & ~F.coalesce("other", F.lit(False)))
            .select("id_mutation",
                    F.col("m.v").alias("valeur_fonciere"),
                    lon.alias("longitude"), lat.alias("latitude"),
                    "total_pieces", "total_surface",
                    F.col("m.type_local").alias("type_local"),
                    F.col("m.p").alias("code_postal"),
                    F.col("m.c").alias("code_commune"),
                    make_point(lon, lat, WGS84).alias("geopoint"),
                    F.when(surface != 0, F.col("m.v") / surface.cast("double")).alias("prix_m2"),
                    F.make_date(F.col("millesime"), F.lit(1), F.lit(1)).alias("millesime")))


def reduce_sales(mutations: DataFrame) -> DataFrame:
    """Residential sales, one row per (vintage, transaction), before the hierarchy
    join.  Rooms and surfaces are summed over all the transaction's rows."""
    return finished_sales(partial_sales(mutations))


def with_hierarchy(sales: DataFrame, commune_ref: DataFrame) -> DataFrame:
    hierarchy = commune_lookup(commune_ref).select("code_commune", *HIERARCHY)
    return sales.join(hierarchy, "code_commune", "left").select(*SALES_COLUMNS)


def property_sales(mutations: DataFrame, commune_ref: DataFrame) -> DataFrame:
    """One row per residential sale with the commune hierarchy of its main row."""
    return with_hierarchy(reduce_sales(mutations), commune_ref)


def sale_price_knn_mean(sales: DataFrame, k: int = KNN_K) -> DataFrame:
    """Mean price per m² of each positioned sale's k nearest other sales of the
    same vintage (planar distance in degrees, ties to the smaller id)."""
    positioned = sales.where(F.col("geopoint").isNotNull()).select(
        "id_mutation", "millesime", F.col("geopoint.x").alias("x"), F.col("geopoint.y").alias("y"),
        "prix_m2")
    return nearest_neighbour_mean(positioned, "id_mutation", ["millesime"], "x", "y", "prix_m2",
                                  k, f"prix_m2_knn_{k}").select(
        "id_mutation", "millesime", f"prix_m2_knn_{k}")


def property_sales_enriched(sales: DataFrame, knn: DataFrame) -> DataFrame:
    """The per-sale table with the neighbour mean price per m² (NULL without one)."""
    return sales.join(knn, ["id_mutation", "millesime"], "left").select(*SALES_COLUMNS, knn.columns[-1])


def mutation_price_conflicts(mutations: DataFrame) -> DataFrame:
    """Transactions whose rows disagree on the price, compared as numbers."""
    return (mutations.groupBy(*SALE_KEY)
            .agg(F.countDistinct(decimal_text("valeur_fonciere", DecimalType(38, 10))).alias("n_prices"))
            .where(F.col("n_prices") > 1))


def duplicate_mutation_rows(mutations: DataFrame) -> DataFrame:
    """Transactions containing exactly repeated rows, with the number of extra rows.

    Whole rows are grouped first (NULLs equal) and only repeated ones go on,
    so the second shuffle carries duplicates only.
    """
    return (mutations.groupBy(*mutations.columns).agg(F.count(F.lit(1)).alias("_n"))
            .where(F.col("_n") > 1)
            .groupBy(*SALE_KEY).agg(F.sum(F.col("_n") - 1).alias("extra_rows")))


def late_filed_mutations(mutations: DataFrame) -> DataFrame:
    """Rows published in a vintage later than the year of their date."""
    event_year = F.year(F.expr("try_to_date(date_mutation, 'yyyy-MM-dd')"))
    return (mutations.select("millesime", "id_mutation", event_year.alias("event_year"))
            .where(F.col("event_year") < F.col("millesime"))
            .groupBy("millesime", "event_year")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.countDistinct("id_mutation").alias("n_sales")))


def dev_sample(mutations: DataFrame, departement: str) -> DataFrame:
    """All transaction rows of one department, unchanged."""
    return mutations.where(F.col("code_departement") == departement)


def unmatched_communes(sales: DataFrame, commune_ref: DataFrame) -> DataFrame:
    """Sales whose commune code is NULL or unknown to the commune dimension."""
    known = commune_ref.select("code_commune").distinct()
    return (sales.join(known, "code_commune", "left_anti")
            .groupBy("code_commune")
            .agg(F.count(F.lit(1)).alias("n_sales"),
                 F.min(F.year("millesime")).alias("first_year"),
                 F.max(F.year("millesime")).alias("last_year")))


def sales_by_vintage(mutations: DataFrame, commune_ref: DataFrame, vintages: list[int]) -> DataFrame:
    """The per-sale table built one vintage at a time and stacked."""
    parts = [property_sales(mutations.where(F.col("millesime") == v), commune_ref) for v in vintages]
    return reduce(DataFrame.unionByName, parts)


def vintages_of(mutations: DataFrame) -> list[int]:
    """The vintages present, ascending (a handful of values)."""
    return sorted(r[0] for r in mutations.select("millesime").distinct().collect()
                  if r[0] is not None)


def upsert_vintage(mutations: DataFrame, commune_ref: DataFrame, vintage: int, table_dir: str) -> None:
    """Replace exactly one vintage of the stored per-sale table.

    The table is partitioned by vintage and the load overwrites that vintage's
    folder alone, also when no sale is left in it.  Running a load again, for
    instance after a stop, leaves one complete copy.
    """
    sales = property_sales(mutations.where(F.col("millesime") == vintage), commune_ref)
    sales.drop("millesime").write.mode("overwrite").parquet(f"{table_dir}/millesime={vintage}-01-01")


def read_sales_table(spark: SparkSession, table_dir: str) -> DataFrame:
    return spark.read.parquet(table_dir).select(*SALES_COLUMNS)


# ---------------------------------------------------------------------------
# Runners over the raw layer.

def _mutations(spark, raw_dir):
    return read_raw(spark, raw_dir, "property_mutations")


def run_property_sales(spark: SparkSession, raw_dir: str) -> DataFrame:
    return property_sales(_mutations(spark, raw_dir), load_commune_attributes(spark, raw_dir))


def run_sale_price_knn_mean(spark: SparkSession, raw_dir: str) -> DataFrame:
    return sale_price_knn_mean(run_property_sales(spark, raw_dir))


def run_property_sales_enriched(spark: SparkSession, raw_dir: str) -> DataFrame:
    sales = run_property_sales(spark, raw_dir)
    return property_sales_enriched(sales, sale_price_knn_mean(sales))


def run_check_mutation_single_price(spark: SparkSession, raw_dir: str) -> DataFrame:
    return mutation_price_conflicts(_mutations(spark, raw_dir))


def run_check_duplicate_mutation_rows(spark: SparkSession, raw_dir: str) -> DataFrame:
    return duplicate_mutation_rows(_mutations(spark, raw_dir))


def run_late_filed_mutations(spark: SparkSession, raw_dir: str) -> DataFrame:
    return late_filed_mutations(_mutations(spark, raw_dir))


def run_dev_sample_extract(spark: SparkSession, raw_dir: str, departement: str = "30") -> DataFrame:
    return dev_sample(_mutations(spark, raw_dir), departement)


def run_sales_unmatched_communes(spark: SparkSession, raw_dir: str) -> DataFrame:
    ref = load_commune_reference(spark, raw_dir)
    return unmatched_communes(reduce_sales(_mutations(spark, raw_dir)), ref)


def run_check_expected_values(spark: SparkSession, raw_dir: str, expected: DataFrame) -> DataFrame:
    """Sales whose values differ from a stored table of expected ones, or that
    only one of the two has.  The sales are built one vintage at a time."""
    mutations = _mutations(spark, raw_dir)
    path = work_dir(spark, "compared_sales", fresh=True)
    sales_by_vintage(mutations, load_commune_attributes(spark, raw_dir), vintages_of(mutations)).write.parquet(path)
    return compare_stored_tables(spark.read.parquet(path), expected, ["id_mutation", "millesime"])


def run_property_sales_vintage_upsert(spark: SparkSession, raw_dir: str,
                                      table_dir: str | None = None) -> DataFrame:
    """Load every vintage in ascending order, then the latest again, into the
    stored per-sale table, and return the stored table."""
    mutations = _mutations(spark, raw_dir)
    ref = load_commune_reference(spark, raw_dir)
    table_dir = table_dir or os.path.join(work_dir(spark, "property_sales_upsert", fresh=True), "sales")
    vintages = vintages_of(mutations)
    for vintage in vintages + vintages[-1:]:
        upsert_vintage(mutations, ref, vintage, table_dir)
    return read_sales_table(spark, table_dir)
