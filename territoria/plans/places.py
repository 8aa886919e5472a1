"""Tourism points of interest and the hazardous industrial site register.

Both are row-wise clean-ups (no shuffle); the per-department tag count is a
single aggregate over the exploded tags.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from territoria.functions.codes import pad_code, postal_department
from territoria.functions.geo import WGS84, make_point
from territoria.functions.numbers import decimal_text
from territoria.functions.text import split_part_or_null, uri_tags
from territoria.sources.raw import read_raw

PLACE_COLUMNS = ["uri_id_du_poi", "nom", "categories", "geopoint", "adresse_postale", "code_postal",
                 "commune", "createur_de_la_donnee", "sit_diffuseur", "date_de_mise_a_jour",
                 "contacts_du_poi", "classements_du_poi", "description"]


def tourism_places_clean(places: DataFrame) -> DataFrame:
    """Category tags, point, postal code and town, typed update date."""
    lon = decimal_text("longitude")
    lat = decimal_text("latitude")
    return places.select(
        "uri_id_du_poi", F.col("nom_du_poi").alias("nom"),
        uri_tags("categories_de_poi").alias("categories"),
        make_point(lon, lat, WGS84).alias("geopoint"),
        "adresse_postale",
        split_part_or_null("code_postal_et_commune", "#", 1).alias("code_postal"),
        split_part_or_null("code_postal_et_commune", "#", 2).alias("commune"),
        "createur_de_la_donnee", "sit_diffuseur",
        F.expr("try_to_date(date_de_mise_a_jour, 'yyyy-MM-dd')").alias("date_de_mise_a_jour"),
        "contacts_du_poi", "classements_du_poi", "description")


def tourism_counts_by_department(clean: DataFrame) -> DataFrame:
    """Places per (department of the postal code, category tag)."""
    return (clean.select(postal_department(pad_code("code_postal", 5)).alias("code_departement"),
                         F.explode(F.array_distinct("categories")).alias("category"))
            .groupBy("code_departement", "category")
            .agg(F.count(F.lit(1)).alias("n_places")))


def hazardous_sites(register: DataFrame) -> DataFrame:
    """Typed and renamed hazardous-site register with a WGS84 point per site
    and its hazard tier (threshold id and name)."""
    lon = F.col("longitude").cast("decimal(12,8)")
    lat = F.col("latitude").cast("decimal(12,8)")
    return register.select(
        lon.alias("longitude"), lat.alias("latitude"),
        make_point(lon.cast("double"), lat.cast("double"), WGS84).alias("point"),
        F.col("identifier").alias("id_site"), F.col("name").alias("nom_site"),
        F.col("localid").alias("id_national_incremental"), F.col("streetname").alias("nom_de_rue"),
        F.col("postalcode").alias("code_postal"), F.col("city").alias("ville"),
        F.col("status").alias("statut_exploitation"), F.col("activity").alias("type_activite"),
        F.round(F.col("id_lex_aiot_seveso").cast("decimal(20,6)"), 0).cast("int").alias("id_seuil"),
        F.col("type").alias("nom_seuil"))


def run_tourism_places_clean(spark: SparkSession, raw_dir: str) -> DataFrame:
    return tourism_places_clean(read_raw(spark, raw_dir, "tourism_places"))


def run_tourism_poi_counts_by_department(spark: SparkSession, raw_dir: str) -> DataFrame:
    return tourism_counts_by_department(run_tourism_places_clean(spark, raw_dir))
