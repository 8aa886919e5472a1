"""Administrative geography: commune, department and IRIS dimensions, the
postal-code bridges and the planning-area (SCoT) summary.

The geography tables are national reference lists: their size does not grow
with the fact tables, so joins against them are left to adaptive execution,
which broadcasts them after measuring their size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from territoria.functions.codes import pad_code, postal_department
from territoria.functions.geo import (LAMBERT93, WGS84, interior_point_sql,
                                      lambert93_inverse_sql, let_sql, make_point)
from territoria.sources.raw import read_raw

CURRENT_TYPES = ("commune-actuelle", "arrondissement-municipal")
OUTLINE_LAYERS = ("commune", "arrondissement_municipal")

# Columns that place a row in the administrative hierarchy.
HIERARCHY = ["nom_commune", "code_arrondissement", "code_departement", "code_region",
             "nom_arrondissement", "nom_departement", "nom_region"]

COMMUNE_COLUMNS = ["code_commune", "nom_commune", "code_arrondissement", "code_departement",
                   "code_region", "codes_postaux", "population", "code_zone",
                   "nom_arrondissement", "nom_departement", "nom_region", "commune_latitude",
                   "commune_longitude", "commune_centre_geopoint", "commune_contour"]

IRIS_TYPES = {"A": "zone_activite", "H": "zone_habitat", "D": "zone_divers", "Z": "zone_non_iris"}


def admin_names(admin_units: DataFrame, level: str) -> DataFrame:
    """(code, nom, region) of one level, one row per code."""
    return (admin_units.where(F.col("level") == level)
            .groupBy("code")
            .agg(F.min(F.struct("nom", "region")).alias("_u"))
            .select("code", F.col("_u.nom").alias("nom"), F.col("_u.region").alias("region")))


def geopoint_parts(col: str = "_geopoint") -> tuple:
    """(latitude, longitude) read from 'latitude,longitude' text."""
    return (F.expr(f"try_cast(split_part({col}, ',', 1) AS DOUBLE)"),
            F.expr(f"try_cast(split_part({col}, ',', 2) AS DOUBLE)"))


def commune_attributes(communes: DataFrame, admin_units: DataFrame) -> DataFrame:
    """Current communes and municipal districts with parent codes and names,
    postal codes, population and zone (identical source rows once)."""
    current = (communes.where(F.col("type").isin(*CURRENT_TYPES)).distinct()
               .select(pad_code("code", 5).alias("code_commune"),
                       F.col("nom").alias("nom_commune"),
                       F.col("arrondissement").alias("code_arrondissement"),
                       F.col("departement").alias("code_departement"),
                       F.col("region").alias("code_region"),
                       "codes_postaux", F.col("population").cast("bigint").alias("population"),
                       F.col("zone").alias("code_zone")))
    named = current
    for level, code_col, name_col in (("arrondissement", "code_arrondissement", "nom_arrondissement"),
                                      ("departement", "code_departement", "nom_departement"),
                                      ("region", "code_region", "nom_region")):
        names = admin_names(admin_units, level).select(
            F.col("code").alias(code_col), F.col("nom").alias(name_col))
        named = named.join(names, code_col, "left")
    return named


def commune_reference(communes: DataFrame, admin_units: DataFrame,
                      postal_codes: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Current communes and municipal districts with parents, postal codes,
    population, one row per known position, and outline."""
    named = commune_attributes(communes, admin_units)
    lat, lon = geopoint_parts()
    positions = (postal_codes
                 .select(pad_code("code_commune_insee", 5).alias("code_commune"),
                         lat.alias("commune_latitude"), lon.alias("commune_longitude"))
                 .where(F.col("commune_latitude").isNotNull() & F.col("commune_longitude").isNotNull())
                 .distinct())
    outlines = (boundaries.where(F.col("layer").isin(*OUTLINE_LAYERS))
                .select(F.col("code").alias("code_commune"), F.col("geometry").alias("commune_contour")))
    return (named.join(positions, "code_commune", "left")
            .join(outlines, "code_commune", "left")
            .withColumn("commune_centre_geopoint",
                        make_point(F.col("commune_longitude"), F.col("commune_latitude"), WGS84))
            .select(*COMMUNE_COLUMNS))


def commune_lookup(commune_ref: DataFrame) -> DataFrame:
    """One row per code_commune: hierarchy, population and, when the input has
    positions, the mean position.

    The dimension holds one row per known position; facts join this lookup
    instead, so a join never multiplies fact rows.  The input may be the full
    commune dimension or :func:`commune_attributes`, which gives the same
    hierarchy without reading positions and outlines.
    """
    attrs = (commune_ref.groupBy("code_commune")
             .agg(F.min(F.struct(*HIERARCHY, "population")).alias("_h"))
             .select("code_commune", *[F.col(f"_h.{c}").alias(c) for c in HIERARCHY + ["population"]]))
    if "commune_latitude" not in commune_ref.columns:
        return attrs
    positions = (commune_ref.where(F.col("commune_latitude").isNotNull())
                 .select("code_commune", "commune_latitude", "commune_longitude").distinct()
                 .groupBy("code_commune")
                 .agg(F.avg("commune_latitude").alias("latitude"),
                      F.avg("commune_longitude").alias("longitude")))
    return attrs.join(positions, "code_commune", "left")


def commune_rows(commune_ref: DataFrame) -> DataFrame:
    """The commune dimension with all its columns, cut to one row per
    code_commune: the one with the smallest position, known positions first."""
    far = F.lit(float("inf"))
    order = F.struct(F.coalesce("commune_latitude", far), F.coalesce("commune_longitude", far),
                     F.coalesce("nom_commune", F.lit("")), F.col("commune_contour").isNull())
    return (commune_ref.groupBy("code_commune").agg(F.min_by(F.struct(*commune_ref.columns), order).alias("_row"))
            .select("_row.*"))


def department_reference(commune_ref: DataFrame) -> DataFrame:
    """Per department: names, region and summed population (each commune once)."""
    return (commune_lookup(commune_ref)
            .groupBy("code_departement", "nom_departement", "code_region", "nom_region")
            .agg(F.sum("population").alias("population_departement")))


def department_names(admin_units: DataFrame) -> DataFrame:
    """code_departement -> nom_departement, code_region, nom_region from the code lists."""
    dep = admin_names(admin_units, "departement").select(
        F.col("code").alias("code_departement"), F.col("nom").alias("nom_departement"),
        F.col("region").alias("code_region"))
    reg = admin_names(admin_units, "region").select(
        F.col("code").alias("code_region"), F.col("nom").alias("nom_region"))
    return dep.join(reg, "code_region", "left").select(
        "code_departement", "nom_departement", "code_region", "nom_region")


def department_attributes(dep_ref: DataFrame) -> DataFrame:
    """One row per department code of department_reference."""
    return (dep_ref.groupBy("code_departement")
            .agg(F.min(F.struct("nom_departement", "code_region", "nom_region")).alias("_d"),
                 F.sum("population_departement").alias("population_departement"))
            .select("code_departement", "_d.nom_departement", "_d.code_region", "_d.nom_region",
                    "population_departement"))


def postal_code_communes(postal_codes: DataFrame) -> DataFrame:
    """Distinct (postal code, commune) pairs, both padded to 5."""
    return (postal_codes.select(pad_code("code_postal", 5).alias("code_postal"),
                                pad_code("code_commune_insee", 5).alias("code_commune"))
            .distinct())


def postal_code_departments(postal_codes: DataFrame, admin_units: DataFrame) -> DataFrame:
    """Per postal code, the department read from the code and its region."""
    codes = postal_codes.select(pad_code("code_postal", 5).alias("code_postal")).distinct()
    return (codes.withColumn("code_departement", postal_department("code_postal"))
            .join(department_names(admin_units), "code_departement", "left")
            .select("code_postal", "code_departement", "nom_departement", "code_region", "nom_region"))


def postal_code_central_commune(postal_codes: DataFrame, commune_ref: DataFrame,
                                admin_units: DataFrame) -> DataFrame:
    """Per postal code, the commune nearest to the mean position of its communes."""
    pairs = postal_codes.select(pad_code("code_postal", 5).alias("code_postal"),
                                pad_code("code_commune_insee", 5).alias("code_commune"))
    positioned = (commune_lookup(commune_ref).where(F.col("latitude").isNotNull())
                  .select("code_commune", "latitude", "longitude", "population",
                          "nom_commune", "code_departement"))
    rows = pairs.join(positioned, "code_commune", "inner")
    centre = rows.groupBy("code_postal").agg(F.avg("latitude").alias("clat"),
                                             F.avg("longitude").alias("clon"))
    dist = F.round(F.sqrt(F.pow(F.col("latitude") - F.col("clat"), 2)
                          + F.pow(F.col("longitude") - F.col("clon"), 2)), 9)
    best = (rows.select("code_postal", "code_commune", "nom_commune", "code_departement",
                        "population", "latitude", "longitude").distinct()
            .join(centre, "code_postal")
            .groupBy("code_postal")
            .agg(F.min(F.struct(dist.alias("d"), F.col("population").isNull().alias("pn"),
                                (-F.col("population")).alias("np"), "code_commune",
                                "nom_commune", "code_departement", "clat", "clon")).alias("b"))
            .select("code_postal",
                    F.col("b.code_commune").alias("code_commune_centrale"),
                    F.col("b.nom_commune").alias("nom_commune_centrale"),
                    F.col("b.code_departement").alias("code_departement"),
                    F.col("b.clat").alias("latitude_centrale_code_postal"),
                    F.col("b.clon").alias("longitude_centrale_code_postal")))
    codes = pairs.select("code_postal").distinct()
    return (codes.join(best, "code_postal", "left")
            .join(department_names(admin_units), "code_departement", "left")
            .select("code_postal", "code_commune_centrale", "nom_commune_centrale", "code_departement",
                    "latitude_centrale_code_postal", "longitude_centrale_code_postal",
                    "nom_departement", "code_region", "nom_region"))


def scot_membership(scot_members: DataFrame) -> DataFrame:
    """Membership rows with the commune code padded; rows without a commune dropped."""
    return (scot_members.select("id_scot", "siren_epci", "scot",
                                pad_code("insee_commune", 5).alias("code_commune"))
            .where(F.col("code_commune").isNotNull()))


def scot_summary(scot_members: DataFrame, commune_ref: DataFrame,
                 admin_units: DataFrame) -> DataFrame:
    """Per (SCoT, SIREN, name): region, dominant department, spread, population, size."""
    members = scot_membership(scot_members).join(
        commune_lookup(commune_ref).select("code_commune", "population", "code_departement",
                                           "code_region", "nom_region"),
        "code_commune", "left")
    groups = (members.groupBy("id_scot", "siren_epci", "scot")
              .agg(F.min("code_region").alias("code_region"),
                   F.min("nom_region").alias("nom_region"),
                   F.countDistinct("code_departement").alias("n_dep"),
                   F.min("code_departement").alias("only_dep"),
                   F.sum("population").alias("population"),
                   F.count(F.lit(1)).alias("number_of_communes")))
    dominant = (members.where(F.col("code_departement").isNotNull())
                .groupBy("id_scot", "code_departement")
                .agg(F.sum("population").alias("p"))
                .groupBy("id_scot")
                .agg(F.min(F.struct(F.col("p").isNull().alias("pn"), (-F.col("p")).alias("np"),
                                    "code_departement")).alias("_d"))
                .select("id_scot", F.col("_d.code_departement").alias("dominant_dep")))
    names = admin_names(admin_units, "departement").select(
        F.col("code").alias("code_departement"), F.col("nom").alias("main_departement"))
    return (groups.join(dominant, "id_scot", "left")
            .withColumn("code_departement",
                        F.when(F.col("n_dep") == 1, F.col("only_dep")).otherwise(F.col("dominant_dep")))
            .join(names, "code_departement", "left")
            .select(F.col("id_scot").alias("scot_code"), F.col("siren_epci").alias("siren"),
                    F.col("scot").alias("scot_name"), "code_region", "nom_region",
                    "code_departement", "main_departement",
                    (F.col("n_dep") > 1).alias("multi_dpt"), "population", "number_of_communes"))


def iris_reference(boundaries: DataFrame, commune_ref: DataFrame) -> DataFrame:
    """IRIS dimension: codes, type, an interior point in layer and geographic
    coordinates, and the commune hierarchy."""
    type_iris = F.lit(None).cast("string")
    for code, label in IRIS_TYPES.items():
        type_iris = F.when(F.col("typ_iris") == code, F.lit(label)).otherwise(type_iris)
    iris = (boundaries.where(F.col("layer") == "iris")
            .select(F.col("code").alias("code_iris_2024"), F.col("iris").alias("suffix_iris_2024"),
                    F.col("nom").alias("nom_iris"), F.col("insee_com").alias("code_commune_2024"),
                    F.col("geometry").alias("contour_iris"), type_iris.alias("type_iris")))
    point = interior_point_sql("contour_iris")
    srid = f"coalesce(contour_iris.srid, {LAMBERT93})"
    iris = (iris.withColumn("_ip", F.expr(let_sql(
        "p", point, f"IF(p IS NULL, NULL, named_struct('x', p.x, 'y', p.y, 'srid', {srid}, "
                    f"'deg', {lambert93_inverse_sql('p.x', 'p.y')}))")))
            .withColumn("iris_centre_geopoint", F.expr(
                "IF(_ip IS NULL, NULL, named_struct('x', _ip.x, 'y', _ip.y, 'srid', _ip.srid))"))
            .withColumn("iris_longitude", F.col("_ip.deg.lon"))
            .withColumn("iris_latitude", F.col("_ip.deg.lat")))
    hierarchy = commune_lookup(commune_ref).select(
        F.col("code_commune").alias("code_commune_2024"), *HIERARCHY)
    return (iris.join(hierarchy, "code_commune_2024", "left")
            .select("code_iris_2024", "suffix_iris_2024", "nom_iris", "code_commune_2024",
                    "contour_iris", "type_iris", "iris_centre_geopoint", "iris_longitude",
                    "iris_latitude", *HIERARCHY))


# ---------------------------------------------------------------------------
# Runners over the raw layer.

def load_commune_attributes(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The commune hierarchy alone, for jobs that do not need positions or outlines."""
    return commune_attributes(read_raw(spark, raw_dir, "communes"), read_raw(spark, raw_dir, "admin_units"))


def load_commune_reference(spark: SparkSession, raw_dir: str) -> DataFrame:
    return commune_reference(*(read_raw(spark, raw_dir, name) for name in
                               ("communes", "admin_units", "postal_codes", "boundaries")))


def run_commune_reference(spark: SparkSession, raw_dir: str) -> DataFrame:
    return load_commune_reference(spark, raw_dir)


def run_department_reference(spark: SparkSession, raw_dir: str) -> DataFrame:
    return department_reference(load_commune_attributes(spark, raw_dir))


def run_iris_reference(spark: SparkSession, raw_dir: str) -> DataFrame:
    return iris_reference(read_raw(spark, raw_dir, "boundaries"), load_commune_reference(spark, raw_dir))


def run_postal_code_communes(spark: SparkSession, raw_dir: str, view: str | None = "postal_code_communes") -> DataFrame:
    bridge = postal_code_communes(read_raw(spark, raw_dir, "postal_codes"))
    if view:
        bridge.createOrReplaceTempView(view)
    return bridge


def run_postal_code_departments(spark: SparkSession, raw_dir: str) -> DataFrame:
    return postal_code_departments(read_raw(spark, raw_dir, "postal_codes"),
                                   read_raw(spark, raw_dir, "admin_units"))


def run_postal_code_central_commune(spark: SparkSession, raw_dir: str) -> DataFrame:
    return postal_code_central_commune(read_raw(spark, raw_dir, "postal_codes"),
                                       load_commune_reference(spark, raw_dir),
                                       read_raw(spark, raw_dir, "admin_units"))


def run_scot_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    return scot_summary(read_raw(spark, raw_dir, "scot_members"),
                        load_commune_attributes(spark, raw_dir),
                        read_raw(spark, raw_dir, "admin_units"))
