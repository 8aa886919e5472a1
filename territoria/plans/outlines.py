"""Jobs on commune and IRIS outlines: densities, merged outlines, borders,
contiguity, postal clusters and point-in-outline checks.

Coordinates of the outlines are planar (Lambert-93 metres); positions in
degrees are projected before any test.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from territoria.functions.codes import pad_code
from territoria.functions.geo import LAMBERT93, lambert93_from_degrees, polygon_area_sql
from territoria.operators.graph import connected_components
from territoria.operators.spatial import (contains, dissolve, distance_to_outline, locate_points,
                                          shared_borders)
from territoria.plans.geography import (commune_lookup, load_commune_attributes, load_commune_reference,
                                        scot_membership)
from territoria.plans.sales import property_sales
from territoria.sources.raw import read_raw

# Side of the grid cells indexing outlines for point location, in metres.
LOCATE_CELL_M = 5000.0


def commune_outlines(boundaries: DataFrame, layers=("commune",)) -> DataFrame:
    return (boundaries.where(F.col("layer").isin(*layers))
            .select(F.col("code").alias("code_commune"), F.col("geometry")))


def population_density(commune_ref: DataFrame) -> DataFrame:
    """Population per km² of outline, each commune code once."""
    outlined = (commune_ref.where(F.col("commune_contour").isNotNull())
                .groupBy("code_commune")
                .agg(F.min(F.expr(polygon_area_sql("commune_contour"))).alias("_a")))
    people = commune_lookup(commune_ref).select("code_commune", "population")
    area = F.col("_a") / 1e6
    return outlined.join(people, "code_commune").select(
        "code_commune", "population", area.alias("area_km2"),
        F.when(area != 0, F.col("population") / area).alias("density"))


def department_members(communes: DataFrame, commune_ref: DataFrame) -> DataFrame:
    """Outlines of each department's current communes (districts lie inside their
    city and are left out)."""
    current = (communes.where(F.col("type") == "commune-actuelle")
               .select(pad_code("code", 5).alias("code_commune")).distinct())
    return (commune_ref.where(F.col("code_departement").isNotNull() & F.col("commune_contour").isNotNull())
            .select("code_commune", "code_departement", "commune_contour").distinct()
            .join(current, "code_commune", "left_semi")
            .dropDuplicates(["code_departement", "code_commune"]))


def department_outlines(communes: DataFrame, commune_ref: DataFrame) -> DataFrame:
    """Merged outline of each department."""
    members = department_members(communes, commune_ref)
    merged = dissolve(members, ["code_departement"], "commune_contour", LAMBERT93)
    counts = members.groupBy("code_departement").agg(F.countDistinct("code_commune").alias("n_communes"))
    return merged.join(counts, "code_departement")


SCOT_KEYS = ["id_scot", "siren_epci", "scot"]


def scot_member_outlines(scot_members: DataFrame, commune_ref: DataFrame) -> DataFrame:
    """Outlines of each planning area's communes; a missing SIREN is ''."""
    outlines = (commune_ref.where(F.col("commune_contour").isNotNull())
                .select("code_commune", "commune_contour").dropDuplicates(["code_commune"]))
    return (scot_membership(scot_members).withColumn("siren_epci", F.coalesce("siren_epci", F.lit("")))
            .select(*SCOT_KEYS, "code_commune").distinct().join(outlines, "code_commune"))


def scot_outlines(scot_members: DataFrame, commune_ref: DataFrame) -> DataFrame:
    keys = SCOT_KEYS
    members = scot_member_outlines(scot_members, commune_ref)
    merged = dissolve(members, keys, "commune_contour", LAMBERT93)
    counts = members.groupBy(*keys).agg(F.countDistinct("code_commune").alias("n_members"))
    return merged.join(counts, keys).withColumn("siren_epci", F.nullif("siren_epci", F.lit("")))


def commune_neighbours(boundaries: DataFrame) -> DataFrame:
    return shared_borders(commune_outlines(boundaries), "code_commune", "geometry")


def scot_components(scot_members: DataFrame, boundaries: DataFrame) -> DataFrame:
    outlined = commune_outlines(boundaries).select("code_commune").distinct()
    members = (scot_members.select("id_scot", pad_code("insee_commune", 5).alias("code_commune"))
               .where(F.col("code_commune").isNotNull()).distinct()
               .join(outlined, "code_commune", "left_semi"))
    pairs = commune_neighbours(boundaries)
    edges = (pairs.join(members.select("id_scot", F.col("code_commune").alias("code_a")), "code_a")
             .join(members.select("id_scot", F.col("code_commune").alias("code_b")), ["id_scot", "code_b"])
             .select("id_scot", F.col("code_a").alias("src"), F.col("code_b").alias("dst")))
    comps = connected_components(members.select("id_scot", F.col("code_commune").alias("node")), edges,
                                 ["id_scot"])
    n = comps.groupBy("id_scot").agg(F.countDistinct("component").alias("n_components"))
    return comps.join(n, "id_scot").select("id_scot", F.col("node").alias("code_commune"),
                                           F.col("component").alias("component_id"), "n_components")


def postal_clusters(postal_codes: DataFrame) -> DataFrame:
    """Communes linked through shared postal codes, on the bipartite
    commune-postal code graph (no commune pairs are ever built)."""
    links = postal_codes.select(pad_code("code_commune_insee", 5).alias("c"), pad_code("code_postal", 5).alias("p"))
    communes = links.where(F.col("c").isNotNull()).select(F.concat(F.lit("c"), "c").alias("node"))
    postals = links.where(F.col("p").isNotNull()).select(F.concat(F.lit("p"), "p").alias("node"))
    edges = (links.where(F.col("c").isNotNull() & F.col("p").isNotNull())
             .select(F.concat(F.lit("c"), "c").alias("src"), F.concat(F.lit("p"), "p").alias("dst")))
    comps = connected_components(communes.unionByName(postals), edges)
    members = comps.where(F.col("node").startswith("c")).select(
        F.expr("substring(node, 2)").alias("code_commune"), F.expr("substring(component, 2)").alias("cluster_id"))
    sizes = members.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    return members.join(sizes, "cluster_id").select("code_commune", "cluster_id", "cluster_size")


def project(df: DataFrame, lon: str, lat: str) -> DataFrame:
    """Add the Lambert-93 metres `_px`, `_py` of a position in degrees."""
    x, y = lambert93_from_degrees(F.col(lon), F.col(lat))
    return df.withColumn("_px", x).withColumn("_py", y)


def position_outside_outline(commune_ref: DataFrame) -> DataFrame:
    rows = (commune_ref.where(F.col("commune_latitude").isNotNull() & F.col("commune_contour").isNotNull())
            .select("code_commune", "commune_latitude", "commune_longitude", "commune_contour"))
    rows = project(rows, "commune_longitude", "commune_latitude")
    return (rows.withColumn("_in", contains("_px", "_py", "commune_contour"))
            .withColumn("distance_m", distance_to_outline("_px", "_py", "commune_contour"))
            .where(~F.col("_in") & (F.col("distance_m") > 0))
            .select("code_commune", "commune_latitude", "commune_longitude", "distance_m"))


def locate_positions(positions: DataFrame, outlines: DataFrame, key: str) -> DataFrame:
    """Distinct positions (lon, lat) with the array of outline codes containing them."""
    pts = project(positions.select("lon", "lat").distinct(), "lon", "lat")
    return (locate_points(pts, "_px", "_py", outlines, key, "geometry", LOCATE_CELL_M)
            .groupBy("lon", "lat").agg(F.array_sort(F.collect_set(key)).alias("found")))


def sales_outside_commune(sales: DataFrame, boundaries: DataFrame) -> DataFrame:
    outlines = commune_outlines(boundaries)
    positioned = sales.where(F.col("geopoint").isNotNull()).select(
        "id_mutation", "millesime", "code_commune",
        F.col("geopoint.x").alias("lon"), F.col("geopoint.y").alias("lat"))
    found = locate_positions(positioned, outlines, "code_commune")
    placed = (positioned.join(found, ["lon", "lat"], "left")
              .withColumn("found_commune",
                          F.when(F.array_contains("found", F.col("code_commune")), F.col("code_commune"))
                          .otherwise(F.element_at("found", 1))))
    outside = placed.where(F.col("found_commune").isNull() | (F.col("found_commune") != F.col("code_commune")))
    declared = outlines.withColumnRenamed("geometry", "_declared")
    outside = project(outside.join(declared, "code_commune", "left"), "lon", "lat")
    return outside.select("id_mutation", "millesime", "code_commune", "found_commune",
                          F.when(F.col("_declared").isNotNull(),
                                 distance_to_outline("_px", "_py", "_declared")).alias("distance_m"))


def price_by_iris(sales: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Mean price per m² per IRIS and year; sales are summed per position first
    so each distinct position is located once."""
    iris = commune_outlines(boundaries, ("iris",)).withColumnRenamed("code_commune", "code_iris")
    per_position = (sales.where(F.col("geopoint").isNotNull() & F.col("prix_m2").isNotNull())
                    .groupBy(F.col("geopoint.x").alias("lon"), F.col("geopoint.y").alias("lat"),
                             F.year("millesime").alias("year"))
                    .agg(F.count(F.lit(1)).alias("n"), F.sum("prix_m2").alias("s")))
    found = locate_positions(per_position, iris, "code_iris")
    return (per_position.join(found, ["lon", "lat"])
            .withColumn("code_iris", F.element_at("found", 1))
            .groupBy("code_iris", "year")
            .agg(F.sum("n").alias("n_sales"), (F.sum("s") / F.sum("n")).alias("mean_prix_m2")))


# ---------------------------------------------------------------------------

def run_commune_population_density(spark: SparkSession, raw_dir: str) -> DataFrame:
    return population_density(load_commune_reference(spark, raw_dir))


def run_department_outline_dissolve(spark: SparkSession, raw_dir: str) -> DataFrame:
    merged = department_outlines(read_raw(spark, raw_dir, "communes"), load_commune_reference(spark, raw_dir))
    return merged.select("code_departement", "n_communes", "area", "perimeter", "n_parts", "n_holes")


def run_scot_outline_dissolve(spark: SparkSession, raw_dir: str) -> DataFrame:
    merged = scot_outlines(read_raw(spark, raw_dir, "scot_members"), load_commune_reference(spark, raw_dir))
    return merged.select(F.col("id_scot").alias("scot_code"), F.col("siren_epci").alias("siren"),
                         F.col("scot").alias("scot_name"), "n_members", "area", "perimeter", "n_parts",
                         "n_holes")


def run_commune_neighbours(spark: SparkSession, raw_dir: str) -> DataFrame:
    return commune_neighbours(read_raw(spark, raw_dir, "boundaries"))


def run_scot_contiguity_components(spark: SparkSession, raw_dir: str) -> DataFrame:
    return scot_components(read_raw(spark, raw_dir, "scot_members"), read_raw(spark, raw_dir, "boundaries"))


def run_postal_commune_clusters(spark: SparkSession, raw_dir: str) -> DataFrame:
    return postal_clusters(read_raw(spark, raw_dir, "postal_codes"))


def run_commune_position_vs_outline(spark: SparkSession, raw_dir: str) -> DataFrame:
    return position_outside_outline(load_commune_reference(spark, raw_dir))


def _sales(spark, raw_dir):
    return property_sales(read_raw(spark, raw_dir, "property_mutations"), load_commune_attributes(spark, raw_dir))


def run_sales_outside_declared_commune(spark: SparkSession, raw_dir: str) -> DataFrame:
    return sales_outside_commune(_sales(spark, raw_dir), read_raw(spark, raw_dir, "boundaries"))


def run_price_m2_by_iris(spark: SparkSession, raw_dir: str) -> DataFrame:
    return price_by_iris(_sales(spark, raw_dir), read_raw(spark, raw_dir, "boundaries"))
