"""Jobs that compare territories: commune profiles, communes alike, and homes near
hazardous sites."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from territoria.functions.geo import polygon_area_sql
from territoria.operators.profiles import nearest_profiles
from territoria.operators.spatial import near_polygons, within_distance
from territoria.plans import census, income, market, outlines
from territoria.plans.geography import commune_lookup, load_commune_attributes, load_commune_reference
from territoria.plans.places import tourism_places_clean
from territoria.plans.sales import property_sales
from territoria.session import work_dir
from territoria.sources.raw import read_raw
from territoria.sources.sink import write_table

SIMILAR = 5
# Homes this close to a site count as exposed, in metres.
HAZARD_RADIUS_M = 2000.0


def places_per_commune(places: DataFrame, shapes: DataFrame) -> DataFrame:
    """Tourism places inside each outline of `shapes` (code_commune, geometry)."""
    spots = (places.where(F.col("geopoint").isNotNull()).groupBy(F.col("geopoint.x").alias("lon"), F.col("geopoint.y").alias("lat"))
             .agg(F.count("*").alias("n")))
    found = outlines.locate_positions(spots, shapes, "code_commune").select("lon", "lat", F.explode("found").alias("code_commune"))
    return found.join(spots, ["lon", "lat"]).groupBy("code_commune").agg(F.sum("n").alias("n_places"))


def commune_profile(commune_ref: DataFrame, occupancy: DataFrame, incomes: DataFrame, sales: DataFrame,
                    places: DataFrame) -> DataFrame:
    """One row per commune with its density, dwellings, income, sales of the latest
    year and tourism places.  Missing counts are 0, other missing measures NULL."""
    rows = commune_ref.select("code_commune", "nom_commune", "code_departement", "code_region", "population").distinct()
    shapes = (commune_ref.where(F.col("commune_contour").isNotNull())
              .select("code_commune", F.col("commune_contour").alias("geometry")).dropDuplicates(["code_commune"]))
    areas = shapes.select("code_commune", (F.expr(polygon_area_sql("geometry")) / 1e6).alias("_km2"))
    homes = occupancy.where("level = 'commune'").select(
        F.col("area_code").alias("code_commune"), F.col("n_total").alias("n_dwellings"), "n_vacant")
    median = incomes.groupBy("code_commune").agg(F.max("med21").alias("med21"))
    latest = sales.agg(F.max(F.year("millesime")).alias("year"))
    yearly = (market.stats_by_commune_year(sales).join(F.broadcast(latest), "year")
              .select("code_commune", "n_sales", "mean_prix_m2"))
    for part in (areas, homes, median, yearly, places_per_commune(places, shapes)):
        rows = rows.join(part, "code_commune", "left")
    counts = {c: F.coalesce(c, F.lit(0)).cast("long") for c in ("n_dwellings", "n_vacant", "n_sales", "n_places")}
    density = F.when(F.col("_km2") != 0, F.col("population") / F.col("_km2"))
    return rows.withColumns(counts).select(
        "code_commune", "nom_commune", "code_departement", "code_region", "population", density.alias("density"),
        "n_dwellings", "n_vacant", "med21", "n_sales", "mean_prix_m2", "n_places")


def census_shares(crosstab: DataFrame) -> DataFrame:
    """Each commune's share of every (variable, label), in one order for all: id, vector.

    Communes without a positive weight for every variable are left out.
    """
    crosstab = crosstab.groupBy(F.col("code_commune_insee").alias("id"), "variable", "label").agg(F.sum("weight").alias("weight"))
    # The labels come from the census dictionary, so there are a few hundred at most.
    cells = sorted(tuple(r) for r in crosstab.select("variable", "label").distinct().collect())
    variables = sorted({variable for variable, _ in cells})
    totals = crosstab.groupBy("id", "variable").agg(F.sum("weight").alias("total"))
    known = totals.where("total > 0").groupBy("id").count().where(F.col("count") == len(variables))
    shares = (crosstab.join(totals, ["id", "variable"]).join(known.select("id"), "id").groupBy("id")
              .agg(F.map_from_entries(F.collect_list(F.struct(
                  F.struct("variable", "label"), F.col("weight") / F.col("total")))).alias("share")))
    order = F.array(*[F.struct(F.lit(v).alias("variable"), F.lit(label).alias("label")) for v, label in cells])
    return shares.select("id", F.transform(order, lambda c: F.coalesce(F.try_element_at("share", c), F.lit(0.0))).alias("vector"))


def similar_communes(crosstab: DataFrame, k: int = SIMILAR) -> DataFrame:
    """For each commune, the k communes with the nearest census shares."""
    return nearest_profiles(census_shares(crosstab), k).select(
        F.col("id").alias("code_commune"), "rank", F.col("other").alias("similar_commune"), "distance")


def hazard_exposure(sites: DataFrame, sales: DataFrame, dwellings: DataFrame, zones: DataFrame, commune_ref: DataFrame,
                    radius: float = HAZARD_RADIUS_M) -> DataFrame:
    """Home sales and dwellings near hazardous sites, per commune and hazard tier.

    A sale counts once per tier, for its nearest site within `radius` metres.
    Dwellings are known per zone: all those of a zone count if a site lies in it
    or within `radius` of its outline.  `sites` has a point and a tier
    (`nom_seuil`), `dwellings` a weight per `code_iris`, `zones` the IRIS outlines.
    """
    located = outlines.project(sites.where("point is not null").select(
        F.col("nom_seuil").alias("tier"), F.col("point.x").alias("lon"), F.col("point.y").alias("lat")).distinct(), "lon", "lat")
    located = located.select("tier", F.col("_px").alias("x"), F.col("_py").alias("y"))
    homes = sales.where("geopoint is not null and code_commune is not null").groupBy(
        "code_commune", F.col("geopoint.x").alias("lon"), F.col("geopoint.y").alias("lat")).agg(F.count("*").alias("n"))
    spots = outlines.project(homes.select("lon", "lat").distinct(), "lon", "lat").withColumnsRenamed({"_px": "x", "_py": "y"})
    nearest = within_distance(spots, located, radius).groupBy("lon", "lat", "tier").agg(F.min("distance").alias("distance"))
    sold = (homes.join(nearest, ["lon", "lat"]).groupBy("code_commune", "tier")
            .agg(F.sum("n").alias("n_sales"), (F.sum(F.col("n") * F.col("distance")) / F.sum("n")).alias("mean_distance_m")))
    exposed = near_polygons(located, zones, "code_iris", "geometry", radius).select("code_iris", "tier").distinct()
    lived = (exposed.join(dwellings, "code_iris").join(zones.select("code_iris", "code_commune"), "code_iris")
             .groupBy("code_commune", "tier").agg(F.sum("n_total").cast("long").alias("n_dwellings")))
    names = commune_lookup(commune_ref).select("code_commune", "nom_commune", "code_departement")
    return (sold.unionByName(lived, allowMissingColumns=True).groupBy("code_commune", F.col("tier").alias("hazard_tier"))
            .agg(*[F.coalesce(F.max(c), F.lit(0)).alias(c) for c in ("n_dwellings", "n_sales")],
                 F.max("mean_distance_m").alias("mean_distance_m"))
            .join(names, "code_commune", "left")
            .select("code_commune", "nom_commune", "code_departement", "hazard_tier", "n_dwellings", "n_sales", "mean_distance_m"))


# ---------------------------------------------------------------------------

def _sales(spark: SparkSession, raw_dir: str) -> DataFrame:
    return property_sales(read_raw(spark, raw_dir, "property_mutations"), load_commune_attributes(spark, raw_dir))


def run_commune_profile(spark: SparkSession, raw_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the profile table to `out_dir` and return it."""
    out_dir = out_dir or work_dir(spark, "commune_profile", fresh=True)
    profile = commune_profile(
        load_commune_reference(spark, raw_dir), census.run_census_occupancy_totals(spark, raw_dir),
        income.run_income_by_commune(spark, raw_dir), _sales(spark, raw_dir),
        tourism_places_clean(read_raw(spark, raw_dir, "tourism_places")))
    write_table(profile, out_dir)
    return spark.read.parquet(out_dir)


def run_similar_communes(spark: SparkSession, raw_dir: str) -> DataFrame:
    return similar_communes(census.run_census_crosstab_communes(spark, raw_dir))


def run_hazard_exposure(spark: SparkSession, raw_dir: str, sites: DataFrame) -> DataFrame:
    decoded, _ = census.load_decoded(spark, raw_dir)
    zones = (read_raw(spark, raw_dir, "boundaries").where("layer = 'iris'")
             .select(F.col("code").alias("code_iris"), F.col("insee_com").alias("code_commune"), "geometry"))
    dwellings = census.occupancy_totals(decoded, "code_iris").select("code_iris", "n_total")
    return hazard_exposure(sites, _sales(spark, raw_dir), dwellings, zones, load_commune_attributes(spark, raw_dir))
