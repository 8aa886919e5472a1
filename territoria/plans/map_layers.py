"""Outlines of all levels as GeoJSON layers in degrees, for mapping tools."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from territoria.functions.geo import lambert93_inverse_sql
from territoria.plans import outlines
from territoria.plans.geography import admin_names, load_commune_reference
from territoria.session import work_dir
from territoria.sources.raw import read_raw

BOUNDS = {"min_longitude": (F.min, "lon"), "min_latitude": (F.min, "lat"),
          "max_longitude": (F.max, "lon"), "max_latitude": (F.max, "lat")}


def in_degrees(geometry: str) -> F.Column:
    """The parts of a Lambert-93 outline with every vertex as struct<lon, lat>."""
    return F.expr(f"transform({geometry}.parts, part -> transform(part, ring -> transform(ring, v -> "
                  f"{lambert93_inverse_sql('v.x', 'v.y')})))")


def _bounds(parts: str) -> list[F.Column]:
    """The smallest box around the vertices of one outline."""
    def extreme(name: str, way: F.Column) -> F.Column:
        find = F.array_min if way is F.min else F.array_max
        return find(F.transform(F.flatten(F.flatten(parts)), lambda v: v[name]))
    return [extreme(axis, way).alias(name) for name, (way, axis) in BOUNDS.items()]


def feature(parts: str) -> F.Column:
    """A GeoJSON feature with all parts and holes; positions to 1e-7 degrees."""
    positions = F.transform(parts, lambda part: F.transform(part, lambda ring: F.transform(
        ring, lambda v: F.array(F.round(v["lon"], 7), F.round(v["lat"], 7)))))
    return F.to_json(F.struct(
        F.lit("Feature").alias("type"),
        F.struct(F.lit("MultiPolygon").alias("type"), positions.alias("coordinates")).alias("geometry"),
        F.struct("layer", "code", "name", "siren").alias("properties")), {"ignoreNullFields": "false"})


def map_layers(boundaries: DataFrame, departments: DataFrame, department_members: DataFrame, areas: DataFrame,
               area_members: DataFrame) -> DataFrame:
    """One row per outline: layer, code, name, siren, its bounds and its GeoJSON feature.

    `departments` and `areas` hold merged outlines.  Their bounds are those of the
    members, since merging drops the vertices inside.
    """
    keys = ["layer", "code", "name", "siren"]
    none = F.lit(None).cast("string")
    single = boundaries.select("layer", "code", F.col("nom").alias("name"), none.alias("siren"),
                               in_degrees("geometry").alias("parts")).select("*", *_bounds("parts"))

    def merged(outline: DataFrame, members: DataFrame, by: list[str], columns: list[F.Column]) -> DataFrame:
        bounds = (members.select(*by, in_degrees("commune_contour").alias("parts")).select(*by, *_bounds("parts"))
                  .groupBy(*by).agg(*[way(name).alias(name) for name, (way, _) in BOUNDS.items()]))
        return outline.join(bounds, by).select(*columns, in_degrees("geometry").alias("parts"), *BOUNDS)

    whole = merged(departments, department_members, ["code_departement"],
                   [F.lit("departement").alias("layer"), F.col("code_departement").alias("code"), "name", none.alias("siren")])
    plans = merged(areas.withColumn("siren_epci", F.coalesce("siren_epci", F.lit(""))), area_members, outlines.SCOT_KEYS,
                   [F.lit("scot").alias("layer"), F.col("id_scot").alias("code"), F.col("scot").alias("name"),
                    F.nullif("siren_epci", F.lit("")).alias("siren")])
    return single.unionByName(whole).unionByName(plans).select(*keys, *BOUNDS, feature("parts").alias("feature"))


def write_layers(layers: DataFrame, out_dir: str) -> None:
    """One folder per layer with a GeoJSON feature per line."""
    layers.select("layer", "feature").write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(
        "layer").text(out_dir)


def run_map_layers(spark: SparkSession, raw_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every layer to `out_dir` and return one row per outline."""
    base = work_dir(spark, "map_layers", fresh=True)
    ref = load_commune_reference(spark, raw_dir)
    communes, members = read_raw(spark, raw_dir, "communes"), read_raw(spark, raw_dir, "scot_members")
    names = admin_names(read_raw(spark, raw_dir, "admin_units"), "departement").select(
        F.col("code").alias("code_departement"), F.col("nom").alias("name"))
    layers = map_layers(
        read_raw(spark, raw_dir, "boundaries"),
        outlines.department_outlines(communes, ref).join(names, "code_departement", "left"),
        outlines.department_members(communes, ref), outlines.scot_outlines(members, ref),
        outlines.scot_member_outlines(members, ref))
    layers.write.parquet(f"{base}/table")
    layers = spark.read.parquet(f"{base}/table")
    write_layers(layers, out_dir or f"{base}/geojson")
    return layers
