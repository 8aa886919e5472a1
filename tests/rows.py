"""Builders of small raw tables for tests: every column is text unless typed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

MUTATION_COLUMNS = [
    "id_mutation", "date_mutation", "numero_disposition", "nature_mutation", "valeur_fonciere", "adresse_numero",
    "adresse_suffixe", "adresse_nom_voie", "adresse_code_voie", "code_postal", "code_commune", "nom_commune",
    "code_departement", "id_parcelle", "lot1_numero", "lot1_surface_carrez", "nombre_lots", "code_type_local",
    "type_local", "surface_reelle_bati", "nombre_pieces_principales", "code_nature_culture", "nature_culture",
    "surface_terrain", "longitude", "latitude", "millesime"]


def table(spark: SparkSession, columns: list[str], rows: list[dict], types: dict | None = None) -> DataFrame:
    types = types or {}
    ddl = ", ".join(f"`{c}` {types.get(c, 'string')}" for c in columns)
    return spark.createDataFrame([tuple(r.get(c) for c in columns) for r in rows], ddl)


def mutations(spark, rows):
    full = [{"millesime": 2024, "date_mutation": "2024-05-01", "code_departement": "75", **r} for r in rows]
    return table(spark, MUTATION_COLUMNS, full, {"millesime": "int"})


COMMUNE_COLUMNS = ["code", "nom", "type", "arrondissement", "departement", "region", "codes_postaux",
                   "population", "zone", "chef_lieu"]


def communes(spark, rows):
    full = [{"type": "commune-actuelle", "codes_postaux": [], "zone": "metro", **r} for r in rows]
    return table(spark, COMMUNE_COLUMNS, full, {"codes_postaux": "array<string>", "population": "bigint"})


def admin_units(spark, rows):
    return table(spark, ["code", "level", "nom", "departement", "region", "chef_lieu", "zone"], rows)


def postal_codes(spark, rows):
    return table(spark, ["code_commune_insee", "nom_de_la_commune", "code_postal", "libelle_d_acheminement",
                         "ligne_5", "_geopoint"], rows)


GEOMETRY = "struct<srid:int,parts:array<array<array<struct<x:double,y:double>>>>>"


def polygon(*rings, srid=2154):
    return {"srid": srid, "parts": [[[{"x": float(x), "y": float(y)} for x, y in ring] for ring in rings]]}


def square(x, y, size=1.0):
    return polygon([(x, y), (x + size, y), (x + size, y + size), (x, y + size), (x, y)])


def boundaries(spark, rows):
    return table(spark, ["code", "layer", "insee_com", "nom", "typ_iris", "iris", "population", "geometry"],
                 rows, {"population": "bigint", "geometry": GEOMETRY})
