"""Data-quality checks and profiles of the raw and prepared tables.

Each check returns its violating rows (empty means passed).  The report
evaluates all of them and counts violations; with an output folder it also
keeps each check's rows for inspection.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from territoria.functions.codes import pad_code
from territoria.operators.quality import (duplicate_keys, missing_values, several_values,
                                          unexpected_count, values_per_key)
from territoria.plans.census import dictionary_conflicts
from territoria.plans.geography import (CURRENT_TYPES, load_commune_reference, postal_code_departments)
from territoria.plans.labour import health_region_mismatches
from territoria.plans.sales import duplicate_mutation_rows, mutation_price_conflicts
from territoria.sources.raw import read_raw
from territoria.sources.sink import write_table

EXPECTED_COMMUNES = 35074
# Identifying columns that every row of a source must carry.
REQUIRED_COLUMNS = [
    ("property_mutations", "id_mutation"), ("property_mutations", "code_commune"),
    ("postal_codes", "code_postal"), ("postal_codes", "code_commune_insee"),
    ("scot_members", "insee_commune"), ("tourism_places", "nom_du_poi"), ("income_communes", "codgeo"),
]
HIERARCHY_LEVELS = (("arrondissement", "arrondissement"), ("departement", "departement"), ("region", "region"))


def commune_code_duplicates(communes: DataFrame) -> DataFrame:
    return duplicate_keys(communes.where(F.col("type") == "commune-actuelle"), ["code"])


def admin_code_duplicates(admin_units: DataFrame) -> DataFrame:
    return duplicate_keys(admin_units, ["level", "code"])


def commune_reference_duplicates(commune_ref: DataFrame) -> DataFrame:
    return duplicate_keys(commune_ref, ["code_commune"])


def postal_department_duplicates(postal_departments: DataFrame) -> DataFrame:
    return duplicate_keys(postal_departments, ["code_postal"])


def commune_positions(postal_codes: DataFrame) -> DataFrame:
    return several_values(postal_codes, ["code_commune_insee"], "_geopoint", "n_positions")


def commune_count(commune_ref: DataFrame, expected: int = EXPECTED_COMMUNES) -> DataFrame:
    return unexpected_count(commune_ref, "code_commune", expected, "commune_count")


def hierarchy_orphans(communes: DataFrame, admin_units: DataFrame) -> DataFrame:
    current = communes.where(F.col("type").isin(*CURRENT_TYPES))
    parts = []
    for level, column in HIERARCHY_LEVELS:
        known = admin_units.where(F.col("level") == level).select(F.col("code").alias("missing_code")).distinct()
        parts.append(current.where(F.col(column).isNotNull())
                     .select("code", F.lit(level).alias("missing_level"), F.col(column).alias("missing_code"))
                     .join(known, "missing_code", "left_anti"))
    return reduce(DataFrame.unionByName, parts).select("code", "missing_level", "missing_code").distinct()


def missing_keys(tables: dict[str, DataFrame]) -> DataFrame:
    by_table: dict[str, list[str]] = {}
    for table, column in REQUIRED_COLUMNS:
        by_table.setdefault(table, []).append(column)
    return reduce(DataFrame.unionByName,
                  [missing_values(tables[t], t, cols) for t, cols in by_table.items()])


def postal_codes_with_many_communes(postal_codes: DataFrame) -> DataFrame:
    return values_per_key(postal_codes, "code_postal", "code_commune_insee", "communes", "n_communes")


def communes_with_many_postal_codes(postal_codes: DataFrame) -> DataFrame:
    return values_per_key(postal_codes, "code_commune_insee", "code_postal", "postal_codes", "n_postal_codes")


def postal_codes_straddling(postal_codes: DataFrame, communes: DataFrame) -> DataFrame:
    current = communes.where(F.col("type") == "commune-actuelle").select(
        F.col("code").alias("code_commune_insee"), "departement", "region")
    return (postal_codes.select(pad_code("code_postal", 5).alias("code_postal"), "code_commune_insee")
            .join(current, "code_commune_insee")
            .groupBy("code_postal")
            .agg(F.countDistinct("departement").alias("n_departements"),
                 F.countDistinct("region").alias("n_regions"))
            .where((F.col("n_departements") > 1) | (F.col("n_regions") > 1)))


class Checks:
    """All checks over one raw layer, each a lazy DataFrame of violations."""

    def __init__(self, spark: SparkSession, raw_dir: str):
        self.spark, self.raw_dir = spark, raw_dir

    def raw(self, name):
        return read_raw(self.spark, self.raw_dir, name)

    def all(self) -> dict[str, DataFrame]:
        ref = load_commune_reference(self.spark, self.raw_dir)
        return {
            "check_commune_code_unique": commune_code_duplicates(self.raw("communes")),
            "check_admin_unit_code_unique": admin_code_duplicates(self.raw("admin_units")),
            "check_commune_reference_unique": commune_reference_duplicates(ref),
            "check_postal_department_unique": postal_department_duplicates(
                postal_code_departments(self.raw("postal_codes"), self.raw("admin_units"))),
            "check_commune_single_position": commune_positions(self.raw("postal_codes")),
            "check_commune_count": commune_count(ref),
            "check_mutation_single_price": mutation_price_conflicts(self.raw("property_mutations")),
            "check_duplicate_mutation_rows": duplicate_mutation_rows(self.raw("property_mutations")),
            "check_health_region_totals": health_region_mismatches(self.raw("health_workforce")),
            "check_dictionary_code_conflicts": dictionary_conflicts(self.raw("census_dictionary")),
            "check_hierarchy_orphans": hierarchy_orphans(self.raw("communes"), self.raw("admin_units")),
            "check_missing_keys": missing_keys({t: self.raw(t) for t, _ in REQUIRED_COLUMNS}),
        }


def quality_report(checks: dict[str, DataFrame], keep_dir: str | None = None) -> DataFrame:
    """One row per check with its number of violations (the summed missing
    values for the missing-key check).  With `keep_dir`, each check's rows are
    written there first and the counts read from the written copies."""
    spark = next(iter(checks.values())).sparkSession
    counts = []
    for name, df in checks.items():
        if keep_dir:
            path = os.path.join(keep_dir, name)
            write_table(df, path)
            df = spark.read.parquet(path)
        if name == "check_missing_keys":
            n = df.agg(F.coalesce(F.sum("n_missing"), F.lit(0)).cast("bigint").alias("n"))
        else:
            n = df.agg(F.count(F.lit(1)).cast("bigint").alias("n"))
        counts.append(n.select(F.lit(name).alias("check_name"), F.col("n").alias("n_violations")))
    return (reduce(DataFrame.unionByName, counts)
            .withColumn("passed", F.col("n_violations") == 0))


# ---------------------------------------------------------------------------

def run_check_commune_code_unique(spark, raw_dir):
    return commune_code_duplicates(read_raw(spark, raw_dir, "communes"))


def run_check_admin_unit_code_unique(spark, raw_dir):
    return admin_code_duplicates(read_raw(spark, raw_dir, "admin_units"))


def run_check_commune_reference_unique(spark, raw_dir):
    return commune_reference_duplicates(load_commune_reference(spark, raw_dir))


def run_check_postal_department_unique(spark, raw_dir):
    return postal_department_duplicates(postal_code_departments(read_raw(spark, raw_dir, "postal_codes"),
                                                                read_raw(spark, raw_dir, "admin_units")))


def run_check_commune_single_position(spark, raw_dir):
    return commune_positions(read_raw(spark, raw_dir, "postal_codes"))


def run_check_commune_count(spark, raw_dir, expected: int = EXPECTED_COMMUNES):
    return commune_count(load_commune_reference(spark, raw_dir), expected)


def run_check_hierarchy_orphans(spark, raw_dir):
    return hierarchy_orphans(read_raw(spark, raw_dir, "communes"), read_raw(spark, raw_dir, "admin_units"))


def run_check_missing_keys(spark, raw_dir):
    return missing_keys({t: read_raw(spark, raw_dir, t) for t, _ in REQUIRED_COLUMNS})


def run_quality_report(spark, raw_dir, keep_dir: str | None = None):
    return quality_report(Checks(spark, raw_dir).all(), keep_dir)


def run_postal_codes_with_many_communes(spark, raw_dir):
    return postal_codes_with_many_communes(read_raw(spark, raw_dir, "postal_codes"))


def run_communes_with_many_postal_codes(spark, raw_dir):
    return communes_with_many_postal_codes(read_raw(spark, raw_dir, "postal_codes"))


def run_postal_codes_straddling_levels(spark, raw_dir):
    return postal_codes_straddling(read_raw(spark, raw_dir, "postal_codes"), read_raw(spark, raw_dir, "communes"))
