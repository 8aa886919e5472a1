"""Bulk load of the raw sources and the build of every prepared table.

Both jobs are resumable: an output counts as done only when its folder holds
the commit marker of a successful write, so a stop at any point leads to a
rerun of the unfinished outputs only, and the final tables equal those of an
uninterrupted run.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from territoria.plans import census, geography, income, labour, outlines, places, sales
from territoria.sources.delimited import read_delimited
from territoria.sources.json_docs import read_json_documents
from territoria.sources.shapefile import read_shapefiles
from territoria.sources.raw import RAW_TABLES, dev_name, read_raw, read_source
from territoria.sources.sink import count_rows, is_complete, write_table
from territoria.session import work_dir

FORMATS = ("parquet", "csv", "json", "shape")
STATUS_SCHEMA = "table_name string, file_format string, status string, n_rows bigint"
MANIFEST_SCHEMA = "name string, path string, file_format string, delimiter string, production_only boolean"


@dataclass
class Source:
    """One entry of the source manifest."""
    name: str
    path: str
    format: str = "parquet"          # parquet, csv, json or shape
    options: dict = field(default_factory=dict)
    production_only: bool = False
    dev_path: str | None = None      # development sample, when it differs


def read_entry(spark: SparkSession, source: Source, production: bool) -> DataFrame:
    path = source.path if production or not source.dev_path else source.dev_path
    if source.format == "parquet":
        return spark.read.parquet(path)
    if source.format == "csv":
        return read_delimited(spark, path, **source.options)
    if source.format == "json":
        return read_json_documents(spark, path, **source.options)
    if source.format == "shape":
        return read_shapefiles(spark, path, **source.options)
    raise ValueError(f"unknown source format {source.format!r} for {source.name}")


def read_manifest(spark: SparkSession, path: str) -> list[Source]:
    """The entries of a manifest: a JSON array of objects with name, path,
    file_format ('csv', 'json', 'shape' or 'parquet'), delimiter (of 'csv'; a comma
    if missing) and production_only (false if missing).  A relative path starts
    at the manifest's folder.

    Every entry is checked before any is loaded: an unknown format, a missing
    name or path, or a repeated name is an error.
    """
    entries = spark.read.schema(MANIFEST_SCHEMA).option("multiLine", True).option("mode", "FAILFAST").json(path).collect()
    sources = []
    for entry in entries:
        if not entry["name"] or not entry["path"] or entry["name"] in {s.name for s in sources}:
            raise ValueError(f"manifest {path}: an entry lacks a name or path, or repeats one: {entry.asDict()}")
        if entry["file_format"] not in FORMATS:
            raise ValueError(f"unknown source format {entry['file_format']!r} for {entry['name']}")
        # Fields may hold line breaks, so files aren't split; large sources come in several files.
        options = {"sep": entry["delimiter"] or ",", "multi_line": True} if entry["file_format"] == "csv" else {}
        sources.append(Source(entry["name"], os.path.join(os.path.dirname(path), entry["path"]), entry["file_format"], options,
                              bool(entry["production_only"])))
    return sources


def ingest_sources(spark: SparkSession, manifest: list[Source], raw_dir: str,
                   production: bool = True) -> DataFrame:
    """Load each manifest entry into the raw layer unless its output is complete.

    Development mode writes ``<name>_dev`` tables from the samples and skips
    production-only entries.  Returns one status row per entry.
    """
    statuses = []
    for source in manifest:
        name = source.name if production else dev_name(source.name)
        out = os.path.join(raw_dir, name)
        if not production and source.production_only:
            statuses.append((source.name, source.format, "skipped", None))
        elif is_complete(spark, out):
            statuses.append((source.name, source.format, "skipped", count_rows(spark, out)))
        else:
            write_table(read_entry(spark, source, production), out)
            statuses.append((source.name, source.format, "loaded", count_rows(spark, out)))
    return spark.createDataFrame(statuses, STATUS_SCHEMA)


def parquet_manifest(source_dir: str) -> list[Source]:
    """Manifest of the twelve raw sources delivered as Parquet files."""
    return [Source(name, os.path.join(source_dir, f"{name}.parquet")) for name in RAW_TABLES]


# ---------------------------------------------------------------------------
# Build of the prepared tables

BUILD_ORDER = [
    "commune_reference", "department_reference", "iris_reference", "postal_code_communes",
    "postal_code_departments", "postal_code_central_commune", "scot_summary", "property_sales",
    "property_sales_enriched", "census_dwellings_decoded", "census_occupancy_totals",
    "census_crosstab_communes", "census_crosstab_iris", "census_crosstab_departements",
    "income_by_commune", "health_workforce_by_department", "hiring_needs_by_department",
    "tourism_places_clean",
]


SAMPLED_TABLES = ("property_mutations", "dwellings")


class Builder:
    """Builds the prepared tables in dependency order into `out_dir`.

    Tables that others join (the commune, department and IRIS dimensions,
    the per-sale table, the decoded dwellings) are read back from their
    written copy, so each is computed once.  With `dev_dir`, transactions and
    dwellings come from the development samples stored there.
    """

    def __init__(self, spark: SparkSession, raw_dir: str, out_dir: str, dev_dir: str | None = None):
        self.spark, self.raw_dir, self.out_dir, self.dev_dir = spark, raw_dir, out_dir, dev_dir
        self._dictionary = None

    def raw(self, name: str) -> DataFrame:
        if self.dev_dir and name in SAMPLED_TABLES:
            return read_source(self.spark, self.dev_dir, name, production=False)
        return read_raw(self.spark, self.raw_dir, name)

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(os.path.join(self.out_dir, name))

    def dictionary(self) -> census.Dictionary:
        if self._dictionary is None:
            self._dictionary = census.Dictionary(self.raw("census_dictionary"),
                                                 census.coded_columns(self.raw("dwellings")))
        return self._dictionary

    # each method returns (DataFrame, partition columns)
    def commune_reference(self):
        return geography.commune_reference(self.raw("communes"), self.raw("admin_units"),
                                           self.raw("postal_codes"), self.raw("boundaries")), None

    def department_reference(self):
        ref = self.table("commune_reference")
        merged = outlines.department_outlines(self.raw("communes"), ref).select(
            "code_departement", F.col("geometry").alias("contour_departement"))
        return geography.department_reference(ref).join(merged, "code_departement", "left"), None

    def iris_reference(self):
        return geography.iris_reference(self.raw("boundaries"), self.table("commune_reference")), None

    def postal_code_communes(self):
        return geography.postal_code_communes(self.raw("postal_codes")), None

    def postal_code_departments(self):
        return geography.postal_code_departments(self.raw("postal_codes"), self.raw("admin_units")), None

    def postal_code_central_commune(self):
        return geography.postal_code_central_commune(self.raw("postal_codes"), self.table("commune_reference"),
                                                     self.raw("admin_units")), None

    def scot_summary(self):
        ref = self.table("commune_reference")
        merged = outlines.scot_outlines(self.raw("scot_members"), ref).select(
            "id_scot", "siren_epci", "scot", F.col("geometry").alias("contour"))
        summary = geography.scot_summary(self.raw("scot_members"), ref, self.raw("admin_units"))
        same = (F.col("scot_code").eqNullSafe(F.col("id_scot")) & F.col("siren").eqNullSafe(F.col("siren_epci"))
                & F.col("scot_name").eqNullSafe(F.col("scot")))
        return summary.join(merged, same, "left").select(*summary.columns, "contour"), None

    def property_sales(self):
        return sales.property_sales(self.raw("property_mutations"), self.table("commune_reference")), ["millesime"]

    def property_sales_enriched(self):
        per_sale = self.table("property_sales")
        return sales.property_sales_enriched(per_sale, sales.sale_price_knn_mean(per_sale)), ["millesime"]

    def census_dwellings_decoded(self):
        return census.decode_dwellings(self.raw("dwellings"), self.dictionary()), None

    def census_occupancy_totals(self):
        return census.census_occupancy(self.table("census_dwellings_decoded"), self.table("commune_reference")), None

    def _crosstab(self, area):
        return census.crosstab(self.table("census_dwellings_decoded"), self.dictionary(), area)

    def census_crosstab_communes(self):
        return self._crosstab("code_commune_insee"), None

    def census_crosstab_iris(self):
        return self._crosstab("code_iris"), None

    def census_crosstab_departements(self):
        return census.department_rollup(self.table("census_crosstab_communes"), self.table("commune_reference"),
                                        "code_commune_insee", ["theme", "variable", "label"], ["weight"]), None

    def income_by_commune(self):
        ref = self.table("commune_reference")
        indicators = income.income_by_commune(self.raw("income_communes"), ref).drop(*geography.HIERARCHY)
        return indicators.join(geography.commune_rows(ref), "code_commune"), None

    def health_workforce_by_department(self):
        return labour.health_by_department(self.raw("health_workforce"), self.table("department_reference")), None

    def hiring_needs_by_department(self):
        return labour.hiring_by_department(self.raw("hiring_needs"), self.table("department_reference")), None

    def tourism_places_clean(self):
        return places.tourism_places_clean(self.raw("tourism_places")), None

    def _write_once(self, df: DataFrame, *parts: str) -> DataFrame:
        path = os.path.join(self.out_dir, *parts)
        if not is_complete(self.spark, path):
            write_table(df, path)
        return self.spark.read.parquet(path)

    def wide_tables(self) -> None:
        """Wide forms beside the long ones: one census table per theme and level
        (communes, IRIS, departments), and the health and hiring pivots."""
        decoded, dictionary = self.table("census_dwellings_decoded"), self.dictionary()
        occupancy = self.table("census_occupancy_totals")
        ref = self.table("commune_reference")
        # Each level's cells are counted once and stored; its theme tables select from them.
        commune_wide = self._write_once(census.crosstab_wide(decoded, dictionary, "code_commune_insee"),
                                        "wide", "census_cells_communes")
        iris_wide = self._write_once(census.crosstab_wide(decoded, dictionary, "code_iris"),
                                     "wide", "census_cells_iris")
        commune_totals = (occupancy.where(F.col("level") == "commune")
                          .withColumnRenamed("area_code", "code_commune_insee").drop("level"))
        levels = [("communes", "code_commune_insee", commune_wide, commune_totals,
                   geography.commune_rows(ref), "code_commune"),
                  ("iris", "code_iris", iris_wide,
                   occupancy.where(F.col("level") == "iris").withColumnRenamed("area_code", "code_iris").drop("level"),
                   self.table("iris_reference"), "code_iris_2024")]
        dep = self._write_once(census.department_wide(commune_wide, commune_totals, dictionary, ref),
                               "wide", "census_cells_departements")
        levels.append(("departements", "code_departement", dep.drop(*census.TOTAL_COLUMNS),
                       dep.select("code_departement", *census.TOTAL_COLUMNS),
                       geography.department_attributes(self.table("department_reference")), "code_departement"))
        for suffix, area, wide, totals, dim, dim_key in levels:
            for theme, df in census.theme_tables(wide, totals, dictionary, area, dim, dim_key).items():
                self._write_once(df, "themes", f"{theme}_{suffix}")
        health = self.table("health_workforce_by_department")
        professions = labour.discovered_values(health, "profession_sante")
        self._write_once(labour.pivot_wide(health, ["departement", "annee", "nom_departement", "code_region",
                                                    "nom_region"], "profession_sante", professions,
                                           {"effectif": ""}), "wide", "health_workforce_by_department")
        hiring = self.table("hiring_needs_by_department")
        families = labour.discovered_values(hiring, "libelle_famille_metier")
        self._write_once(labour.pivot_wide(hiring, ["code_departement", "nom_departement", "code_region",
                                                    "nom_region"], "libelle_famille_metier", families,
                                           labour.HIRING_PREFIXES), "wide", "hiring_needs_by_department")

    def build(self, names: list[str] | None = None) -> DataFrame:
        rows = []
        for name in names or BUILD_ORDER:
            path = os.path.join(self.out_dir, name)
            if not is_complete(self.spark, path):
                df, partition_by = getattr(self, name)()
                write_table(df, path, partition_by)
            rows.append((name, count_rows(self.spark, path)))
        return self.spark.createDataFrame(rows, "table_name string, n_rows bigint")


def build_all_tables(spark: SparkSession, raw_dir: str, out_dir: str, wide_tables: bool = True) -> DataFrame:
    builder = Builder(spark, raw_dir, out_dir)
    report = builder.build()
    if wide_tables:
        builder.wide_tables()
    return report


def write_dev_samples(spark: SparkSession, raw_dir: str, dev_dir: str, departement: str) -> None:
    """Store one department's transactions and its region's dwellings under development names."""
    unit = (read_raw(spark, raw_dir, "admin_units")
            .where((F.col("level") == "departement") & (F.col("code") == departement)).agg(F.min("region")).first())
    samples = {"property_mutations": sales.dev_sample(read_raw(spark, raw_dir, "property_mutations"), departement),
               "dwellings": census.dev_sample(read_raw(spark, raw_dir, "dwellings"),
                                              read_raw(spark, raw_dir, "communes"), unit[0])}
    for name, sample in samples.items():
        write_table(sample, os.path.join(dev_dir, dev_name(name)))


def development_build(spark: SparkSession, raw_dir: str, dev_dir: str, departement: str = "34") -> DataFrame:
    """Build every prepared table from the development samples.  Samples and
    tables live in a folder per department in `dev_dir`, apart from each other
    and from those of a full build."""
    dev_dir = os.path.join(dev_dir, departement)
    write_dev_samples(spark, raw_dir, dev_dir, departement)
    return Builder(spark, raw_dir, os.path.join(dev_dir, "prepared"), dev_dir).build()


def run_development_build(spark: SparkSession, raw_dir: str, dev_dir: str | None = None) -> DataFrame:
    return development_build(spark, raw_dir, dev_dir or work_dir(spark, "development", fresh=True))


def run_build_all_tables(spark: SparkSession, raw_dir: str, out_dir: str | None = None) -> DataFrame:
    return build_all_tables(spark, raw_dir, out_dir or work_dir(spark, "prepared", fresh=True))


def run_raw_sources_ingest(spark: SparkSession, raw_dir: str, layer_dir: str | None = None) -> DataFrame:
    layer_dir = layer_dir or work_dir(spark, "raw_layer", fresh=True)
    return ingest_sources(spark, parquet_manifest(raw_dir), layer_dir, production=True).drop("file_format")
