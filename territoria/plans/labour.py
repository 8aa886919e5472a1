"""Health workforce and hiring needs per department.

Both sources are pivoted on values found in the data (professions, job
families).  The pivot is written as conditional sums inside one ``groupBy``
per department so that a label absent from a department reads 0, and the
long form pairs every department with every discovered value without any
Cartesian join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from territoria.functions.numbers import is_digits, masked_count
from territoria.plans.geography import department_attributes, department_reference, load_commune_attributes
from territoria.sources.raw import read_raw

TOTAL_DEPARTMENT_LABEL = "Tout departement"
ALL_AGES = "tout_age"
ALL_SEXES = "tout sexe"


def discovered_values(df: DataFrame, column: str) -> list[str]:
    """Sorted distinct non-NULL values of a category column, to name columns."""
    return sorted(r[0] for r in df.select(column).where(F.col(column).isNotNull()).distinct().collect())


def pivot_long(df: DataFrame, keys: list[str], column: str, measures: dict[str, str],
               value_name: str) -> DataFrame:
    """Per key group and value found in `column`, the sum of each measure.

    A value without rows in the group is 0; a cell is NULL only when every
    row of the group has that value and a NULL measure.
    """
    sums = (df.groupBy(*keys, column)
            .agg(F.count("*").alias("_rows"), *[F.sum(m).alias(out) for out, m in measures.items()]).alias("s"))
    groups = df.groupBy(*keys).agg(F.count("*").alias("_all"))
    values = df.agg(F.sort_array(F.collect_set(column)).alias("_values"))
    cells = (groups.join(F.broadcast(values)).select(*keys, "_all", F.explode("_values").alias(value_name))).alias("g")
    same = [F.col(f"g.{k}").eqNullSafe(F.col(f"s.{k}")) for k in keys]
    same.append(F.col(f"g.{value_name}") == F.col(f"s.{column}"))
    others = F.when(F.coalesce(F.col("_rows"), F.lit(0)) < F.col("_all"), F.lit(0))
    return cells.join(sums, same, "left").select(
        *[F.col(f"g.{k}") for k in keys], F.col(f"g.{value_name}"),
        *[F.coalesce(F.col(f"s.{out}"), others).alias(out) for out in measures])


def pivot_wide(long: DataFrame, keys: list[str], column: str, values: list[str],
               measures: dict[str, str]) -> DataFrame:
    """The wide table of a long pivot: one column per (prefix, value).

    Names keep their spaces and accents in full; two names equal up to case
    would collide in Spark's case-insensitive resolution, so they are refused.
    """
    names = [f"{prefix}{v}" for v in values for prefix in measures.values()]
    seen: dict[str, str] = {}
    for name in names:
        if name.lower() in seen and seen[name.lower()] != name:
            raise ValueError(f"pivot columns {seen[name.lower()]!r} and {name!r} differ only by case")
        seen[name.lower()] = name
    aggs = [F.max(F.when(F.col(column) == v, F.col(out))).alias(f"{prefix}{v}")
            for v in values for out, prefix in measures.items()]
    return long.groupBy(*keys).agg(*aggs) if aggs else long.select(*keys).distinct()


# -- health ---------------------------------------------------------------

def health_headcount(health: DataFrame) -> DataFrame:
    return health.withColumn("effectif", F.col("effectif").cast("bigint"))


def health_by_department(health: DataFrame, dep_ref: DataFrame) -> DataFrame:
    """Headcount per (department, year, profession), every profession for every
    department-year present, with the department's names."""
    rows = health_headcount(health)
    long = pivot_long(rows, ["departement", "annee"], "profession_sante",
                      {"effectif": "effectif"}, "profession_sante")
    deps = department_attributes(dep_ref).withColumnRenamed("code_departement", "departement")
    return long.join(deps.drop("population_departement"), "departement", "left").select(
        "departement", "annee", "profession_sante", "effectif", "nom_departement", "code_region",
        "nom_region")


def health_region_mismatches(health: DataFrame) -> DataFrame:
    """Published region totals that differ from the sum of their departments."""
    keys = ["annee", "profession_sante", "libelle_region", "classe_age", "libelle_sexe"]
    rows = health_headcount(health)
    is_total = F.col("libelle_departement") == TOTAL_DEPARTMENT_LABEL
    details = (rows.where(F.col("libelle_departement").isNotNull() & ~is_total)
               .groupBy(*keys).agg(F.sum("effectif").alias("detail_sum")))
    totals = rows.where(is_total & F.col("effectif").isNotNull()).select(
        *keys, F.col("effectif").alias("total_effectif"))
    return (totals.join(details, [totals[k].eqNullSafe(details[k]) for k in keys])
            .select(*[totals[k] for k in keys], "detail_sum", "total_effectif")
            .where(F.col("total_effectif") != F.col("detail_sum")))


def health_all_rows(health: DataFrame) -> DataFrame:
    """Rows for all ages and sexes of actual departments (no subtotals)."""
    return (health_headcount(health)
            .where((F.col("classe_age") == ALL_AGES) & (F.col("libelle_sexe") == ALL_SEXES)
                   & (F.col("libelle_departement") != TOTAL_DEPARTMENT_LABEL)))


def health_density(health: DataFrame, dep_ref: DataFrame) -> DataFrame:
    """Professionals per 100,000 inhabitants per department, year and profession."""
    counts = (health_all_rows(health).groupBy("departement", "annee", "profession_sante")
              .agg(F.sum("effectif").alias("effectif"))
              .where(F.col("effectif").isNotNull()))
    pop = (dep_ref.groupBy(F.col("code_departement").alias("departement"))
           .agg(F.sum("population_departement").alias("population_departement")))
    per = F.when(F.col("population_departement") != 0,
                 F.col("effectif") * 100000 / F.col("population_departement"))
    return (counts.join(pop, "departement", "left")
            .select("departement", "annee", "profession_sante", "effectif",
                    "population_departement", per.cast("double").alias("per_100k")))


def health_trend(health: DataFrame) -> DataFrame:
    """National yearly headcount per profession and its change on the year before."""
    yearly = (health_all_rows(health).groupBy("profession_sante", "annee")
              .agg(F.sum("effectif").alias("effectif"))
              .withColumn("_y", F.col("annee").cast("int")))
    prev = yearly.select("profession_sante", (F.col("_y") + 1).alias("_y"),
                         F.col("effectif").alias("prev_effectif"))
    return (yearly.join(prev, ["profession_sante", "_y"], "left")
            .select("profession_sante", "annee", "effectif", "prev_effectif",
                    (F.col("effectif") - F.col("prev_effectif")).alias("change")))


# -- hiring -----------------------------------------------------------------

HIRING_MEASURES = {"besoins": "met", "besoins_saisonniers": "smet", "besoins_difficiles": "xmet"}
HIRING_PREFIXES = {"besoins": "besoins - ", "besoins_saisonniers": "besoins saisonniers - ",
                   "besoins_difficiles": "besoins difficiles - "}


def hiring_counts(hiring: DataFrame) -> DataFrame:
    return hiring.select(*[c for c in hiring.columns if c not in ("met", "smet", "xmet")],
                         *[masked_count(c).alias(c) for c in ("met", "smet", "xmet")])


def hiring_by_department(hiring: DataFrame, dep_ref: DataFrame) -> DataFrame:
    """Per department and job family: all, seasonal and difficult hiring projects."""
    rows = hiring_counts(hiring)
    long = pivot_long(rows, ["dept"], "lbl_fam_met", HIRING_MEASURES,
                      "libelle_famille_metier")
    deps = department_attributes(dep_ref).withColumnRenamed("code_departement", "dept")
    return (long.join(deps.drop("population_departement"), "dept", "left")
            .select(F.col("dept").alias("code_departement"), "libelle_famille_metier",
                    *HIRING_MEASURES, "nom_departement", "code_region", "nom_region"))


def hiring_difficulty(hiring: DataFrame) -> DataFrame:
    rows = hiring.where(is_digits("met") & is_digits("xmet")).select(
        "reg", F.col("met").cast("bigint").alias("met"), F.col("xmet").cast("bigint").alias("xmet"))
    return (rows.groupBy("reg")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.sum("met").alias("total_met"),
                 F.sum("xmet").alias("total_xmet"))
            .withColumn("difficult_share",
                        F.when(F.col("total_met") != 0, F.col("total_xmet") / F.col("total_met"))
                        .cast("double")))


def hiring_top_jobs(hiring: DataFrame, top: int = 5) -> DataFrame:
    jobs = (hiring.where(is_digits("met"))
            .groupBy("dept", "code_metier_bmo")
            .agg(F.sum(F.col("met").cast("bigint")).alias("met"),
                 F.min("nom_metier_bmo").alias("nom_metier_bmo")))
    rank = F.row_number().over(Window.partitionBy("dept").orderBy(F.desc("met"), "code_metier_bmo"))
    return (jobs.withColumn("rank", rank).where(F.col("rank") <= top)
            .select("dept", "rank", "code_metier_bmo", "nom_metier_bmo", "met"))


# ---------------------------------------------------------------------------

def _dep_ref(spark, raw_dir):
    return department_reference(load_commune_attributes(spark, raw_dir))


def run_health_workforce_by_department(spark: SparkSession, raw_dir: str) -> DataFrame:
    return health_by_department(read_raw(spark, raw_dir, "health_workforce"), _dep_ref(spark, raw_dir))


def run_check_health_region_totals(spark: SparkSession, raw_dir: str) -> DataFrame:
    return health_region_mismatches(read_raw(spark, raw_dir, "health_workforce"))


def run_health_density_by_department(spark: SparkSession, raw_dir: str) -> DataFrame:
    return health_density(read_raw(spark, raw_dir, "health_workforce"), _dep_ref(spark, raw_dir))


def run_health_workforce_trend(spark: SparkSession, raw_dir: str) -> DataFrame:
    return health_trend(read_raw(spark, raw_dir, "health_workforce"))


def run_hiring_needs_by_department(spark: SparkSession, raw_dir: str) -> DataFrame:
    return hiring_by_department(read_raw(spark, raw_dir, "hiring_needs"), _dep_ref(spark, raw_dir))


def run_hiring_difficulty_by_region(spark: SparkSession, raw_dir: str) -> DataFrame:
    return hiring_difficulty(read_raw(spark, raw_dir, "hiring_needs"))


def run_hiring_top_jobs_by_department(spark: SparkSession, raw_dir: str) -> DataFrame:
    return hiring_top_jobs(read_raw(spark, raw_dir, "hiring_needs"))
