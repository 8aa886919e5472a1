"""Census dwelling records: dictionary decoding, occupancy totals and the
weighted cross-tabulation of every theme variable by label.

The code dictionary is a small national list that decides the output
columns, so it is read once on the driver and turned into literal maps and
conditional sums.  Each cross-tabulation is then a single scan of the
dwellings and a single ``groupBy`` on the area: map-side partial aggregation
sends one row per area and task through the shuffle, whatever the skew of
the areas.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from territoria.functions.codes import pad_code
from territoria.functions.geo import polygon_area_sql
from territoria.functions.numbers import round_half_away
from territoria.plans.geography import admin_names, commune_lookup, load_commune_attributes
from territoria.sources.raw import read_raw

IGNORED_THEME = "IGNORE"
KEY_COLUMNS = ("commune", "arm", "iris", "catl", "ipondl")
NO_DISTRICT = "ZZZZZ"
UNDIVIDED_IRIS = "ZZZZZZZZZ"
# Occupancy codes of CATL: main residence, occasional, secondary, vacant.
OCCUPANCY = (("n_main", "1"), ("n_occasional", "2"), ("n_secondary", "3"), ("n_vacant", "4"))
TOTAL_COLUMNS = [name for name, _ in OCCUPANCY] + ["n_total"]
# Names of the occupancy totals in the wide per-theme tables.
WIDE_TOTAL_NAMES = {
    "n_main": "nombre_de_menage_base_ou_logements_occupee",
    "n_occasional": "nombre_de_logements_occasionnels",
    "n_secondary": "nombre_de_logements_residences_secondaires",
    "n_vacant": "nombre_de_logements_vacants",
    "n_total": "nombre_de_logements_total_tous_status_occupation",
}


def dictionary_themes(dictionary: DataFrame) -> DataFrame:
    """(theme, cod_var, code, label) of the themed variables, codes padded to 3."""
    return (dictionary.where(F.col("theme").isNotNull() & (F.col("theme") != IGNORED_THEME))
            .select("theme", "cod_var", pad_code("cod_mod", 3).alias("code"),
                    F.col("libelle_a_afficher_apres_aggregation").alias("label"))
            .distinct())


def dictionary_conflicts(dictionary: DataFrame) -> DataFrame:
    """(variable, normalised code) pairs that map to several labels, any theme."""
    return (dictionary.select("cod_var", pad_code("cod_mod", 3).alias("code"),
                              "libelle_a_afficher_apres_aggregation")
            .groupBy("cod_var", "code")
            .agg(F.countDistinct("libelle_a_afficher_apres_aggregation").alias("n_labels"))
            .where(F.col("n_labels") > 1))


class Dictionary:
    """The themed code list, read once: decoding maps and the label cells."""

    def __init__(self, dictionary: DataFrame, coded_columns: list[str]):
        rows = dictionary_themes(dictionary).orderBy("theme", "cod_var", "code", "label").collect()
        self.maps: dict[str, dict[str, str]] = {}
        self.labels: dict[str, list[str]] = {}
        self.theme_of: dict[str, str] = {}
        for r in rows:
            var = r["cod_var"]
            current = self.maps.setdefault(var, {})
            if r["code"] in current and current[r["code"]] != r["label"]:
                raise ValueError(f"code {r['code']!r} of {var} maps to two labels")
            current[r["code"]] = r["label"]
            if r["label"] is not None and r["label"] not in self.labels.setdefault(var, []):
                self.labels[var].append(r["label"])
            self.theme_of.setdefault(var, r["theme"])
        by_lower = {v.lower(): v for v in self.maps}
        self.columns = coded_columns
        self.variable_of = {c: by_lower.get(c) for c in coded_columns}
        # One cell per (theme, variable, label) whose variable is a dwelling column.
        self.cells = [(self.theme_of[var], var, label)
                      for c in coded_columns if (var := self.variable_of[c]) is not None
                      for label in sorted(self.labels.get(var, []))]

    def decode(self, column: str):
        var = self.variable_of.get(column)
        if var is None:
            return F.lit(None).cast("string")
        mapping = F.create_map(*[F.lit(x) for kv in sorted(self.maps[var].items()) for x in kv])
        return F.try_element_at(mapping, pad_code(F.col(column), 3))


def coded_columns(dwellings: DataFrame) -> list[str]:
    return [c for c in dwellings.columns if c not in KEY_COLUMNS]


def _area_keys() -> list:
    commune_key = F.when(F.col("arm").isNull() | (F.col("arm") == NO_DISTRICT),
                         F.col("commune")).otherwise(F.col("arm"))
    iris_key = F.when(F.col("iris") == UNDIVIDED_IRIS,
                      F.concat_ws("", F.col("commune"), F.lit("0000"))).otherwise(F.col("iris"))
    return [commune_key.alias("code_commune_insee"), F.col("catl"), iris_key.alias("code_iris")]


def decode_dwellings(dwellings: DataFrame, dictionary: Dictionary) -> DataFrame:
    """One row per dwelling: area keys, occupancy, labels and integer weight
    (the exact decimal weight rounded half away from zero)."""
    return dwellings.select(
        *_area_keys(),
        *[dictionary.decode(c).alias(c) for c in dictionary.columns],
        round_half_away(F.col("ipondl").cast("decimal(38,18)")).alias("poids_du_logement"))


def _occupancy_sums() -> list[Column]:
    w = F.col("poids_du_logement")
    return [*[F.coalesce(F.sum(F.when(F.col("catl") == code, w)), F.lit(0)).alias(name) for name, code in OCCUPANCY],
            F.coalesce(F.sum(w), F.lit(0)).alias("n_total")]


def occupancy_totals(decoded: DataFrame, area_col: str) -> DataFrame:
    """Weighted dwellings by occupancy status per area; 0 when none."""
    return decoded.groupBy(area_col).agg(*_occupancy_sums())


def department_rollup(per_commune: DataFrame, commune_ref: DataFrame, commune_col: str,
                      keys: list[str], measures: list[str]) -> DataFrame:
    """Sum commune rows up to their department; communes without one drop out."""
    deps = (commune_lookup(commune_ref)
            .select(F.col("code_commune").alias(commune_col), "code_departement")
            .where(F.col("code_departement").isNotNull()))
    return (per_commune.join(deps, commune_col).groupBy("code_departement", *keys)
            .agg(*[F.sum(m).alias(m) for m in measures]))


def census_occupancy(decoded: DataFrame, commune_ref: DataFrame) -> DataFrame:
    """Occupancy totals at commune, IRIS and department level, all from one pass
    over the dwellings; communes without a department count in the first two."""
    departments = commune_lookup(commune_ref).select(
        F.col("code_commune").alias("code_commune_insee"), "code_departement")
    areas = [F.col(c) for c in ("code_commune_insee", "code_iris", "code_departement")]
    level = (F.when(F.grouping("code_commune_insee") == 0, "commune")
             .when(F.grouping("code_iris") == 0, "iris").otherwise("departement"))
    return (decoded.join(departments, "code_commune_insee", "left")
            .groupingSets([[a] for a in areas], *areas).agg(level.alias("level"), *_occupancy_sums())
            .where("level <> 'departement' or code_departement is not null")
            .select("level", F.coalesce(*areas).alias("area_code"),
                    *[F.col(c).cast("bigint").alias(c) for c in TOTAL_COLUMNS]))


def crosstab_wide(decoded: DataFrame, dictionary: Dictionary, area_col: str,
                  weight: str = "poids_du_logement", zero_fill: bool = True) -> DataFrame:
    """Per area, one weighted count per (variable, label) cell, named ``c<i>``.

    With `zero_fill`, a cell is 0 when the area has decoded values of the
    variable but none equal to the label, and NULL when the area has no
    decoded value of the variable at all.  Without it, cells without a
    matching dwelling are NULL.
    """
    w = F.col(weight)
    aggs = []
    for i, (_, var, label) in enumerate(dictionary.cells):
        col = F.col(_column_of(dictionary, var))
        cell = F.when(col == label, w)
        if zero_fill:
            cell = cell.when(col.isNotNull(), F.lit(0))
        aggs.append(F.sum(cell).alias(f"c{i}"))
    return decoded.where(F.col(area_col).isNotNull()).groupBy(area_col).agg(*aggs)


def _column_of(dictionary: Dictionary, var: str) -> str:
    return next(c for c, v in dictionary.variable_of.items() if v == var)


def _label_rows(decoded: DataFrame, dictionary: Dictionary, area_col: str, weight: str) -> DataFrame:
    """(area, variable, label, weight) per dwelling and decoded variable; NULL labels dropped."""
    cells = F.array(*[F.struct(F.lit(dictionary.variable_of[c]).alias("variable"), F.col(c).alias("label"))
                      for c in dictionary.columns if dictionary.variable_of.get(c)])
    return (decoded.where(F.col(area_col).isNotNull())
            .select(area_col, F.col(weight).alias("_w"), F.explode(cells).alias("_c"))
            .select(area_col, "_c.variable", "_c.label", "_w")
            .where(F.col("label").isNotNull()))


def crosstab_long(wide: DataFrame, dictionary: Dictionary, area_col: str) -> DataFrame:
    """Long form (area, theme, variable, label, weight) of a wide cross-tab,
    keeping the cells that are not NULL."""
    cells = F.array(*[F.struct(F.lit(t).alias("theme"), F.lit(v).alias("variable"),
                               F.lit(lbl).alias("label"), F.col(f"c{i}").cast("bigint").alias("weight"))
                      for i, (t, v, lbl) in enumerate(dictionary.cells)])
    return (wide.select(area_col, F.explode(cells).alias("_c"))
            .select(area_col, "_c.theme", "_c.variable", "_c.label", "_c.weight")
            .where(F.col("weight").isNotNull()))


def crosstab(decoded: DataFrame, dictionary: Dictionary, area_col: str) -> DataFrame:
    """Long-form weighted cross-tab (area, theme, variable, label, weight):
    one conditional-sum aggregate over the dwellings, then unpivoted."""
    return crosstab_long(crosstab_wide(decoded, dictionary, area_col), dictionary, area_col)


def theme_tables(wide: DataFrame, totals: DataFrame, dictionary: Dictionary, area_col: str,
                 dimension: DataFrame, dimension_key: str) -> dict[str, DataFrame]:
    """One wide table per theme: occupancy totals, one column per label, then
    the dimension's columns (areas missing from the dimension are kept)."""
    tables = {}
    themes = sorted({t for t, _, _ in dictionary.cells})
    for theme in themes:
        cols, seen = [], set()
        for i, (t, var, label) in enumerate(dictionary.cells):
            if t != theme:
                continue
            name = label if label.lower() not in seen else f"{var.lower()}_{label}"
            seen.add(name.lower())
            cols.append(F.col(f"c{i}").alias(name))
        base = (wide.select(area_col, *cols)
                .join(totals.select(area_col, *[F.col(c).alias(WIDE_TOTAL_NAMES[c]) for c in TOTAL_COLUMNS]),
                      area_col, "full_outer"))
        dim = dimension.withColumnRenamed(dimension_key, area_col)
        tables[theme] = base.join(dim, area_col, "left")
    return tables


def publish_theme_views(decoded: DataFrame, dictionary: Dictionary, suffix: str = "_renomee") -> list[str]:
    """Register one temporary view per theme over the decoded dwellings: the
    area keys, occupancy, weight and that theme's decoded variables."""
    names = []
    for theme in sorted({t for t, _, _ in dictionary.cells}):
        columns = [c for c in dictionary.columns
                   if dictionary.variable_of.get(c) and dictionary.theme_of[dictionary.variable_of[c]] == theme]
        decoded.select("code_commune_insee", "catl", "code_iris", *columns, "poids_du_logement") \
            .createOrReplaceTempView(f"{theme}{suffix}")
        names.append(f"{theme}{suffix}")
    return names


def department_wide(commune_wide: DataFrame, commune_totals: DataFrame, dictionary: Dictionary,
                    commune_ref: DataFrame) -> DataFrame:
    """Commune cells and totals summed up to departments (communes without one drop out)."""
    cells = [f"c{i}" for i in range(len(dictionary.cells))]
    base = commune_wide.join(commune_totals, "code_commune_insee", "full_outer")
    return department_rollup(base, commune_ref, "code_commune_insee", [], cells + TOTAL_COLUMNS)


def label_totals(dwellings: DataFrame, dictionary: Dictionary) -> DataFrame:
    """(commune, variable, label, weight) with exact decimal weights summed, then
    rounded half away from zero; only combinations with a matching dwelling."""
    decoded = dwellings.select(
        _area_keys()[0], *[dictionary.decode(c).alias(c) for c in dictionary.columns],
        F.col("ipondl").cast("decimal(38,18)").alias("_w"))
    return (_label_rows(decoded, dictionary, "code_commune_insee", "_w")
            .groupBy("code_commune_insee", "variable", "label")
            .agg(round_half_away(F.sum("_w")).alias("weight")))


def vacancy_rates(occupancy: DataFrame, admin_units: DataFrame) -> DataFrame:
    names = admin_names(admin_units, "departement").select(
        F.col("code").alias("code_departement"), F.col("nom").alias("nom_departement"))
    deps = occupancy.where(F.col("level") == "departement").select(
        F.col("area_code").alias("code_departement"), "n_total", "n_vacant", "n_secondary")
    def rate(c):
        return F.when(F.col("n_total") != 0, F.col(c) / F.col("n_total"))
    return (deps.join(names, "code_departement", "left")
            .select("code_departement", "nom_departement", "n_total",
                    rate("n_vacant").cast("double").alias("vacancy_rate"),
                    rate("n_secondary").cast("double").alias("secondary_rate")))


def iris_density(occupancy: DataFrame, boundaries: DataFrame) -> DataFrame:
    iris = (boundaries.where(F.col("layer") == "iris")
            .select(F.col("code").alias("code_iris"),
                    (F.expr(polygon_area_sql("geometry")) / 1e6).alias("area_km2")))
    totals = occupancy.where(F.col("level") == "iris").select(
        F.col("area_code").alias("code_iris"), "n_total")
    return (totals.join(iris, "code_iris").where(F.col("area_km2") > 0)
            .withColumn("dwellings_per_km2", F.col("n_total") / F.col("area_km2")))


def vacancy_trend(earlier: DataFrame, later: DataFrame, communes: DataFrame,
                  years: tuple[int, int] = (2015, 2020)) -> DataFrame:
    """Vacant share per commune in two vintages of dwelling records, and its change.

    Communes merged since then count for the one they now belong to.  Weights are
    summed per commune code first, so the code list meets small tables only.
    """
    codes = communes.select(pad_code("code", 5).alias("code"), "type", pad_code("chef_lieu", 5).alias("chef_lieu"))
    current = codes.where(F.col("type").isin("commune-actuelle", "arrondissement-municipal")).select("code")
    merged = (codes.where(F.col("type").isin("commune-deleguee", "commune-associee"))
              .join(current, "code", "left_anti").groupBy("code").agg(F.min("chef_lieu").alias("_now")))
    weight = round_half_away(F.col("ipondl").cast("decimal(38,18)"))
    both = reduce(DataFrame.unionByName, [
        dwellings.select(F.lit(year).alias("_year"), _area_keys()[0], "catl", weight.alias("_w"))
        for year, dwellings in zip(years, (earlier, later))])

    def totals(year: int, rows: Column, w: str) -> Column:
        return F.coalesce(F.sum(F.when((F.col("_year") == year) & rows, F.col(w))), F.lit(0)).cast("bigint")

    per_code = (both.groupBy("_year", F.col("code_commune_insee").alias("code"))
                .agg(F.sum("_w").alias("_all"), F.sum(F.when(F.col("catl") == "4", F.col("_w"))).alias("_vacant")))
    sums = (per_code.join(merged, "code", "left").groupBy(F.coalesce("_now", "code").alias("code_commune"))
            .agg(*[totals(y, F.lit(True), c).alias(f"{n}_{y}") for y in years
                   for n, c in (("n_total", "_all"), ("n_vacant", "_vacant"))]))
    for y in years:
        sums = sums.withColumn(f"rate_{y}", F.when(F.col(f"n_total_{y}") != 0,
                                                   F.col(f"n_vacant_{y}") / F.col(f"n_total_{y}")))
    return sums.select("code_commune", *[f"{n}_{y}" for y in years for n in ("n_total", "n_vacant", "rate")],
                       (F.col(f"rate_{years[1]}") - F.col(f"rate_{years[0]}")).alias("change"))


def dev_sample(dwellings: DataFrame, communes: DataFrame, region: str) -> DataFrame:
    """All dwelling records of the current communes of one region, unchanged."""
    codes = (communes.where((F.col("type") == "commune-actuelle") & (F.col("region") == region))
             .select(F.col("code").alias("commune")))
    return dwellings.join(codes, "commune", "left_semi")


# ---------------------------------------------------------------------------
# Runners over the raw layer.

def load_decoded(spark: SparkSession, raw_dir: str) -> tuple[DataFrame, Dictionary]:
    dwellings = read_raw(spark, raw_dir, "dwellings")
    dictionary = Dictionary(read_raw(spark, raw_dir, "census_dictionary"), coded_columns(dwellings))
    return decode_dwellings(dwellings, dictionary), dictionary


def run_census_dictionary_themes(spark: SparkSession, raw_dir: str) -> DataFrame:
    return dictionary_themes(read_raw(spark, raw_dir, "census_dictionary"))


def run_check_dictionary_code_conflicts(spark: SparkSession, raw_dir: str) -> DataFrame:
    return dictionary_conflicts(read_raw(spark, raw_dir, "census_dictionary"))


def run_census_dwellings_decoded(spark: SparkSession, raw_dir: str) -> DataFrame:
    decoded, dictionary = load_decoded(spark, raw_dir)
    publish_theme_views(decoded, dictionary)
    return decoded


def run_census_occupancy_totals(spark: SparkSession, raw_dir: str) -> DataFrame:
    return census_occupancy(load_decoded(spark, raw_dir)[0], load_commune_attributes(spark, raw_dir))


def run_census_crosstab_communes(spark: SparkSession, raw_dir: str) -> DataFrame:
    decoded, dictionary = load_decoded(spark, raw_dir)
    return crosstab(decoded, dictionary, "code_commune_insee")


def run_census_crosstab_iris(spark: SparkSession, raw_dir: str) -> DataFrame:
    decoded, dictionary = load_decoded(spark, raw_dir)
    return crosstab(decoded, dictionary, "code_iris")


def run_census_crosstab_departements(spark: SparkSession, raw_dir: str) -> DataFrame:
    communes = run_census_crosstab_communes(spark, raw_dir)
    return department_rollup(communes, load_commune_attributes(spark, raw_dir), "code_commune_insee",
                             ["theme", "variable", "label"], ["weight"]).select(
        "code_departement", "theme", "variable", "label", F.col("weight").cast("bigint"))


def run_census_label_totals(spark: SparkSession, raw_dir: str) -> DataFrame:
    dwellings = read_raw(spark, raw_dir, "dwellings")
    dictionary = Dictionary(read_raw(spark, raw_dir, "census_dictionary"), coded_columns(dwellings))
    return label_totals(dwellings, dictionary)


def run_census_vacancy_rate_by_department(spark: SparkSession, raw_dir: str) -> DataFrame:
    return vacancy_rates(run_census_occupancy_totals(spark, raw_dir), read_raw(spark, raw_dir, "admin_units"))


def run_iris_dwelling_density(spark: SparkSession, raw_dir: str) -> DataFrame:
    decoded, _ = load_decoded(spark, raw_dir)
    iris = occupancy_totals(decoded, "code_iris").select(
        F.lit("iris").alias("level"), F.col("code_iris").alias("area_code"), "n_total")
    return iris_density(iris, read_raw(spark, raw_dir, "boundaries")).select(
        "code_iris", F.col("n_total").cast("bigint"), "area_km2", "dwellings_per_km2")


def run_commune_vacancy_trend(spark: SparkSession, raw_dir: str) -> DataFrame:
    return vacancy_trend(*[read_raw(spark, raw_dir, t) for t in ("dwellings_2015", "dwellings", "communes")])


def run_census_dev_sample_extract(spark: SparkSession, raw_dir: str, region: str = "11") -> DataFrame:
    return dev_sample(read_raw(spark, raw_dir, "dwellings"), read_raw(spark, raw_dir, "communes"), region)
