"""Income and poverty indicators by commune and by IRIS zone.

Indicators arrive as decimal-comma text with secrecy markers; they are read
as exact decimals and joined to the geographic dimensions (inner match).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from territoria.functions.codes import pad_code
from territoria.functions.numbers import masked_decimal
from territoria.plans.geography import (HIERARCHY, commune_lookup, iris_reference, load_commune_attributes,
                                        load_commune_reference)
from territoria.sources.raw import read_raw

# The 27 commune indicators of the 2021 income file, in file order.
COMMUNE_INDICATORS = [
    "nbmenfisc21", "nbpersmenfisc21", "med21", "pimp21", "tp6021", "tp60age121", "tp60age221",
    "tp60age321", "tp60age421", "tp60age521", "tp60age621", "tp60tol121", "tp60tol221", "pact21",
    "ptsa21", "pcho21", "pben21", "ppen21", "ppat21", "ppsoc21", "ppfam21", "ppmini21", "pplogt21",
    "pimpot21", "d121", "d921", "rd21",
]

# The 24 IRIS indicators of the 2021 income file and their published names.
IRIS_INDICATORS = {
    "DEC_PIMP21": "part_menages_fiscaux_imposes_pourcentage",
    "DEC_TP6021": "taux_bas_revenus_declares_pourcentage",
    "DEC_INCERT21": "incertitude",
    "DEC_Q121": "quartile_1_euro",
    "DEC_MED21": "mediane_euro",
    "DEC_Q321": "quartile_3_euro",
    "DEC_EQ21": "ecart_interquartile_rapporte_mediane",
    "DEC_D121": "decile_1_euro",
    "DEC_D221": "decile_2_euro",
    "DEC_D321": "decile_3_euro",
    "DEC_D421": "decile_4_euro",
    "DEC_D621": "decile_6_euro",
    "DEC_D721": "decile_7_euro",
    "DEC_D821": "decile_8_euro",
    "DEC_D921": "decile_9_euro",
    "DEC_RD21": "rapport_interdecile_d9_d1",
    "DEC_S80S2021": "s80_s20",
    "DEC_GI21": "indice_gini",
    "DEC_PACT21": "part_revenus_activite_pourcentage",
    "DEC_PTSA21": "part_salaires_traitements_pourcentage",
    "DEC_PCHO21": "part_indemnites_chomage_pourcentage",
    "DEC_PBEN21": "part_revenus_activites_non_salariees_pourcentage",
    "DEC_PPEN21": "part_pensions_retraites_rentes_pourcentage",
    "DEC_PAUT21": "part_autres_revenus_pourcentage",
}


def income_by_commune(income: DataFrame, commune_ref: DataFrame) -> DataFrame:
    """Cleaned commune indicators with the commune hierarchy, matched communes only."""
    cleaned = income.select(pad_code("codgeo", 5).alias("code_commune"),
                            *[masked_decimal(c).alias(c) for c in COMMUNE_INDICATORS])
    hierarchy = commune_lookup(commune_ref).select("code_commune", *HIERARCHY)
    return cleaned.join(hierarchy, "code_commune", "inner")


def income_by_iris(iris_income: DataFrame, iris_ref: DataFrame) -> DataFrame:
    """Cleaned IRIS indicators joined to the IRIS dimension on the IRIS code."""
    present = [c for c in IRIS_INDICATORS if c in iris_income.columns]
    cleaned = iris_income.select(F.col("IRIS").alias("code_iris_2024"),
                                 *[masked_decimal(c).alias(IRIS_INDICATORS[c]) for c in present])
    return cleaned.join(iris_ref.drop("contour_iris"), "code_iris_2024", "inner")


def run_income_by_commune(spark: SparkSession, raw_dir: str) -> DataFrame:
    return income_by_commune(read_raw(spark, raw_dir, "income_communes"),
                             load_commune_attributes(spark, raw_dir))


def run_income_by_iris(spark: SparkSession, raw_dir: str, iris_income: DataFrame) -> DataFrame:
    ref = iris_reference(read_raw(spark, raw_dir, "boundaries"), load_commune_reference(spark, raw_dir))
    return income_by_iris(iris_income, ref)
