"""Census decoding and cross-tabulation on a small example made up for the tests."""

from territoria.plans import census
from tests import rows as R

DICT_COLUMNS = ["cod_var", "lib_var", "cod_mod", "lib_mod", "type_var", "theme", "libelle_a_afficher_apres_aggregation"]


def example(spark):
    dictionary = R.table(spark, DICT_COLUMNS, [
        {"cod_var": "VOIT", "cod_mod": "0", "theme": "mobilite", "libelle_a_afficher_apres_aggregation": "none"},
        {"cod_var": "VOIT", "cod_mod": "1", "theme": "mobilite", "libelle_a_afficher_apres_aggregation": "one"},
        {"cod_var": "VOIT", "cod_mod": "2", "theme": "mobilite", "libelle_a_afficher_apres_aggregation": "several"},
        {"cod_var": "VOIT", "cod_mod": "3", "theme": "mobilite", "libelle_a_afficher_apres_aggregation": "several"},
        {"cod_var": "ACHL", "cod_mod": "C106", "theme": "habitat", "libelle_a_afficher_apres_aggregation": "c2006"},
        {"cod_var": "ACHL", "cod_mod": "C107", "theme": "habitat", "libelle_a_afficher_apres_aggregation": "c2007"},
        {"cod_var": "TRIRIS", "cod_mod": "1", "theme": "IGNORE", "libelle_a_afficher_apres_aggregation": "x"},
        {"cod_var": "TRIRIS", "cod_mod": "001", "theme": "IGNORE", "libelle_a_afficher_apres_aggregation": "y"},
    ])
    dwellings = R.table(spark, ["commune", "arm", "iris", "catl", "ipondl", "voit", "achl"], [
        {"commune": "75056", "arm": "75101", "iris": "751010101", "catl": "1", "ipondl": "2.5", "voit": "0", "achl": "C106"},
        {"commune": "75056", "arm": "75101", "iris": "751010101", "catl": "1", "ipondl": "1.4", "voit": "3", "achl": "C107"},
        {"commune": "01001", "arm": "ZZZZZ", "iris": "ZZZZZZZZZ", "catl": "4", "ipondl": "1.0", "voit": "X", "achl": None},
    ])
    return dwellings, dictionary


def test_decode_and_totals(spark):
    dwellings, dictionary = example(spark)
    d = census.Dictionary(dictionary, census.coded_columns(dwellings))
    decoded = census.decode_dwellings(dwellings, d)
    rows = decoded.orderBy("code_commune_insee", "poids_du_logement").collect()
    assert [(r["code_commune_insee"], r["code_iris"], r["voit"], r["achl"], r["poids_du_logement"]) for r in rows] == [
        ("01001", "010010000", None, None, 1), ("75101", "751010101", "several", "c2007", 1),
        ("75101", "751010101", "none", "c2006", 3)]
    totals = {r["code_commune_insee"]: (r["n_main"], r["n_vacant"], r["n_total"])
              for r in census.occupancy_totals(decoded, "code_commune_insee").collect()}
    assert totals == {"75101": (4, 0, 4), "01001": (0, 1, 1)}
    long = {(r["code_commune_insee"], r["label"]): r["weight"]
            for r in census.crosstab(decoded, d, "code_commune_insee").collect()}
    wide = census.crosstab_wide(decoded, d, "code_commune_insee").where("code_commune_insee = '75101'").first()
    assert [wide[f"c{i}"] for i, (_, v, _) in enumerate(d.cells) if v == "VOIT"] == [3, 0, 1]
    assert {k: v for k, v in long.items() if k[0] == "75101" and k[1] in ("none", "one", "several")} == {
        ("75101", "none"): 3, ("75101", "one"): 0, ("75101", "several"): 1}
    assert not [k for k in long if k[0] == "01001"]


def test_rounding_after_sum(spark):
    dwellings, dictionary = example(spark)
    d = census.Dictionary(dictionary, census.coded_columns(dwellings))
    totals = {(r["code_commune_insee"], r["label"]): r["weight"] for r in census.label_totals(dwellings, d).collect()}
    assert totals[("75101", "none")] == 3 and totals[("75101", "several")] == 1
    assert ("75101", "one") not in totals


def test_conflicting_codes(spark):
    _, dictionary = example(spark)
    conflicts = census.dictionary_conflicts(dictionary).collect()
    assert [(r["cod_var"], r["code"], r["n_labels"]) for r in conflicts] == [("TRIRIS", "001", 2)]


def test_wide_tables_of_every_level(spark, tmp_path):
    """Two communes of one department that the code list names twice: the
    department still has one row, with the sums of both communes."""
    from territoria.plans import ingest
    dwellings, dictionary = example(spark)
    made = {
        "dwellings": dwellings, "census_dictionary": dictionary,
        "communes": R.communes(spark, [
            {"code": "01001", "nom": "A", "departement": "01", "region": "84", "population": 10},
            {"code": "75101", "nom": "B", "departement": "01", "region": "84", "population": 20,
             "type": "arrondissement-municipal"}]),
        "admin_units": R.admin_units(spark, [{"code": "01", "level": "departement", "nom": "Ain", "region": "84"},
                                             {"code": "84", "level": "region", "nom": "Rhone"}]),
        "postal_codes": R.postal_codes(spark, []),
        "boundaries": R.boundaries(spark, []),
        "health_workforce": R.table(spark, ["annee", "profession_sante", "classe_age", "libelle_classe_age", "libelle_sexe",
                                            "region", "libelle_region", "departement", "libelle_departement", "effectif", "densite"], []),
        "hiring_needs": R.table(spark, ["annee", "code_metier_bmo", "nom_metier_bmo", "famille_met", "lbl_fam_met", "reg",
                                        "nom_reg", "dept", "nomdept", "met", "xmet", "smet"], [])}
    for name, df in made.items():
        df.write.parquet(str(tmp_path / "raw" / f"{name}.parquet"))
    builder = ingest.Builder(spark, str(tmp_path / "raw"), str(tmp_path / "out"))
    reference = spark.createDataFrame(
        [("01", "Ain", "84", "Rhone", 10), ("01", "Ain (01)", "84", "Rhone", 20)],
        "code_departement string, nom_departement string, code_region string, nom_region string, population_departement bigint")
    reference.write.parquet(str(tmp_path / "out" / "department_reference"))
    builder.build(["commune_reference", "iris_reference", "census_dwellings_decoded", "census_occupancy_totals",
                   "health_workforce_by_department", "hiring_needs_by_department"])
    builder.wide_tables()

    def rows(table, key, *columns):
        found = spark.read.parquet(str(tmp_path / "out" / "themes" / table)).collect()
        assert len({r[key] for r in found}) == len(found)
        return {r[key]: tuple(r[c] for c in columns) for r in found}

    total = "nombre_de_logements_total_tous_status_occupation"
    cells = ("none", "one", "several", total)
    assert rows("mobilite_communes", "code_commune_insee", *cells, "nom_commune") == {
        "75101": (3, 0, 1, 4, "B"), "01001": (None, None, None, 1, "A")}
    assert rows("mobilite_iris", "code_iris", *cells) == {
        "751010101": (3, 0, 1, 4), "010010000": (None, None, None, 1)}
    assert rows("mobilite_departements", "code_departement", *cells, "nom_departement", "population_departement") == {
        "01": (3, 0, 1, 5, "Ain", 30)}
    assert rows("habitat_departements", "code_departement", "c2006", "c2007", total) == {"01": (3, 1, 5)}
