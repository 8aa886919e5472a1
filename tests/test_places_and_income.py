"""Hazardous sites and income per IRIS, on rows made up for the tests."""

from decimal import Decimal

from territoria.plans import income, places
from tests import rows as R

SITE_COLUMNS = ["longitude", "latitude", "identifier", "name", "localid", "streetname", "postalcode", "city", "status",
                "activity", "id_lex_aiot_seveso", "type"]


def test_hazardous_sites_are_typed_and_renamed(spark):
    register = R.table(spark, SITE_COLUMNS, [
        {"longitude": "2.123456789", "latitude": "48.5", "identifier": "S1", "name": "Depot", "localid": "7",
         "streetname": "Rue A", "postalcode": "01000", "city": "Ville", "status": "En fonctionnement",
         "activity": "Stockage", "id_lex_aiot_seveso": "2.0", "type": "Seveso seuil haut"},
        {"identifier": "S2", "longitude": "3"}])
    first, second = places.hazardous_sites(register).orderBy("id_site").collect()
    assert first.asDict(recursive=True) == {
        "longitude": Decimal("2.12345679"), "latitude": Decimal("48.50000000"),
        "point": {"x": 2.12345679, "y": 48.5, "srid": 4326}, "id_site": "S1", "nom_site": "Depot",
        "id_national_incremental": "7", "nom_de_rue": "Rue A", "code_postal": "01000", "ville": "Ville",
        "statut_exploitation": "En fonctionnement", "type_activite": "Stockage", "id_seuil": 2,
        "nom_seuil": "Seveso seuil haut"}
    assert second["point"] is None and second["id_seuil"] is None and second["latitude"] is None


def test_income_by_iris_keeps_known_zones_and_reads_masked_numbers(spark):
    first, last = list(income.IRIS_INDICATORS)[0], list(income.IRIS_INDICATORS)[-1]
    delivered = R.table(spark, ["IRIS", first, last], [
        {"IRIS": "010010101", first: "61,5", last: "-9,2"}, {"IRIS": "010010102", first: "s", last: "ns"},
        {"IRIS": "999999999", first: "1", last: "2"}])
    zones = R.table(spark, ["code_iris_2024", "nom_iris", "contour_iris"], [
        {"code_iris_2024": "010010101", "nom_iris": "Nord"}, {"code_iris_2024": "010010102", "nom_iris": "Sud"},
        {"code_iris_2024": "010010103", "nom_iris": "Est"}])
    got = income.income_by_iris(delivered, zones)
    a, b = income.IRIS_INDICATORS[first], income.IRIS_INDICATORS[last]
    assert "contour_iris" not in got.columns
    assert {(r["code_iris_2024"], r["nom_iris"], *(None if r[c] is None else float(r[c]) for c in (a, b)))
            for r in got.collect()} == {("010010101", "Nord", 61.5, -9.2), ("010010102", "Sud", None, None)}
