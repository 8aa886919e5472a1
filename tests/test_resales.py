"""Resales of homes, on transactions made up for the tests."""

import datetime as dt

from territoria.plans.resales import resales
from tests import rows as R


def test_only_sales_of_one_known_home_follow_each_other(spark):
    def sale(number, day, price, parcel="P", kind="Maison", lot=None, nature="Vente", vintage=2020):
        return {"id_mutation": number, "date_mutation": day, "valeur_fonciere": price, "id_parcelle": parcel,
                "type_local": kind, "lot1_numero": lot, "nature_mutation": nature, "millesime": vintage}

    rows = R.mutations(spark, [
        sale("a", "2018-01-01", "100000"), sale("a", "2017-12-31", "100000", parcel=None, kind="Dépendance"),
        sale("b", "2019-12-31", "150000"), sale("b", "2019-12-31", "150000"),
        # Same day: ordered by vintage, then id.
        sale("d", "2020-06-01", "0"), sale("c", "2020-06-01", None), sale("b", "2020-06-01", "90000", vintage=2019),
        # Two homes at once, an exchange, no valid date, no parcel: none of these counts.
        sale("e", "2021-01-01", "1"), sale("e", "2021-01-01", "1", parcel="Q"),
        sale("f", "2021-01-02", "1", nature="Echange"), sale("g", "soon", "1"), sale("h", "2021-01-03", "1", parcel=None),
        sale("i", "2022-01-01", "200000"),
        # Flats need a lot.
        sale("j", "2018-01-01", "5", kind="Appartement"), sale("k", "2019-01-01", "6", kind="Appartement"),
        sale("l", "2018-01-01", "5", kind="Appartement", lot="1"), sale("m", "2019-01-01", "6", kind="Appartement", lot="1"),
        sale("n", "2019-01-01", "6", kind="Appartement", lot="2")])
    got = {(r["id_mutation"], r["millesime"].year): (
        r["previous_id_mutation"], r["previous_millesime"].year, r["days_between"], r["price_ratio"])
        for r in resales(rows).collect()}
    days = (dt.date(2019, 12, 31) - dt.date(2017, 12, 31)).days
    assert got == {("b", 2020): ("a", 2020, days, 1.5), ("b", 2019): ("b", 2020, 153, 0.6),
                   ("c", 2020): ("b", 2019, 0, None), ("d", 2020): ("c", 2020, 0, None),
                   ("i", 2020): ("d", 2020, 579, None), ("m", 2020): ("l", 2020, 365, 1.2)}
