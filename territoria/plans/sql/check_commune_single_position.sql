SELECT code_commune_insee, count(DISTINCT _geopoint) AS n_positions FROM postal_codes
GROUP BY code_commune_insee HAVING count(DISTINCT _geopoint) > 1
