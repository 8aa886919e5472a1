SELECT code_postal, CAST(count(DISTINCT code_commune_insee) AS INTEGER) AS n_communes,
       list_sort(list_distinct(list(code_commune_insee))) AS communes
FROM postal_codes GROUP BY code_postal HAVING count(DISTINCT code_commune_insee) > 1
