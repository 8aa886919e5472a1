SELECT code_commune_insee, CAST(count(DISTINCT code_postal) AS INTEGER) AS n_postal_codes,
       list_sort(list_distinct(list(code_postal))) AS postal_codes
FROM postal_codes GROUP BY code_commune_insee HAVING count(DISTINCT code_postal) > 1
