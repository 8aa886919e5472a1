SELECT millesime, id_mutation, count(*) - count(DISTINCT property_mutations) AS extra_rows
FROM property_mutations GROUP BY millesime, id_mutation
HAVING count(*) - count(DISTINCT property_mutations) > 0
