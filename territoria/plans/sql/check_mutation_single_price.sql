SELECT millesime, id_mutation, count(DISTINCT TRY_CAST(replace(valeur_fonciere, ',', '.') AS DECIMAL(38,10))) AS n_prices
FROM property_mutations GROUP BY millesime, id_mutation
HAVING count(DISTINCT TRY_CAST(replace(valeur_fonciere, ',', '.') AS DECIMAL(38,10))) > 1
