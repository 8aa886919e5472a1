SELECT millesime, year(TRY_STRPTIME(date_mutation, '%Y-%m-%d'))::INTEGER AS event_year,
       count(*) AS n_rows, count(DISTINCT id_mutation) AS n_sales
FROM property_mutations
WHERE year(TRY_STRPTIME(date_mutation, '%Y-%m-%d')) < millesime
GROUP BY ALL
