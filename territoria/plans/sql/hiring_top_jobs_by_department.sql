WITH j AS (
  SELECT dept, code_metier_bmo, sum(CAST(met AS BIGINT)) AS met, min(nom_metier_bmo) AS nom_metier_bmo
  FROM hiring_needs WHERE regexp_full_match(met, '[0-9]+') GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY dept ORDER BY met DESC, code_metier_bmo) AS rank FROM j)
SELECT dept, CAST(rank AS INTEGER) AS rank, code_metier_bmo, nom_metier_bmo, met FROM r WHERE rank <= 5
