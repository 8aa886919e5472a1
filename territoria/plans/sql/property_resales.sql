WITH rows_ AS (
  SELECT millesime, id_mutation, nature_mutation, type_local, id_parcelle, lot1_numero,
         type_local IS NOT NULL AND type_local IN ('Maison', 'Appartement') AS home,
         TRY_CAST(date_mutation AS DATE) AS day, code_commune AS c,
         CASE WHEN length(code_postal) >= 5 THEN code_postal ELSE lpad(code_postal, 5, '0') END AS cp,
         TRY_CAST(replace(valeur_fonciere, ',', '.') AS DOUBLE) AS v,
         TRY_CAST(replace(surface_reelle_bati, ',', '.') AS DECIMAL(38,2)) AS s
  FROM property_mutations WHERE id_mutation IS NOT NULL),
eligible AS (
  SELECT millesime, id_mutation, min(day) AS sale_date FROM rows_ GROUP BY ALL
  HAVING bool_or(home) AND NOT bool_or(nature_mutation IS NOT NULL AND nature_mutation <> 'Vente')),
prices AS (
  SELECT millesime, id_mutation, v AS price FROM rows_
  QUALIFY row_number() OVER (
    PARTITION BY millesime, id_mutation
    ORDER BY CASE type_local WHEN 'Maison' THEN 0 WHEN 'Appartement' THEN 1 ELSE 2 END,
             s DESC NULLS FIRST, v ASC NULLS LAST, c ASC NULLS LAST, cp ASC NULLS LAST) = 1),
homes AS (SELECT DISTINCT millesime, id_mutation, id_parcelle, type_local, lot1_numero FROM rows_ WHERE home),
single AS (
  SELECT * FROM homes QUALIFY count(*) OVER (PARTITION BY millesime, id_mutation) = 1),
sales AS (
  SELECT * FROM single JOIN eligible USING (millesime, id_mutation) JOIN prices USING (millesime, id_mutation)
  WHERE sale_date IS NOT NULL AND id_parcelle IS NOT NULL AND (type_local = 'Maison' OR lot1_numero IS NOT NULL)),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY id_parcelle, type_local, lot1_numero
                               ORDER BY sale_date, millesime, id_mutation) AS n FROM sales)
SELECT b.id_mutation, make_date(b.millesime, 1, 1) AS millesime, b.id_parcelle, b.type_local, b.lot1_numero,
       b.sale_date, b.price, a.id_mutation AS previous_id_mutation, make_date(a.millesime, 1, 1) AS previous_millesime,
       a.sale_date AS previous_date, a.price AS previous_price, date_diff('day', a.sale_date, b.sale_date) AS days_between,
       CASE WHEN a.price <> 0 THEN b.price / a.price END AS price_ratio
FROM numbered b JOIN numbered a ON a.n = b.n - 1 AND a.id_parcelle = b.id_parcelle AND a.type_local = b.type_local
                                AND a.lot1_numero IS NOT DISTINCT FROM b.lot1_numero
