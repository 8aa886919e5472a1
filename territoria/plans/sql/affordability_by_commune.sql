WITH cur AS (
  SELECT CASE WHEN length(code) >= 5 THEN code ELSE lpad(code, 5, '0') END AS code_commune,
         nom AS nom_commune, arrondissement AS code_arrondissement, departement AS code_departement,
         region AS code_region, codes_postaux, CAST(population AS BIGINT) AS population, zone AS code_zone
  FROM (SELECT DISTINCT * FROM communes WHERE type IN ('commune-actuelle', 'arrondissement-municipal'))),
names AS (SELECT level, code, min(nom) AS nom, min(region) AS region FROM admin_units GROUP BY level, code),
named AS (
  SELECT c.*, a.nom AS nom_arrondissement, d.nom AS nom_departement, r.nom AS nom_region
  FROM cur c
  LEFT JOIN names a ON a.level = 'arrondissement' AND a.code = c.code_arrondissement
  LEFT JOIN names d ON d.level = 'departement' AND d.code = c.code_departement
  LEFT JOIN names r ON r.level = 'region' AND r.code = c.code_region),
hier AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT code_commune, nom_commune, code_arrondissement, code_departement, code_region,
           nom_arrondissement, nom_departement, nom_region, population,
           row_number() OVER (PARTITION BY code_commune ORDER BY nom_commune NULLS FIRST, code_arrondissement NULLS FIRST,
                                              code_departement NULLS FIRST, code_region NULLS FIRST, nom_arrondissement NULLS FIRST,
                                              nom_departement NULLS FIRST, nom_region NULLS FIRST, population NULLS FIRST) AS rn
    FROM named) WHERE rn = 1),
rows_ AS (
  SELECT millesime, id_mutation, nature_mutation, type_local,
         TRY_CAST(replace(valeur_fonciere, ',', '.') AS DOUBLE) AS v,
         TRY_CAST(replace(surface_reelle_bati, ',', '.') AS DECIMAL(38,2)) AS s,
         TRY_CAST(replace(nombre_pieces_principales, ',', '.') AS DECIMAL(38,2)) AS p,
         code_commune,
         CASE WHEN length(code_postal) >= 5 THEN code_postal ELSE lpad(code_postal, 5, '0') END AS cp,
         TRY_CAST(replace(longitude, ',', '.') AS DOUBLE) AS x, TRY_CAST(replace(latitude, ',', '.') AS DOUBLE) AS y
  FROM property_mutations WHERE id_mutation IS NOT NULL),
per_sale AS (
  SELECT millesime, id_mutation,
         coalesce(bool_or(type_local IN ('Maison', 'Appartement')), false) AS res,
         coalesce(bool_or(nature_mutation IS NOT NULL AND nature_mutation <> 'Vente'), false) AS other,
         sum(s) AS total_surface, sum(p) AS total_pieces
  FROM rows_ GROUP BY millesime, id_mutation),
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY millesime, id_mutation
    ORDER BY CASE type_local WHEN 'Maison' THEN 0 WHEN 'Appartement' THEN 1 ELSE 2 END,
             s DESC NULLS FIRST, v ASC NULLS LAST, code_commune ASC NULLS LAST, cp ASC NULLS LAST,
             x ASC NULLS LAST, y ASC NULLS LAST) AS rn
  FROM rows_),
sales AS (
  SELECT m.id_mutation, m.v AS valeur_fonciere, m.x AS longitude, m.y AS latitude,
         ps.total_pieces, ps.total_surface, m.type_local, m.cp AS code_postal, m.code_commune,
         CASE WHEN m.x IS NOT NULL AND m.y IS NOT NULL THEN {'x': m.x, 'y': m.y, 'srid': 4326} END AS geopoint,
         CASE WHEN ps.total_surface <> 0 THEN m.v / CAST(ps.total_surface AS DOUBLE) END AS prix_m2,
         h.nom_commune, h.code_arrondissement, h.code_departement, h.code_region,
         h.nom_arrondissement, h.nom_departement, h.nom_region,
         make_date(m.millesime, 1, 1) AS millesime
  FROM ranked m
  JOIN per_sale ps ON ps.millesime = m.millesime AND ps.id_mutation = m.id_mutation
  LEFT JOIN hier h ON h.code_commune = m.code_commune
  WHERE m.rn = 1 AND ps.res AND NOT ps.other),
latest AS (SELECT * FROM sales WHERE millesime = (SELECT max(millesime) FROM sales)),
per AS (SELECT code_commune, count(*) AS n_sales, avg(valeur_fonciere) AS mean_value FROM latest GROUP BY ALL),
inc AS (SELECT CASE WHEN length(codgeo) >= 5 THEN codgeo ELSE lpad(codgeo, 5, '0') END AS code_commune,
               CASE WHEN med21 IN ('ns', 'so', 's', 'nd') THEN NULL ELSE CAST(replace(med21, ',', '.') AS DECIMAL(20,6)) END AS med21
        FROM income_communes)
SELECT p.code_commune, p.n_sales, p.mean_value, i.med21, p.mean_value / CAST(i.med21 AS DOUBLE) AS value_to_income
FROM per p JOIN inc i ON i.code_commune = p.code_commune WHERE i.med21 IS NOT NULL
