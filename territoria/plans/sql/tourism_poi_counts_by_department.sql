WITH places AS (
  SELECT uri_id_du_poi, nom_du_poi AS nom,
         CASE WHEN categories_de_poi IS NOT NULL THEN
           list_sort(list_distinct(list_transform(string_split(categories_de_poi, '|'), lambda p: regexp_replace(p, '^.*[/#]', ''))))
         END AS categories,
         CASE WHEN TRY_CAST(replace(longitude, ',', '.') AS DOUBLE) IS NOT NULL AND TRY_CAST(replace(latitude, ',', '.') AS DOUBLE) IS NOT NULL
              THEN {'x': TRY_CAST(replace(longitude, ',', '.') AS DOUBLE), 'y': TRY_CAST(replace(latitude, ',', '.') AS DOUBLE), 'srid': 4326} END AS geopoint,
         adresse_postale,
         string_split(code_postal_et_commune, '#')[1] AS code_postal,
         string_split(code_postal_et_commune, '#')[2] AS commune,
         createur_de_la_donnee, sit_diffuseur,
         CAST(TRY_STRPTIME(date_de_mise_a_jour, '%Y-%m-%d') AS DATE) AS date_de_mise_a_jour,
         contacts_du_poi, classements_du_poi, description
  FROM tourism_places),
padded AS (SELECT CASE WHEN length(code_postal) >= 5 THEN code_postal ELSE lpad(code_postal, 5, '0') END AS cp, categories FROM places),
tags AS (SELECT cp, unnest(list_distinct(categories)) AS category FROM padded)
SELECT CASE WHEN substr(cp, 1, 3) IN ('200', '201') THEN '2A'
            WHEN substr(cp, 1, 2) = '20' THEN '2B'
            WHEN cp = '97133' THEN '977' WHEN cp = '97150' THEN '978' WHEN cp = '98799' THEN '989'
            WHEN substr(cp, 1, 2) IN ('97', '98') THEN substr(cp, 1, 3)
            ELSE substr(cp, 1, 2) END AS code_departement,
       category, count(*) AS n_places
FROM tags GROUP BY ALL
