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
  FROM tourism_places)
SELECT * FROM places
