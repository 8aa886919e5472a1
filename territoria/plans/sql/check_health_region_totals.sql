WITH r AS (SELECT *, CAST(effectif AS BIGINT) AS e FROM health_workforce),
det AS (
  SELECT annee, profession_sante, libelle_region, classe_age, libelle_sexe, sum(e) AS detail_sum
  FROM r WHERE libelle_departement IS NOT NULL AND libelle_departement <> 'Tout departement' GROUP BY ALL)
SELECT t.annee, t.profession_sante, t.libelle_region, t.classe_age, t.libelle_sexe, d.detail_sum, t.e AS total_effectif
FROM r t JOIN det d
  ON t.annee IS NOT DISTINCT FROM d.annee AND t.profession_sante IS NOT DISTINCT FROM d.profession_sante
 AND t.libelle_region IS NOT DISTINCT FROM d.libelle_region AND t.classe_age IS NOT DISTINCT FROM d.classe_age
 AND t.libelle_sexe IS NOT DISTINCT FROM d.libelle_sexe
WHERE t.libelle_departement = 'Tout departement' AND t.e IS NOT NULL AND t.e <> d.detail_sum
