WITH y AS (
  SELECT profession_sante, annee, sum(CAST(effectif AS BIGINT)) AS effectif FROM health_workforce
  WHERE classe_age = 'tout_age' AND libelle_sexe = 'tout sexe' AND libelle_departement <> 'Tout departement'
  GROUP BY ALL)
SELECT a.profession_sante, a.annee, a.effectif, b.effectif AS prev_effectif, a.effectif - b.effectif AS change
FROM y a LEFT JOIN y b ON b.profession_sante = a.profession_sante AND CAST(b.annee AS INTEGER) = CAST(a.annee AS INTEGER) - 1
