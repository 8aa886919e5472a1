SELECT DISTINCT theme, cod_var,
  CASE WHEN length(cod_mod) >= 3 THEN cod_mod ELSE lpad(cod_mod, 3, '0') END AS code,
  libelle_a_afficher_apres_aggregation AS label
FROM census_dictionary WHERE theme IS NOT NULL AND theme <> 'IGNORE'
