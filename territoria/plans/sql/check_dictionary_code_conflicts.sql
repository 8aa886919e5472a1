SELECT cod_var, CASE WHEN length(cod_mod) >= 3 THEN cod_mod ELSE lpad(cod_mod, 3, '0') END AS code,
       count(DISTINCT libelle_a_afficher_apres_aggregation) AS n_labels
FROM census_dictionary GROUP BY ALL HAVING count(DISTINCT libelle_a_afficher_apres_aggregation) > 1
