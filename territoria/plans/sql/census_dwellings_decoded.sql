WITH dict AS (
  SELECT DISTINCT cod_var, CASE WHEN length(cod_mod) >= 3 THEN cod_mod ELSE lpad(cod_mod, 3, '0') END AS code,
         libelle_a_afficher_apres_aggregation AS label
  FROM census_dictionary WHERE theme IS NOT NULL AND theme <> 'IGNORE')
SELECT CASE WHEN w.arm IS NULL OR w.arm = 'ZZZZZ' THEN w.commune ELSE w.arm END AS code_commune_insee,
       w.catl,
       CASE WHEN w.iris = 'ZZZZZZZZZ' THEN concat(w.commune, '0000') ELSE w.iris END AS code_iris,
       d_diplm.label AS diplm,
       d_emplm.label AS emplm,
       d_inpam.label AS inpam,
       d_tactm.label AS tactm,
       d_tpm.label AS tpm,
       d_inper.label AS inper,
       d_sexem.label AS sexem,
       d_agemen8.label AS agemen8,
       d_stat_conjm.label AS stat_conjm,
       d_achl.label AS achl,
       d_bain.label AS bain,
       d_chau.label AS chau,
       d_nbpi.label AS nbpi,
       d_surf.label AS surf,
       d_typl.label AS typl,
       d_stocd.label AS stocd,
       d_hlml.label AS hlml,
       d_cmbl.label AS cmbl,
       d_garl.label AS garl,
       d_voit.label AS voit,
       d_transm.label AS transm,
       d_iltm.label AS iltm,
       d_iranm.label AS iranm,
       CAST(round(CAST(w.ipondl AS DECIMAL(38,18)), 0) AS BIGINT) AS poids_du_logement
FROM dwellings w
LEFT JOIN dict d_diplm ON d_diplm.cod_var = 'DIPLM' AND d_diplm.code = CASE WHEN length(w.diplm) >= 3 THEN w.diplm ELSE lpad(w.diplm, 3, '0') END
LEFT JOIN dict d_emplm ON d_emplm.cod_var = 'EMPLM' AND d_emplm.code = CASE WHEN length(w.emplm) >= 3 THEN w.emplm ELSE lpad(w.emplm, 3, '0') END
LEFT JOIN dict d_inpam ON d_inpam.cod_var = 'INPAM' AND d_inpam.code = CASE WHEN length(w.inpam) >= 3 THEN w.inpam ELSE lpad(w.inpam, 3, '0') END
LEFT JOIN dict d_tactm ON d_tactm.cod_var = 'TACTM' AND d_tactm.code = CASE WHEN length(w.tactm) >= 3 THEN w.tactm ELSE lpad(w.tactm, 3, '0') END
LEFT JOIN dict d_tpm ON d_tpm.cod_var = 'TPM' AND d_tpm.code = CASE WHEN length(w.tpm) >= 3 THEN w.tpm ELSE lpad(w.tpm, 3, '0') END
LEFT JOIN dict d_inper ON d_inper.cod_var = 'INPER' AND d_inper.code = CASE WHEN length(w.inper) >= 3 THEN w.inper ELSE lpad(w.inper, 3, '0') END
LEFT JOIN dict d_sexem ON d_sexem.cod_var = 'SEXEM' AND d_sexem.code = CASE WHEN length(w.sexem) >= 3 THEN w.sexem ELSE lpad(w.sexem, 3, '0') END
LEFT JOIN dict d_agemen8 ON d_agemen8.cod_var = 'AGEMEN8' AND d_agemen8.code = CASE WHEN length(w.agemen8) >= 3 THEN w.agemen8 ELSE lpad(w.agemen8, 3, '0') END
LEFT JOIN dict d_stat_conjm ON d_stat_conjm.cod_var = 'STAT_CONJM' AND d_stat_conjm.code = CASE WHEN length(w.stat_conjm) >= 3 THEN w.stat_conjm ELSE lpad(w.stat_conjm, 3, '0') END
LEFT JOIN dict d_achl ON d_achl.cod_var = 'ACHL' AND d_achl.code = CASE WHEN length(w.achl) >= 3 THEN w.achl ELSE lpad(w.achl, 3, '0') END
LEFT JOIN dict d_bain ON d_bain.cod_var = 'BAIN' AND d_bain.code = CASE WHEN length(w.bain) >= 3 THEN w.bain ELSE lpad(w.bain, 3, '0') END
LEFT JOIN dict d_chau ON d_chau.cod_var = 'CHAU' AND d_chau.code = CASE WHEN length(w.chau) >= 3 THEN w.chau ELSE lpad(w.chau, 3, '0') END
LEFT JOIN dict d_nbpi ON d_nbpi.cod_var = 'NBPI' AND d_nbpi.code = CASE WHEN length(w.nbpi) >= 3 THEN w.nbpi ELSE lpad(w.nbpi, 3, '0') END
LEFT JOIN dict d_surf ON d_surf.cod_var = 'SURF' AND d_surf.code = CASE WHEN length(w.surf) >= 3 THEN w.surf ELSE lpad(w.surf, 3, '0') END
LEFT JOIN dict d_typl ON d_typl.cod_var = 'TYPL' AND d_typl.code = CASE WHEN length(w.typl) >= 3 THEN w.typl ELSE lpad(w.typl, 3, '0') END
LEFT JOIN dict d_stocd ON d_stocd.cod_var = 'STOCD' AND d_stocd.code = CASE WHEN length(w.stocd) >= 3 THEN w.stocd ELSE lpad(w.stocd, 3, '0') END
LEFT JOIN dict d_hlml ON d_hlml.cod_var = 'HLML' AND d_hlml.code = CASE WHEN length(w.hlml) >= 3 THEN w.hlml ELSE lpad(w.hlml, 3, '0') END
LEFT JOIN dict d_cmbl ON d_cmbl.cod_var = 'CMBL' AND d_cmbl.code = CASE WHEN length(w.cmbl) >= 3 THEN w.cmbl ELSE lpad(w.cmbl, 3, '0') END
LEFT JOIN dict d_garl ON d_garl.cod_var = 'GARL' AND d_garl.code = CASE WHEN length(w.garl) >= 3 THEN w.garl ELSE lpad(w.garl, 3, '0') END
LEFT JOIN dict d_voit ON d_voit.cod_var = 'VOIT' AND d_voit.code = CASE WHEN length(w.voit) >= 3 THEN w.voit ELSE lpad(w.voit, 3, '0') END
LEFT JOIN dict d_transm ON d_transm.cod_var = 'TRANSM' AND d_transm.code = CASE WHEN length(w.transm) >= 3 THEN w.transm ELSE lpad(w.transm, 3, '0') END
LEFT JOIN dict d_iltm ON d_iltm.cod_var = 'ILTM' AND d_iltm.code = CASE WHEN length(w.iltm) >= 3 THEN w.iltm ELSE lpad(w.iltm, 3, '0') END
LEFT JOIN dict d_iranm ON d_iranm.cod_var = 'IRANM' AND d_iranm.code = CASE WHEN length(w.iranm) >= 3 THEN w.iranm ELSE lpad(w.iranm, 3, '0') END
