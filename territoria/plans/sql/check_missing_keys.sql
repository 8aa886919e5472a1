SELECT 'property_mutations' AS table_name, 'id_mutation' AS column_name, count(*) FILTER (WHERE id_mutation IS NULL OR regexp_full_match(id_mutation, '\s*')) AS n_missing, count(*) AS n_rows FROM property_mutations
UNION ALL SELECT 'property_mutations' AS table_name, 'code_commune' AS column_name, count(*) FILTER (WHERE code_commune IS NULL OR regexp_full_match(code_commune, '\s*')) AS n_missing, count(*) AS n_rows FROM property_mutations
UNION ALL SELECT 'postal_codes' AS table_name, 'code_postal' AS column_name, count(*) FILTER (WHERE code_postal IS NULL OR regexp_full_match(code_postal, '\s*')) AS n_missing, count(*) AS n_rows FROM postal_codes
UNION ALL SELECT 'postal_codes' AS table_name, 'code_commune_insee' AS column_name, count(*) FILTER (WHERE code_commune_insee IS NULL OR regexp_full_match(code_commune_insee, '\s*')) AS n_missing, count(*) AS n_rows FROM postal_codes
UNION ALL SELECT 'scot_members' AS table_name, 'insee_commune' AS column_name, count(*) FILTER (WHERE insee_commune IS NULL OR regexp_full_match(insee_commune, '\s*')) AS n_missing, count(*) AS n_rows FROM scot_members
UNION ALL SELECT 'tourism_places' AS table_name, 'nom_du_poi' AS column_name, count(*) FILTER (WHERE nom_du_poi IS NULL OR regexp_full_match(nom_du_poi, '\s*')) AS n_missing, count(*) AS n_rows FROM tourism_places
UNION ALL SELECT 'income_communes' AS table_name, 'codgeo' AS column_name, count(*) FILTER (WHERE codgeo IS NULL OR regexp_full_match(codgeo, '\s*')) AS n_missing, count(*) AS n_rows FROM income_communes
