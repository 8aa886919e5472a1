SELECT * FROM property_mutations WHERE code_departement = '30'
