SELECT * EXCLUDE (kind) RENAME (name AS company_name) FROM kpis_by_any_dimension WHERE kind = 'company'
