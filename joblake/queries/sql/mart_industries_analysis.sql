SELECT * EXCLUDE (kind) RENAME (name AS industry_name) FROM kpis_by_any_dimension WHERE kind = 'industry'
