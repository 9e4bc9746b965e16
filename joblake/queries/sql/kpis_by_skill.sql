SELECT * EXCLUDE (kind) RENAME (name AS skill_name) FROM kpis_by_any_dimension WHERE kind = 'skill'
