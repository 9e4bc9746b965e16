SELECT * FROM mart_kpis_over_time
