SELECT * FROM mart_industries_analysis
