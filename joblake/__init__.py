"""Job-market analytics on Spark: builds dashboard marts and a training table from saved search pages."""
