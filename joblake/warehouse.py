"""Directory layout shared by the batch jobs."""

from pyspark.sql import SparkSession

from joblake.storage.layer import Layer


class Warehouse:
    """The landing zone and storage layers of the daily jobs, under a single output directory."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.landing = f"{root}/landing"
        # Imported copy of an earlier bronze history; `bronze` holds the daily loads since the import.
        self.history = Layer(spark, f"{root}/history")
        self.bronze = Layer(spark, f"{root}/bronze")
        self.silver = Layer(spark, f"{root}/silver")
        self.gold = Layer(spark, f"{root}/gold")
        self.catalog = Layer(spark, f"{root}/catalog")
        # Data quality results and quarantined rows, stored separately so they persist even if a build is rejected.
        self.quality = Layer(spark, f"{root}/quality")
