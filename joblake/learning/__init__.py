"""Machine learning models trained on warehouse data.

Training and scoring both run on Spark. Each model is either bounded in size or represented as a table.
"""
