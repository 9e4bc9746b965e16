"""Define the holdout set: postings excluded from training and used for model evaluation."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

HOLDOUT_MODULUS = 5


def is_held_out(column: str = "job_id") -> Column:
    """Return whether a posting is in the holdout set. Splitting by job id keeps the assignment stable across builds."""
    return expr(f"{column} % {HOLDOUT_MODULUS} = 0")
