"""DataFrame transformations that define each table and report. Jobs decide where the results are stored."""
