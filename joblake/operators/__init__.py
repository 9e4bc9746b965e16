"""Generic DataFrame operators, independent of the job postings domain and designed to handle skewed keys."""
