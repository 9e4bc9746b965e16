"""Column functions: text cleaning, parsing of ids and dates, salary rules and seniority levels."""
