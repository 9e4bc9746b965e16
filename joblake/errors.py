"""Exceptions that jobs raise for invalid input, failed validation or failed exports."""


class JobFailed(RuntimeError):
    """A job did not complete. Any output it published is consistent, and it is safe to rerun."""


class MissingLandingFiles(JobFailed):
    """A required landing file is missing for a crawl date."""


class ChecksFailed(JobFailed):
    """A key check or schema test failed in strict mode."""


class ExportFailed(JobFailed):
    """One or more marts failed to export; the rest were exported successfully."""
