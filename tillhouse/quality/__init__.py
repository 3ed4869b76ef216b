"""Data quality checks. Each check returns its results as a DataFrame and never fails the run."""
