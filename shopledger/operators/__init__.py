"""DataFrame transformations for cleaning, data quality checks and analytics."""
