"""DataFrame operators: reports, cleaning, data quality and reliability statistics."""
