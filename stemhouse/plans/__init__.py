"""ETL jobs that load the warehouse fact and dimension tables."""
