"""An ERP data warehouse for Spark: ETL jobs, a star schema, data quality checks, reports and streaming jobs."""
