"""DataFrame -> DataFrame operators of the ingest, cleaning and reporting jobs."""
