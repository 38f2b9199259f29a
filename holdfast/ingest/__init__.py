"""CSV ingestion into typed tables, and data quality reporting on the inputs."""
