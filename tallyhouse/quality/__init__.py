"""Data quality audits for source files, bronze, silver and the star schema. Audits never modify their inputs."""
