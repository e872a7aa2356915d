"""Input schemas, readers for exports and API responses, and the table store for job outputs."""
