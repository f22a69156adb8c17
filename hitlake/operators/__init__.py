"""Reports, rollups, lifecycle jobs and ingest transforms."""
