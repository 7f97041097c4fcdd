"""End-to-end jobs: each reads a data set folder and returns the job's result DataFrame."""
