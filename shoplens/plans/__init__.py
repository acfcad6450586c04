"""End-to-end jobs: each reads the stored tables under a data folder and returns a DataFrame."""
