"""Storage for job outputs and intermediate tables."""
