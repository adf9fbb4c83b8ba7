"""Storage for jobs: shared scratch space and idempotent Parquet outputs."""
