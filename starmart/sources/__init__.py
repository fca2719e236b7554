"""Data ingestion and storage: file and database sources, the staging area, and published Parquet tables."""
