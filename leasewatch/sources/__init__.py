"""Data sources: Parquet tables, portfolio folders and their workbooks."""
