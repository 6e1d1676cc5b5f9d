"""End-to-end jobs: each takes (spark, tables_dir), reads the tables it needs and returns a DataFrame."""
