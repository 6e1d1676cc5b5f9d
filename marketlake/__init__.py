"""marketlake: stock-market ingest and analytics on Spark DataFrames.

The package reads landed vendor bars, validates them, loads them without
duplicates into a four-table warehouse (sectors, stocks, daily_prices,
financials) and computes market analytics over the stored series with exact
decimal results.

Layout:
  functions/  column expressions (exact rounding, price coercion, local dates)
  sources/    typed readers and writers (Parquet warehouse, landed feeds, JDBC)
  operators/  DataFrame-in, DataFrame-out building blocks
  plans/      end-to-end jobs that read a folder of tables and return results
  streaming/  Structured Streaming versions of the ingest and alert jobs
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
