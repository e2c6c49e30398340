"""Motor-racing results lakehouse on Spark.

Dated deliveries of eight raw datasets are cleaned, upserted into partitioned
Parquet tables (the processed layer) and widened into reporting tables (the
presentation layer): race results, season standings and a scored top-ten
table that feeds the dominance reports.  Every job is a DataFrame plan; the
heavy lifting (joins, windows, aggregates, keyed upserts) runs on Spark.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
