"""quarry: PySpark jobs for operational reporting, ingestion, change capture,
data quality, statistics, supervised learning and recommendation.

Every job is a function that takes DataFrames (or a SparkSession and a folder
of Parquet tables) and returns a DataFrame; all heavy work runs as Spark SQL
plans so Catalyst can push filters, prune columns and pick join strategies.
"""

__version__ = "0.1.0"
