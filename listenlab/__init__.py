"""Spark jobs for listening logs: charts, country maps, weekly hits, quality reports,
streaming ingest and implicit-feedback recommendations.

Every job is a DataFrame-to-DataFrame function built from Spark SQL expressions, so
Catalyst plans the scans, shuffles and joins. Job runners take ``(spark, tables_dir)``
and read the log tables as Parquet with their declared schemas.
"""

__version__ = "0.1.0"
