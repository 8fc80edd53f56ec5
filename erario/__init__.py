"""erario: budget-execution ETL on Apache Spark.

Reads dBASE accounting extracts (budget certificates and spending files), stages
them by declarative ingest specs, and builds a star schema of dimensions and
facts plus integrity, reconciliation and analytics reports. Every job is a
DataFrame plan that Catalyst optimises and executors run; I/O happens only at
the edges (extract folders, the table store, CSV and JDBC sinks).
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
