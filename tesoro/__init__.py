"""Banking data engine on Spark.

Builds, cleanses, checks and analyses a retail-bank star schema (customers,
branches, transactions, loans, daily country KPIs and the core-banking posting
extract) with the DataFrame API, Spark SQL, MLlib and Structured Streaming.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
