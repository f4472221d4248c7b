"""starworks: dimensional ETL, data quality and construction-project analytics on Spark.

The package turns raw construction-project sources into a star schema of seven
dimensions and four facts, checks each batch against quality rules and table
constraints before publishing it, keeps an append-only run history, and reports on
schedule progress, budget, equipment utilization, material consumption, safety and delay
risk.  Everything is expressed with DataFrame and Spark SQL operations.
"""

__version__ = "0.1.0"
