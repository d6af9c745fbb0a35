"""lodestar: Spark-native web analytics reports and warehouse load patterns.

Reports cover monthly/weekly/daily active users, first- and last-touch channel
attribution, revenue and conversion per month and channel, cohort retention and
Net Promoter Score. Load patterns cover full refresh, newest-row-wins upsert
(batch and streaming), CSV/JSON/JDBC ingestion, table replication and guarded
publishing of summary tables. Everything is expressed with the DataFrame API so
Catalyst plans it and the work scales out with the cluster.
"""

__all__ = ["session"]
