"""cirrus: a Spark-native weather warehouse.

Landed API responses are validated and flattened into raw observation, forecast and
station tables; daily city summaries and monthly statistics are kept current by keyed
Parquet writes, in batch or with Structured Streaming; dashboard, health and analytics
queries are DataFrame functions over those tables.
"""

__version__ = "0.1.0"
