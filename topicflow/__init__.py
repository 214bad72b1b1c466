"""topicflow: move event data between tables and partitioned message topics with Spark.

The library publishes page-visit and transaction tables as keyed text or bare
Avro messages, routes them to topic partitions, reads topics back in batch or
as Structured Streaming sources, and keeps a keyed table holding the latest
value of every entity.  Everything is a DataFrame transformation or a
checkpointed streaming query; topics and keyed tables are folders of Parquet
files when no broker or database connector is installed.
"""

__all__ = ["schemas", "session"]
