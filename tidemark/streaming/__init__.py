"""Structured Streaming jobs that keep tables current as files land.

Every job reads a folder of landed Parquet files as a stream and writes with
``foreachBatch``. Each micro-batch writes only its own ``batch_id`` partition (dynamic
partition overwrite), so a batch that is re-executed after a failure replaces its earlier
output instead of adding to it; together with the checkpoint this gives exactly-once tables
across stops and restarts. Current views are aggregations over the committed partitions.
"""
