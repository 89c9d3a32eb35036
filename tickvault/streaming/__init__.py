"""Structured Streaming jobs that keep the batch results current as data arrives.

Each micro-batch (``foreachBatch``) appends its rows to a raw log partitioned by
key and batch id, then recomputes only the keys it touched (days, seconds) from
the log with the batch operators and writes them as a new version. The result
is the latest version of every key. Writing a batch's partitions replaces them,
so a batch replayed after a restart changes nothing: together with the query
checkpoint this gives exactly-once results, and late rows always count (there is
no watermark to drop them).
"""
