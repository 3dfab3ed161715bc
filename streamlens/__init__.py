"""streamlens: keyed, timestamped record processing on Apache Spark.

The library treats message topics as tables with a record envelope
(key, value, topic, partition, offset, timestamp) and offers the jobs that run
on such topics as DataFrame transforms: decoding JSON and framed Avro person
records, computing ages, counting records in event-time windows, matching
outputs to inputs to measure processing latency, publishing records, and
resuming consumer groups from committed offsets. Batch jobs read whole topic
snapshots; the streaming jobs run the same transforms on Structured Streaming.
"""

__version__ = "0.1.0"
