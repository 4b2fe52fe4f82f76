"""Structured Streaming jobs over a log that arrives as files or from Kafka.

Each job keeps its progress in a checkpoint folder and writes through
``foreachBatch`` into folders named by batch id. A batch that Spark replays
after a restart replaces its own folder, and what earlier batches wrote tells
which records are new, so every record counts once however late it arrives.
"""
