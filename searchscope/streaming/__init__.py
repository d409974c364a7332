"""Structured Streaming jobs: change-feed relay, topic ingest and continuous archive.

Every job is a streaming query with a checkpoint location, so a restart
resumes where the last committed micro-batch ended.  File sinks commit
each micro-batch exactly once; deployments swap in the Kafka or a database
connector through the ``fmt``/``options`` arguments.
"""
