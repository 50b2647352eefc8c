"""Structured Streaming jobs that update stored tables as input files arrive.

Events can arrive weeks late and must never be dropped, so no watermark can bound Spark's state
store. The streaming queries are therefore stateless, with state kept in the target table: each
micro-batch is merged into the affected partitions and published exactly once.
"""
