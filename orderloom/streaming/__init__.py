"""Structured Streaming jobs that incrementally update stored tables.

Late data is never dropped, so each job converges to the result of its batch equivalent, regardless of input order
or micro-batch boundaries. The trade-off is that there are no watermarks, and state is kept on disk in RocksDB.
"""
