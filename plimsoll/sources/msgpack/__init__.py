"""Spark source and sink for MessagePack files (concatenated values with no header or index).

`splits`, `scan` and `sink` are the Spark jobs. `wire`, `decode` and `encode` are the
vectorized helpers that their tasks call.
"""
