"""Structured Streaming versions of the ingests.

Both streams are stateless row transforms, so no watermark is needed and no
late row can be dropped: a chain response landing days after its pricing day
is flattened like any other.  File sinks with a checkpoint give exactly-once
output across restarts.
"""
