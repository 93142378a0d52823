"""lading: batch and streaming ingestion of activity files on Spark.

Landed zip archives and plain CSV export lines are framed, parsed and
normalised with native Spark expressions, bad input is quarantined with a
reason, ids already loaded are dropped (exactly, or approximately with
stored blocked Bloom filters), and the result is appended to a keyed
activity table.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
