"""Streaming tables that update incrementally as source files arrive.

Rows are deduplicated regardless of how far apart the duplicates arrive, and late data is never dropped. This rules
out watermarks, so state grows without bound and is therefore limited to a few columns and stored on disk.
"""
