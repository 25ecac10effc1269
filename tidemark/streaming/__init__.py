"""Structured Streaming forms of the feed operators.

* :mod:`.sources` reads feeds and landing folders as streams.
* :mod:`.batches` runs per-micro-batch logic with ``foreachBatch``:
  exactly-once ingestion and the unkeyed sliding count window.
* :mod:`.carried` keeps running values per key.
* :mod:`.event_time` keeps event-time windows and timers.
* :mod:`.arrivals` keeps windows and sessions on arrival time.
"""
