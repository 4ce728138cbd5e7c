"""Streaming jobs that update tables incrementally.

Vendors restate bars and deliver articles months late, and this late data must not be dropped. That rules out
watermarks, without which Spark's state store would grow unbounded. Jobs with growing state therefore keep it in a
table partitioned by key. Each micro-batch recomputes only the affected keys and reads only their partitions.

Every `start_` function returns the running query, which stops once caught up unless `every` sets a trigger interval.
"""
