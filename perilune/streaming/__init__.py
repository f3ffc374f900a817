"""Structured Streaming jobs that keep lake tables up to date.

These jobs accept arbitrarily late data, so a watermark could never evict any state. Row-level state
is therefore stored in lake tables rather than in the executors' state stores. Each `start_*` function
returns the running query. When restarted on the same lake, the query resumes from its checkpoint.
"""
