"""Structured Streaming jobs that update results incrementally as files and messages arrive.

A ``start_*`` function takes a stream and an output folder, and returns the running query. When
restarted on the same folder, it resumes without losing or duplicating rows. With a trigger
``interval`` such as ``"1 minute"`` it keeps running; without one it processes the available data
and stops. A ``stream_*`` query runs such a job over the laboratory's feed and returns the final
result.
"""
