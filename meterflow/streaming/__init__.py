"""Streaming jobs.

These jobs accept arbitrarily late data. A watermark cannot support that without either dropping rows or retaining
state indefinitely, so state that grows over time is kept in time-partitioned tables. Each micro-batch is reduced to
mergeable partial aggregates and updates only the affected partitions.

Every job takes a `Feed`, processes all available input, and returns the table it maintains. Rerunning a job on the
same store resumes from where it stopped.
"""
