"""Incremental jobs built on Structured Streaming.

Each call processes the input files added since the last run with the same ``output_dir``, updates
a stored table and returns it. Results are exactly-once: a job can be stopped at any point and
restarted without data loss or double counting. No watermark is used, because rows that arrive
months late must still be processed. ``files_per_batch`` limits the size of a micro-batch.
"""
