"""Streaming jobs that update tables incrementally as delivery files arrive.

Each job processes the files added to its source table since its last run with the same ``out_dir`` and returns the
cumulative result. If ``every`` is set to a trigger interval, the job runs until it is stopped.
"""
