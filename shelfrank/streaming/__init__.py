"""Structured Streaming jobs that update tables incrementally and resume after a restart.

Each job takes paths and returns its running query. A matching ``read_*`` function reads its output table.
``**pacing`` forwards the ``every`` and ``files_per_batch`` options to ``runtime.Stream``.
"""
