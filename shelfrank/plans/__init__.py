"""Batch jobs. Each reads its input paths, chains operators, writes its output and returns a report."""
