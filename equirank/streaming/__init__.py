"""Streaming jobs. Each processes the available input files, then returns its output table.

With `poll_seconds`, a job polls for new files until its query is stopped. `files_per_batch` limits
the micro-batch size. Rerunning a job with the same `output_dir` resumes from its checkpoint.
Late data is always accepted and duplicates are never counted twice, so no job uses a watermark,
and results do not depend on arrival order or batch boundaries.
"""
