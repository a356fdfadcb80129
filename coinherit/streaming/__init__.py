"""Structured Streaming versions of the jobs.

Each job takes a streaming DataFrame and a folder for its results and checkpoint.
Restarting with the same folder resumes from the checkpoint without losing or duplicating rows.
No watermarks are used, so late data is never dropped.
"""
