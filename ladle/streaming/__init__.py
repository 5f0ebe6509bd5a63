"""Structured Streaming jobs that update tables incrementally as files arrive.

Each job processes the available data and returns its table. Rerunning with the same ``output_dir``
resumes from the checkpoint. Late data is never dropped, so results do not depend on arrival
order, batch boundaries or restarts.
"""
