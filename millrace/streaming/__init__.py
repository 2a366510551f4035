"""Structured Streaming jobs that incrementally update tables as files arrive.

Each job processes the available data and then stops. When restarted with the same ``output_dir``,
which must not be shared with another stream, it resumes from its checkpoint. No job uses a
watermark: late rows are never dropped, and results do not depend on arrival order or micro-batch
boundaries.
"""
