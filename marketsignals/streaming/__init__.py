"""Structured Streaming jobs that incrementally update tables as files arrive.

No job sets a watermark, so late rows are never dropped and each table always matches the batch result over
all data received. A job's ``output`` folder holds its tables and checkpoints. When restarted with the same
folder, a job resumes from its checkpoints without losing or duplicating rows.
"""
