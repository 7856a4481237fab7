"""Structured Streaming jobs that incrementally update the batch results as files arrive.

Incidents can arrive years late and no row may be dropped, so no job sets a watermark. Each job stores its checkpoint
next to its output, so restarting it with the same output path resumes where it stopped.
"""
