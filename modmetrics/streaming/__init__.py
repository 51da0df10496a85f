"""Structured Streaming versions of the incremental jobs.

Every query keeps its progress in a checkpoint folder and writes with an
idempotent or transactional sink, so a restart resumes without lost or
repeated output.
"""

__all__ = []
