"""Structured Streaming jobs.

Each takes a session, a source with the initial catalogue, an ``output_dir`` and a `Feed`. It processes all available
input, then returns the cumulative result. When restarted with the same ``output_dir``, after a failure or when more
input has arrived, it resumes where it left off.
"""

from backlot.streaming.feeds import Feed

__all__ = ["Feed"]
