"""Slow, pure-Python reference implementations of every job, sharing no code with the library."""
