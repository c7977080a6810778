"""Structured Streaming jobs that incrementally update warehouse tables.

Late data must never be dropped, so these jobs do not use watermarks. Unbounded state is stored in
warehouse tables rather than in executor memory.
"""
