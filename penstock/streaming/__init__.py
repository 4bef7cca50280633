"""Streaming services. Each ``start_`` function resumes from its checkpoint without losing or duplicating rows."""
