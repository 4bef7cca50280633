"""Batch entry points that export files or maintain stored tables. Each job is safe to rerun."""
