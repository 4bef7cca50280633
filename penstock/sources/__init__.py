"""Readers for Parquet folders, relational databases, sensor registries and exported files."""
