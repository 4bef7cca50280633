"""Exact algorithms for skewed data, where one hot key, such as a high-volume logger, has a large share of the rows."""
