"""DataFrame-to-DataFrame transformations that do not read the system clock or write to external systems."""
