"""Writers for zipped CSV, plain CSV and updatable tables."""
