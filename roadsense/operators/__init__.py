"""Table-level operators: ``DataFrame -> DataFrame`` functions."""
