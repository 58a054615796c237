"""Spark runtime utilities: shared directories, scratch tables, size checks and threading."""
