"""Validation rules and type conversion for raw request rows."""
