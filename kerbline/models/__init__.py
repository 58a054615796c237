"""Small statistical models, fitted with grouped aggregates and applied with joins."""
