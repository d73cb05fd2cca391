"""Example job configurations."""
