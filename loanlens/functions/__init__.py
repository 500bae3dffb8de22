"""Null-safe column expressions used inside the operators."""
