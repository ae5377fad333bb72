"""Readers for the input tables and for raw landing files."""
