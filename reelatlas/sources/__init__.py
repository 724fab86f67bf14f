"""Readers for input tables and saved pages, and writers for results and intermediate tables."""
