"""Readers for landed tables and writers for job outputs."""
