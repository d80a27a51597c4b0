"""Readers and writers for input tables, archive files and job output directories."""
