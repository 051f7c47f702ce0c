"""Parsers of landed documents and the readers and writers of files."""
