"""Readers and writers for text files, typed tables, result tables and tables that support upserts."""
