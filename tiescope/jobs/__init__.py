"""Batch jobs that read from paths or stored tables and write stored tables."""
