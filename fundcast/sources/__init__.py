"""Readers and cleaners for the raw tables, and the sinks that publish results."""
