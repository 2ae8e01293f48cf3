"""Composite outputs, batch jobs and one entry function per query."""
