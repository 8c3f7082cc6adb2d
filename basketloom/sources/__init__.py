"""Readers and writers: input tables and files, intermediate tables and restartable outputs."""
