"""Readers and writers for landing files, tables and snapshots."""
