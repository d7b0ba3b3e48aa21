"""Readers and writers for input tables, report files, result files and persisted state."""
