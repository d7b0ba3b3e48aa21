"""Batch jobs that compose operators, write results and keep stored tables up to date."""
