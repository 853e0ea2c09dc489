"""Whole batch jobs: operators chained with their reads, writes and gates."""
