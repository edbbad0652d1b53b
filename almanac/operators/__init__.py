"""Generic DataFrame operators reused by the jobs."""
