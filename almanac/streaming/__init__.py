"""Structured Streaming versions of the jobs: tables read as streams, progress
kept in checkpoints, results written to tables that survive restarts."""
