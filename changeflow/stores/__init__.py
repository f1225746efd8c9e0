"""Persistent storage for the event table, counters and leaderboards."""
