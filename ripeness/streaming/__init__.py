"""Structured Streaming jobs that keep tables up to date as releases and dependencies arrive."""
