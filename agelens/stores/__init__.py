"""Persistent tables that batch and streaming jobs update incrementally, one delivery at a time.

Updates are idempotent: retrying after an interruption neither loses nor double-counts rows. A store supports one
writer at a time, and deletes only superseded files written by the current run.
"""
