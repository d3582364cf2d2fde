"""Readers: stored tables, message logs, page snapshots, corpora and feeds."""
