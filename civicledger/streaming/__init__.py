"""Incremental jobs that keep stored tables current as rows land."""
