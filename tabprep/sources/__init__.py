"""Readers and writers: stored tables, files, line-oriented feeds and stored web pages."""
