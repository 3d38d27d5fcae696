"""Readers for the message feed, lookup files and pipeline tables."""
