"""Readers of raw feeds, landing files, file listings and saved gateway responses."""
