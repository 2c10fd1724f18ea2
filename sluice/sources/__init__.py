"""Readers: named tables, landing folders, topic archives, text folders, custom line source."""
