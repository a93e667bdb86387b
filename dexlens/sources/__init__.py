"""Readers and writers: feed exports, bus messages, CSV files and keyed result tables."""
