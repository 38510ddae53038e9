"""Readers and writers: raw records, messages, CSV folders and the flight topic."""
