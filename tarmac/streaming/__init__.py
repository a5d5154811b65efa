"""Structured Streaming forms of the wiring reports over log files arriving in a folder."""
