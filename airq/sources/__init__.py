"""Readers of the landed tables, API page decoding and sinks."""
