"""Structured Streaming versions of the count results and of the nested member histories."""
