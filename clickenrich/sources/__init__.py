"""Readers of the log tables and the message stream, and the sinks documents go to."""
