"""Data sources: files, message topics, sockets, in-memory lists and custom readers."""
