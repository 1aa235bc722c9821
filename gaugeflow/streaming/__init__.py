"""Streaming runtime for operators: jobs, micro-batch state, clocks and replays."""
