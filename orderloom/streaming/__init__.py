"""Streaming loads. Every stream writes its output exactly once, regardless of micro-batch boundaries and restarts."""
