"""Text corpus and embedding preparation for LLM training. No other package in the library depends on this one."""
