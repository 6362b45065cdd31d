"""Prepare text for training language models: filter, deduplicate, format, tokenize and pack."""
