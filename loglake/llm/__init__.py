"""Prepare text for training language models: filter, deduplicate, scrub, mix and format it."""
