"""Operators that prepare text, chat logs and web pages as training data for language models."""
