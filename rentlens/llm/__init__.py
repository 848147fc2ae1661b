"""Operators that prepare a text corpus for training language models, and the
jobs that apply them to the document tables."""
