"""Preparing documents and web pages for training language models."""
