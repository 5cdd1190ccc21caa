"""Operators that turn raw text, pages and embeddings into language-model training data."""
