"""Operators that prepare text corpora and vector tables for language-model training."""
