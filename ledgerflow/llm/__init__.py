"""Preparing text corpora for language-model training with Spark."""
