"""Utilities shared across operators: row keys and joins, labelled examples, and array kernels for text batches."""
