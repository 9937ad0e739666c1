"""Exact nearest-neighbour search over binary codes by Hamming distance, using multi-index hashing."""

from pairsignal.llm.search.neighbours import nearest_codes, sign_code

__all__ = ["nearest_codes", "sign_code"]
