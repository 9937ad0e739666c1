"""Near-duplicate detection using SimHash fingerprints and a binary trie self-join."""

from pairsignal.llm.simhash.fingerprints import simhash
from pairsignal.llm.simhash.groups import drop_near_duplicates, near_duplicate_groups
from pairsignal.llm.simhash.trie import hamming_links

__all__ = ["drop_near_duplicates", "hamming_links", "near_duplicate_groups", "simhash"]
