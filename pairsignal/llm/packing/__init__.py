"""Tokenise documents and bin-pack them into training sequences using linear grouping and best fit."""

from pairsignal.llm.packing.sequences import assemble_sequences, pack_pieces
from pairsignal.llm.packing.tokens import token_pieces

__all__ = ["assemble_sequences", "pack_pieces", "token_pieces"]
