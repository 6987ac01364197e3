"""Byte-level codes of whole texts for a vocabulary file of the ``tokenizers`` library.

``tiktoken`` encodes with the file's own symbols and gives the same ids several times
as fast, provided that the file ranks merges by id, as this kind does.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer, pre_tokenizers

from txnsentry.llm.subword import byte_symbols

#: How the byte-level pre-tokenizer splits texts.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


class TextCoder:
    """Encodes texts as the library does with ``vocabulary``; the texts' control strings are plain text if ``plain``."""

    def __init__(self, vocabulary: str, plain: bool = False):
        library = Tokenizer.from_file(vocabulary)
        split = library.pre_tokenizer
        if library.normalizer or not isinstance(split, pre_tokenizers.ByteLevel) or split.add_prefix_space or not split.use_regex:
            raise ValueError(f"{vocabulary} is no plain byte-level vocabulary")
        value = {symbol: byte for byte, symbol in enumerate(byte_symbols())}
        controls = {token.content: i for i, token in library.get_added_tokens_decoder().items()}
        ranks = {bytes(map(value.__getitem__, s)): i for s, i in library.get_vocab(with_added_tokens=False).items() if s not in controls}
        self.coder = tiktoken.Encoding(vocabulary, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=controls)
        self.allowed = set() if plain else set(controls)
        #: The bytes of each id.
        self.strings = [b""] * self.coder.n_vocab
        for string, i in [*ranks.items(), *((s.encode(), i) for s, i in controls.items())]:
            self.strings[i] = string

    def encode(self, text: str | None) -> np.ndarray:
        """The text's ids; null counts as empty."""
        return np.asarray(self.coder.encode_to_numpy(text or "", allowed_special=self.allowed, disallowed_special=()), "<u4")


@lru_cache(maxsize=2)
def text_coder(vocabulary: str, plain: bool = False) -> TextCoder:
    """A coder that later tasks of the same worker use too."""
    return TextCoder(vocabulary, plain)
