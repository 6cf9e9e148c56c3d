"""Vectorized word tokenization and normalisation for batches of texts."""

import unicodedata
from collections.abc import Sequence
from functools import cache

import numpy as np

from tillhouse.llm.hashing import RollingHash

# Unicode has no letters or digits beyond its first four planes.
CODE_POINTS = 0x40000


class TokenizedTexts:
    """A batch of texts, concatenated with a newline after each and tokenized into words.

    A word is a run of letters, marks and digits. Its hash is case-insensitive, so texts that differ
    only in case, punctuation or whitespace have the same hashes.

    Attributes:
        characters: the code points of all texts.
        character_bounds: each text's start offset in `characters`, followed by the total length.
        starts, ends: each word's start and end offsets in `characters`.
        hashes: the hash of each word.
        bounds: the index of each text's first word, followed by the total word count.
        owners: the index of the text containing each word.
    """

    def __init__(self, texts: Sequence[bytes]):
        decoded = [decode(text) + "\n" for text in texts]
        self.characters = np.frombuffer("".join(decoded).encode("utf-32-le"), "<u4")
        self.character_bounds = np.cumsum([0, *map(len, decoded)])
        case_folded = _case_folding_table().take(self.characters, mode="clip")
        word_boundaries = np.flatnonzero(np.diff(case_folded != 0, prepend=False))
        self.starts = word_boundaries[0::2]
        self.ends = word_boundaries[1::2]
        self._spelling = RollingHash(case_folded)
        self.hashes = self._spelling.between(self.starts, self.ends)
        self.bounds = np.searchsorted(self.starts, self.character_bounds)
        self.owners = np.repeat(np.arange(len(texts)), np.diff(self.bounds))

    def stem_hashes(self, length: int) -> np.ndarray:
        """Hash the first `length` characters of each word, so inflected forms share a hash."""
        return self._spelling.between(
            self.starts, np.minimum(self.starts + length, self.ends)
        )

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash and first word index of every `width`-word shingle within each text."""
        hashes = RollingHash(self.hashes).sliding(width)
        first_words = np.flatnonzero(
            self.owners[: len(hashes)] == self.owners[width - 1 :]
        )
        return hashes[first_words], first_words


def decode(text: bytes) -> str:
    """Decode UTF-8, substituting the replacement character for invalid bytes."""
    return text.decode(errors="replace")


@cache
def _case_folding_table() -> np.ndarray:
    """Build a lookup table mapping word characters to lowercase and other code points to zero."""
    return np.array(
        [
            (
                ord(character.lower()[0])
                if unicodedata.category(character)[0] in "LMN"
                else 0
            )
            for character in map(chr, range(CODE_POINTS))
        ],
        np.uint32,
    )
