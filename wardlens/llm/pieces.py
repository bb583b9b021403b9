"""How texts fall into the pieces that byte-pair merges never cross."""

from __future__ import annotations

import re

import regex

#: Contractions, then letters, digits or other marks with at most one space before them, then white space.
PIECE_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_PIECES = regex.compile(PIECE_PATTERN)

#: The letters, digits and white space among the first 256 characters, to which
#: most Western texts keep.  ``re`` knows no ``\p{L}`` but splits them faster.
_LETTERS, _DIGITS, _SPACES = r"A-Za-zªµºÀ-ÖØ-öø-ÿ", r"0-9²³¹¼½¾", r"\t-\r \x85\xa0"
_WESTERN_PIECES = re.compile(
    PIECE_PATTERN.replace(r"[^\s\p{L}\p{N}]", f"[^{_SPACES}{_LETTERS}{_DIGITS}]")
    .replace(r"\p{L}", f"[{_LETTERS}]")
    .replace(r"\p{N}", f"[{_DIGITS}]")
    .replace(r"\s", f"[{_SPACES}]")
    .replace(r"\S", f"[^{_SPACES}]")
)
_BEYOND_WESTERN = re.compile(r"[^\x00-\xff]")


def pieces(text: str) -> list[str]:
    """The pieces of a text, in order; joined they give the text back."""
    western = text.isascii() or not _BEYOND_WESTERN.search(text)
    return (_WESTERN_PIECES if western else _PIECES).findall(text)


class PieceCache(dict):
    """Results by piece, worked out when first asked for; emptied when it is full.

    Pieces longer than ``longest`` characters are worked out each time, so the
    memory of a full cache is bounded.
    """

    def __init__(self, work, most: int = 400_000, longest: int = 48):
        super().__init__()
        self.work, self.most, self.longest = work, most, longest

    def __missing__(self, piece: str):
        result = self.work(piece)
        if len(piece) <= self.longest:
            if len(self) >= self.most:
                self.clear()
            self[piece] = result
        return result
