"""Cutting texts where byte-level tokenizers never join characters.

The split pattern of these tokenizers starts a new word at white space that
follows another character, and at punctuation that follows a letter or digit,
whatever stands further away.  A text can be cut there, and each distinct piece
encoded once."""

from __future__ import annotations

import re

#: The code points that Unicode counts as white space.
POINTS = (*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)
SPACE = "".join(map(chr, POINTS))
ANY_PIECE = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
#: What the quick cut below would get wrong.
UNEVEN = re.compile(f"[{SPACE}][ \n]|[\\W_][.,]|\0")


def pieces(text: str) -> list[str]:
    """Parts of a text that are encoded apart from each other; joined they are the text.
    Each starts with white space, or with a point or comma after a letter or digit."""
    if UNEVEN.search(text):
        return ANY_PIECE.findall(text)
    for start in " \n.,":
        text = text.replace(start, "\0" + start)
    found = text.split("\0")
    return found if found[0] else found[1:]
