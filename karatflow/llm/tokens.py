"""Token ids of whole texts, with the ids of words that were seen before taken from a bounded cache."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator

# The split pattern that belongs to the public byte-level vocabularies.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

# A single space between two other characters always starts a new token of the byte-level split pattern.
BREAK = re.compile(r"(?<=\S)(?= \S)")


def pieces(text: str) -> list[str]:
    """Cut a text where no token can cross, so that the ids of the pieces, joined, are the ids of the text."""
    if not text:
        return []
    out = []
    for line in text.split("\n"):
        words = line.split(" ")
        if words != line.split():  # doubled, leading or other white space: a lookaround decides each cut
            return BREAK.split(text)
        out.append(words[0])
        out += [" " + word for word in words[1:]]
        out.append("\n")
    out.pop()
    return out


class CachedEncoder:
    """Encode texts with ``encode_many(strings) -> ids of each, as bytes of little-endian unsigned 32-bit integers``.

    At most ``limit`` pieces are remembered; then the cache starts afresh.
    """

    def __init__(self, encode_many: Callable[[list[str]], Iterable[bytes]], limit: int = 500_000):
        self.encode_many, self.limit, self.known = encode_many, limit, {}

    def encode(self, texts: list[str]) -> list[bytes]:
        cut = [pieces(t) for t in texts]
        known = self.known
        new = list(set().union(*cut).difference(known))
        if new and len(known) + len(new) > self.limit:
            known.clear()
            new = list(set().union(*cut))
        known.update(zip(new, self.encode_many(new)))
        return [b"".join(map(known.__getitem__, own)) for own in cut]


def in_portions(texts: list[str], chars: int = 2_000_000) -> Iterator[tuple[int, list[str]]]:
    """Runs of texts of about ``chars`` characters (a longer text stands alone), each with its first position."""
    start, held = 0, 0
    for i, text in enumerate(texts):
        if held and held + len(text) > chars:
            yield start, texts[start:i]
            start, held = i, 0
        held += len(text)
    if start < len(texts):
        yield start, texts[start:]
