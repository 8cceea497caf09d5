"""Token ids of whole texts with a public subword tokenizer.

A subword tokenizer of the supported kinds never joins characters across the gap
between a word and the white space or ASCII sign after it. Texts are therefore cut at
those places, and each distinct piece is encoded once per worker and looked up afterwards.
"""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache
from itertools import chain

# The white space of the tokenizers' split patterns (Unicode White_Space).
SPACE = "".join(
    map(chr, (*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000))
)
# A word that an ASCII sign follows, or white space and what follows up to the next gap.
PIECE = re.compile(f"[{SPACE}]*[^\\W_]++(?=[\0-\x7f]|\\Z)|[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
WHOLE = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
GAP = re.compile(f"(?<=[^{SPACE}])(?=[{SPACE}])")
SLICE_CHARS = 1 << 20


def split(text: str) -> list[str]:
    """Pieces of a text that no token crosses."""
    # Some split patterns keep the names of special tokens, as in <|this|>, in one part.
    return (WHOLE if "<|" in text else PIECE).findall(text)


class Encoder:
    """Encodes texts to little-endian unsigned 32-bit ids; keeps about ``keep`` pieces."""

    def __init__(self, path: str, keep: int = 700_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # their names in a text are plain text
        self.keep = keep
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text; none for a null or empty one."""
        if len(self.known) > self.keep:
            self.known.clear()
        pieces = [[split(part) for part in slices(text)] if text else [] for text in texts]
        new = list(set().union(*chain.from_iterable(pieces)).difference(self.known))
        for piece, found in zip(new, self.tokenizer.encode_batch_fast(new, add_special_tokens=False)):
            self.known[piece] = array("I", found.ids).tobytes()
        get = self.known.__getitem__
        return [b"".join(map(get, chain.from_iterable(parts))) for parts in pieces]


@lru_cache(1)
def worker_encoder(path: str) -> Encoder:
    """One encoder per Python worker, so that later tasks find the pieces of earlier ones."""
    return Encoder(path)


def slices(text: str):
    """Cut a very long text at gaps into slices that fit in memory as pieces."""
    at = 0
    while len(text) - at > SLICE_CHARS:
        gap = GAP.search(text, at + SLICE_CHARS)
        if gap is None:
            break
        yield text[at : gap.start()]
        at = gap.start()
    yield text[at:] if at else text


def encoded(encoder: Encoder, texts: list[str | None], group: int = 512):
    """Yield the ids of each text in order, encoding about a slice of text at a time."""
    at, chars = 0, 0
    for i, text in enumerate(texts):
        chars += len(text or "")
        if chars >= SLICE_CHARS or i - at >= group:
            yield from encoder.encode(texts[at : i + 1])
            at, chars = i + 1, 0
    yield from encoder.encode(texts[at:])
