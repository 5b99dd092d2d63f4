"""Token ids of a byte-level BPE vocabulary, as packed little-endian 32-bit integers."""

from __future__ import annotations

import base64
from array import array

import tiktoken

#: How byte-level BPE vocabularies of this family cut a text before merging.
#: The last part matters only where white space characters follow each other.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+"""
SPLIT_SPACES = SPLIT.replace(r"|\s+", r"|\s+(?!\S)|\s+")
#: White space other than blank and line feed, and the pairs of those two.
RARE_SPACES = [chr(c) for c in (*range(0x09, 0x21), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029,
                                0x202F, 0x205F, 0x3000) if c not in (0x0A, 0x20) and chr(c).isspace()]
SPACE_PAIRS = ["  ", "\n\n", " \n", "\n "]


class BytePairs:
    """Encodes whole texts; strings of special tokens in a text are ordinary text.

    ``ranks_file`` is the content of a vocabulary file with a base64 token and
    its id per line. Texts whose white space is single blanks and line feeds,
    the usual case, take a simpler split with the same result.
    """

    def __init__(self, ranks_file: bytes):
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks_file.splitlines())}
        self.simple, self.spaces = (
            tiktoken.Encoding("byte_pairs", pat_str=split, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
            for split in (SPLIT, SPLIT_SPACES))

    def encode(self, text: str | None) -> array:
        if not text:
            return array("I")
        odd = text[-1].isspace() or any(s in text for s in SPACE_PAIRS) or any(s in text for s in RARE_SPACES)
        return array("I", (self.spaces if odd else self.simple)(text))
