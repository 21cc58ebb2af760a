"""Token ids of texts, encoded piece by piece so that repeated pieces are encoded once.

Byte-level vocabularies never join text across a space that a character other than white space
follows, so a text can be cut before each such space and its pieces encoded one by one.  The
ids are the ones that the `tokenizers` library returns for the whole text.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

#: How byte-level vocabularies split text before they merge bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Pieces that one worker remembers.
REMEMBERED = 400_000

_LONG_GAP = re.compile(r" (?!\S)")
_CUT = re.compile(r" (?=\S)")


def _byte_alphabet() -> dict[str, int]:
    """The printable characters that stand for the 256 bytes in a byte-level vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class Pieces(dict):
    """The encoded form of each piece, made when it is first asked for; holds a bounded number."""

    def __init__(self, encode, known: dict | None = None):
        super().__init__(known or {})
        self.encode, self.most = encode, len(self) + REMEMBERED

    def __missing__(self, piece: str):
        made = self.encode(" " + piece)
        if len(self) < self.most:
            self[piece] = made
        return made


class ByteLevelEncoder:
    """Encodes with a byte-level vocabulary in the `tokenizers` library's JSON format."""

    def __init__(self, spec: str):
        self.whole = Tokenizer.from_str(spec)
        self.whole.no_padding()
        self.whole.no_truncation()
        parsed = json.loads(spec)
        special = [t["content"] for t in parsed.get("added_tokens", [])]
        self.special = re.compile("|".join(map(re.escape, special))) if special else None
        alphabet = _byte_alphabet()
        ranks = {bytes(alphabet[c] for c in token): i for token, i in parsed["model"]["vocab"].items() if token not in special}
        self.coder = tiktoken.Encoding("byte-level", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.kind = np.dtype("<u2") if self.whole.get_vocab_size() <= 1 << 16 else np.dtype("<u4")

    def pack(self, ids: list[int]) -> bytes:
        return np.array(ids, self.kind).tobytes()

    def plain(self, text: str) -> list[int]:
        return self.coder.encode_ordinary(text)

    def has_special(self, text: str) -> bool:
        return self.special is not None and self.special.search(text) is not None

    def cut(self, text: str) -> list[str]:
        """The pieces of a text; a space stood before each but the first."""
        return _CUT.split(text) if _LONG_GAP.search(text) else text.split(" ")


def is_byte_level(spec: str) -> bool:
    """Whether `ByteLevelEncoder` gives this vocabulary's ids: plain byte-level BPE whose ids follow the order of merges."""
    parsed = json.loads(spec)
    splitter = parsed.get("pre_tokenizer") or {}
    if splitter.get("type") != "ByteLevel" or parsed["model"].get("type", "BPE") != "BPE":
        return False
    vocab, merges = parsed["model"]["vocab"], parsed["model"]["merges"]
    ids = [vocab["".join(m.split(" ") if isinstance(m, str) else m)] for m in merges]
    return (
        ids == sorted(ids) and
        not splitter.get("add_prefix_space") and splitter.get("use_regex", True) and not parsed.get("normalizer") and not parsed["model"].get("ignore_merges")
    )


@lru_cache(maxsize=2)
def byte_level_encoder(spec: str) -> ByteLevelEncoder:
    """One encoder for each worker and vocabulary."""
    return ByteLevelEncoder(spec)
