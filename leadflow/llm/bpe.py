"""Byte-level BPE files of the ``tokenizers`` library, merged by a faster engine.

A merge rule joins two neighbours whenever their union is in the vocabulary, and
what happens inside one token never depends on what stands beside it.  So an
engine that ranks unions in merge order gives the library's tokens.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import tiktoken

PART_CHARS = 1 << 20


def byte_of_symbol() -> dict[str, int]:
    """The printable stand-in characters that byte-level files use for the 256 bytes."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}


class Vocabulary:
    """Bytes and ids of a tokenizer file's BPE model.

    With an end-of-word suffix, the byte ``end`` marks the end of a word; its
    union with any byte comes before every merge rule.
    """

    def __init__(self, source: str, end: bytes = b"\n"):
        model = json.loads(source)["model"]
        if model["type"] != "BPE" or model.get("continuing_subword_prefix") or model.get("dropout"):
            raise ValueError("not a plain byte-level BPE file")
        symbols, suffix = byte_of_symbol(), model.get("end_of_word_suffix") or ""

        def raw(token: str) -> bytes:
            last = bool(suffix) and token.endswith(suffix)
            return bytes(symbols[c] for c in (token[:-len(suffix)] if last else token)) + end * last

        self.ranks = {bytes([b]): b for b in range(256)}
        if suffix:
            self.ranks |= {bytes([b]) + end: 256 + b for b in range(256)}
        for pair in model["merges"]:
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self.ranks.setdefault(raw(left + right), len(self.ranks))
        self.ids = {raw(token): number for token, number in model["vocab"].items()
                    if all(c in symbols for c in token.removesuffix(suffix))}

    def engine(self, pattern: str) -> tiktoken.Encoding:
        """An encoder whose tokens are ranks; ``id_of_rank`` turns them into ids."""
        return tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=self.ranks, special_tokens={})

    def id_of_rank(self) -> list[int]:
        return [self.ids.get(token, -1) for token in sorted(self.ranks, key=self.ranks.__getitem__)]


def parts(text: str) -> Iterator[str]:
    """Cut a very long text before single blanks between two words, where no token crosses."""
    start = 0
    while len(text) - start > PART_CHARS:
        at = text.find(" ", start + PART_CHARS)
        while at > 0 and (text[at - 1].isspace() or text[at + 1:at + 2].isspace()):
            at = text.find(" ", at + 1)
        if at < 0:
            break
        yield text[start:at]
        start = at
    yield text[start:]
