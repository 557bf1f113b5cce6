"""Token ids of texts, exactly as the tokenizer's own library gives them.

Byte-level BPE files are encoded by tiktoken from the file's own vocabulary, which gives the
ids of the tokenizers library in a tenth of the time; every other file by its library. So are
texts with runs of white space that are too long for tiktoken's splitting.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from functools import lru_cache

import numpy as np

#: The split of byte-level BPE: contractions, words, numbers, other characters, white space.
_PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
#: Of several white-space characters before a word, the last belongs to the word.
_SPACES = r"|\s+(?!\S)|\s+"
_TWO_SPACES = re.compile(r"\s\s")


def _byte_characters() -> dict[str, int]:
    """The characters that byte-level BPE files write for the 256 bytes."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def _byte_bpe(spec: dict):
    """Encoders for texts with and without repeated white space, or None for another kind of file."""
    split, model = spec.get("pre_tokenizer") or {}, spec["model"]
    if (split.get("type") != "ByteLevel" or split.get("add_prefix_space") or not split.get("use_regex", True)
            or spec.get("normalizer") or model.get("type") != "BPE"
            or any(model.get(k) for k in ("dropout", "ignore_merges", "continuing_subword_prefix", "end_of_word_suffix"))
            or any(t.get(k) for t in spec["added_tokens"] for k in ("lstrip", "rstrip", "single_word"))):
        return None
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    merged = [model["vocab"]["".join(m if isinstance(m, list) else m.split(" "))] for m in model["merges"]]
    if merged != sorted(merged):
        return None  # ids must rank the merges
    import tiktoken
    byte_of = _byte_characters()
    ranks = {bytes(map(byte_of.__getitem__, t)): i for t, i in model["vocab"].items() if t not in special}
    return tuple(tiktoken.Encoding("file", pat_str=_PIECES + spaces, mergeable_ranks=ranks, special_tokens=special)
                 for spaces in (_SPACES, r"|\s+"))


@lru_cache(maxsize=4)
def _library_encoder(path: str):
    """Encodes texts by the tokenizers library, loaded when it is first needed."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(path)
    return lambda text: np.asarray(tokenizer.encode(text, add_special_tokens=False).ids, "<u4")


class TextTokenizer:
    """Encodes texts with the tokenizer of a .json (tokenizers) or .model (sentencepiece) file."""

    def __init__(self, path: str):
        if path.endswith(".model"):
            import sentencepiece
            model = sentencepiece.SentencePieceProcessor(model_file=path)
            self._encode = lambda text: np.asarray(model.encode(text), "<u4")
            return
        with open(path, encoding="utf-8") as f:
            encoders = _byte_bpe(json.load(f))
        if not encoders:
            self._encode = _library_encoder(path)
            return
        any_text, single_spaces = encoders

        def encode(text: str) -> np.ndarray:
            encoding = any_text if _TWO_SPACES.search(text) else single_spaces
            try:
                return encoding.encode_to_numpy(text, allowed_special="all")
            except ValueError:  # about a million white-space characters in a row
                return _library_encoder(path)(text)
        self._encode = encode

    def encode(self, text: str) -> np.ndarray:
        """The ids as little-endian unsigned 32-bit integers, without added special tokens."""
        return self._encode(text)


@lru_cache(maxsize=4)
def load_tokenizer(path: str) -> TextTokenizer:
    """The tokenizer of a file, loaded once per process."""
    return TextTokenizer(path)


def tokenizer_version(path: str) -> str:
    """Digest of the tokenizer file: counts made with another file never mix with these."""
    with open(path, "rb") as f:
        return hashlib.sha256(f.read()).hexdigest()
