"""Encode text as token ids using a saved `tokenizers` vocabulary."""

import json
import os
from collections.abc import Callable
from functools import cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

DEFAULT_VOCABULARY = "byte_bpe_50k.json"

# Pre-tokenization pattern that byte-level BPE applies before merging.
_BYTE_LEVEL_SPLIT = (
    r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def default_tokenizer_path() -> str:
    """Return the path of the default vocabulary under TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)


def load_encoder(path: str) -> Callable[[str], np.ndarray]:
    """Return a function that encodes text as token ids, treating special tokens as ordinary text.

    Plain byte-level BPE uses tiktoken, which produces the same ids in a quarter of the time.
    """
    with open(path, encoding="utf-8") as file:
        config = json.load(file)

    @cache
    def get_tokenizer() -> Tokenizer:
        tokenizer = Tokenizer.from_file(path)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode(text: str) -> np.ndarray:
        return np.array(
            get_tokenizer().encode(text, add_special_tokens=False).ids, np.uint32
        )

    if not _is_plain_byte_level(config):
        return encode
    fast_encoder = _build_byte_level_encoder(config)

    def encode_with_fallback(text: str) -> np.ndarray:
        try:
            return fast_encoder(text)
        except ValueError:
            # tiktoken's regex engine fails on a million consecutive spaces.
            return encode(text)

    return encode_with_fallback


def _is_plain_byte_level(config: dict) -> bool:
    """Return whether this is byte-level BPE with no extra processing and ids in merge order."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_plain = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not config["normalizer"]
        and "merges" in model
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
    )
    if not is_plain:
        return False
    ids = [model["vocab"]["".join(merge).replace(" ", "")] for merge in model["merges"]]
    return ids == sorted(ids)


def _build_byte_level_encoder(config: dict) -> Callable[[str], np.ndarray]:
    # The vocabulary maps printable bytes to themselves and the rest to code points from U+0100.
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    unicode_to_byte = dict(enumerate(sorted(set(range(0x100)) - set(printable)), 0x100))
    special_tokens = {token["content"] for token in config["added_tokens"]}
    ranks = {
        token.translate(unicode_to_byte).encode("latin-1"): rank
        for token, rank in config["model"]["vocab"].items()
        if token not in special_tokens
    }
    encoding = tiktoken.Encoding(
        "byte_level",
        pat_str=_BYTE_LEVEL_SPLIT,
        mergeable_ranks=ranks,
        special_tokens={},
    )
    return encoding.encode_to_numpy
