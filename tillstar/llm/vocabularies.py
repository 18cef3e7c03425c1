"""Readers for the vocabulary files of byte-level BPE tokenizers. The files are only needed on the driver."""

from __future__ import annotations

import base64
import json
import os
from pathlib import Path
from typing import NamedTuple

from tillstar.errors import ConfigurationError


class MergeRules(NamedTuple):
    """BPE rules: the token id of each byte, (left, right, merged) token ids in rank order, and special tokens."""

    byte_tokens: list[int]
    merges: list[tuple[int, int, int]]
    specials: list[str]


def resolve_vocabulary_path(
    filename: str, directory: str | os.PathLike | None = None
) -> Path:
    """Return the path of `filename` in `directory`, which defaults to the TOKENIZER_DIR environment variable."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ConfigurationError(
            "name the folder of the tokenizer files, or set TOKENIZER_DIR"
        )
    return Path(directory, filename)


def read_ranks(path: str | os.PathLike) -> dict[bytes, int]:
    """Read a `.tiktoken` file into a token-to-rank mapping. Ranks are also the token ids."""
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}


def _build_byte_alphabet() -> list[str]:
    """Map each byte to its vocabulary character: itself if visible, otherwise the next unused one from U+0100."""
    fallback_chars = map(chr, range(256, 512))
    return [
        chr(byte) if chr(byte).isprintable() and byte != 32 else next(fallback_chars)
        for byte in range(256)
    ]


def read_merge_rules(path: str | os.PathLike) -> MergeRules:
    """The rules in a `tokenizers` JSON file. Any but a plain byte-level BPE is refused rather than miscounted."""
    spec = json.loads(Path(path).read_bytes())
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    added_tokens = spec["added_tokens"]
    unsupported_options = [
        spec["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token[option]
            for token in added_tokens
            for option in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel") or any(
        unsupported_options
    ):
        raise ConfigurationError(f"{path} is not a plain byte-level BPE tokenizer")
    vocab = model["vocab"]
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    return MergeRules(
        [vocab[character] for character in _build_byte_alphabet()],
        [(vocab[left], vocab[right], vocab[left + right]) for left, right in pairs],
        [token["content"] for token in added_tokens],
    )
