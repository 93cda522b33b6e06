"""Locate and load vocabulary files for public tokenizers."""

import base64
import json
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from reelshelf.llm.arrays import to_list_array


def vocabulary_file(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to $TOKENIZER_DIR.

    Only the machine that submits the job needs the file. Its contents are broadcast from there.
    """
    return str(Path(folder or os.environ["TOKENIZER_DIR"], name))


def read_ranks(path: str) -> dict[bytes, int]:
    """Read token ranks from a file with one Base64-encoded token and its rank per line."""
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def load_byte_level(tokenizer_file: str, special_tokens: bool = True) -> Tokenizer:
    """Load a byte-level tokenizer, validating that its tokens never cross word boundaries.

    If `special_tokens` is false, special token strings are treated as ordinary text.
    """
    config = json.loads(Path(tokenizer_file).read_text(encoding="utf-8"))
    pre_tokenizer = config["pre_tokenizer"] or {}
    if (
        config["normalizer"]
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or any(map(str.isspace, token["content"]))
            for token in config["added_tokens"]
        )
    ):
        raise ValueError(f"{tokenizer_file} is not a plain byte-level tokenizer")
    if not special_tokens:
        config["added_tokens"] = [
            token for token in config["added_tokens"] if not token["special"]
        ]
    return Tokenizer.from_str(
        json.dumps(config | {"truncation": None, "padding": None})
    )


def encode_each(words: pa.Array, tokenizer: Tokenizer) -> pa.Array:
    """Return each word's token IDs. Avoids batch encoding, which uses a thread and cache per core."""
    encoding = tokenizer.encode(
        words.to_pylist(), is_pretokenized=True, add_special_tokens=False
    )
    offsets = np.searchsorted(encoding.word_ids, np.arange(len(words) + 1))
    return to_list_array(offsets, pa.array(encoding.ids, pa.int32()))


def get_byte_level_pieces(tokenizer: Tokenizer) -> pa.RecordBatch:
    """Return the raw bytes for each token ID."""
    # Visible Latin-1 bytes map to themselves. The rest map to consecutive code points from U+0100.
    visible = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    remapped = sorted(set(range(256)) - set(visible))
    char_to_byte = {chr(b): b for b in visible} | {
        chr(256 + n): b for n, b in enumerate(remapped)
    }
    vocabulary = tokenizer.get_vocab()
    pieces = [
        (
            bytes(map(char_to_byte.get, piece))
            if char_to_byte.keys() >= set(piece)
            else piece.encode()
        )
        for piece in vocabulary
    ]
    return pa.record_batch(
        {"id": pa.array(vocabulary.values(), pa.int32()), "piece": pieces}
    )
