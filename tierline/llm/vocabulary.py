"""Tokenizer files: read once by the caller, then sent to the workers, which need no copy on disk."""

from __future__ import annotations

import json
import os
from functools import lru_cache
from pathlib import Path


def tokenizer_spec(path: str | None, name: str) -> str:
    """The JSON text of a tokenizer: ``path``, or file ``name`` in the folder that TOKENIZER_DIR names."""
    return Path(path or Path(os.environ["TOKENIZER_DIR"], name)).read_text(encoding="utf-8")


def piece_model(path: str | None, name: str) -> bytes:
    """The contents of a SentencePiece model: ``path``, or file ``name`` in the folder that TOKENIZER_DIR names."""
    return Path(path or Path(os.environ["TOKENIZER_DIR"], name)).read_bytes()


@lru_cache(maxsize=2)
def load(spec: str):
    """The tokenizer for a JSON text, without truncation and padding; one per worker process."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(spec)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def pieces(spec: str) -> dict[int, bytes]:
    """Each id's piece of text in UTF-8, added tokens included."""
    parts = json.loads(spec)
    found = {i: piece.encode() for piece, i in parts["model"]["vocab"].items()}
    return found | {t["id"]: t["content"].encode() for t in parts["added_tokens"]}
