"""Split text at guaranteed token boundaries so that pre-tokens can be counted independently."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Sequence

import numpy as np
import sentencepiece
import tokenizers

OTHER, SPACE, LINE_SPACE, ALPHANUMERIC, PUNCTUATION, CONTINUATION = range(6)


def _classify_byte(byte: bytes) -> int:
    if byte.isspace():
        return SPACE if byte == b" " else LINE_SPACE
    if b"!" <= byte <= b"~":
        return ALPHANUMERIC if byte.isalnum() else PUNCTUATION
    return CONTINUATION if b"\x80" <= byte < b"\xc0" else OTHER


BYTE_CLASSES = bytes(_classify_byte(bytes([byte])) for byte in range(256))


def _classify_text_bytes(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return each byte's class and a mask of bytes known not to end a whitespace character."""
    data, classes = (
        np.frombuffer(raw, np.uint8) for raw in (text, text.translate(BYTE_CLASSES))
    )
    non_whitespace = classes >= ALPHANUMERIC
    # In UTF-8, all non-ASCII whitespace starts with C2, E1, E2 or E3.
    non_whitespace[1:] &= data[:-1] != 0xC2
    non_whitespace[2:] &= (data[:-2] < 0xE1) | (data[:-2] > 0xE3)
    return classes, non_whitespace


class JsonTokenizer:
    """Wrapper for a ``tokenizers`` file. Text is pre-split only for plain byte-level tokenizers."""

    lead = b""

    def __init__(self, model: bytes) -> None:
        # Spark already runs a task on each core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.library = tokenizers.Tokenizer.from_buffer(model)
        self.library.no_truncation()
        self.library.no_padding()
        config = json.loads(model)
        pre_tokenizer = config.get("pre_tokenizer") or {}
        added_tokens = config.get("added_tokens", [])
        self.specials = [re.escape(token["content"].encode()) for token in added_tokens]
        self.can_cut = (
            pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not (pre_tokenizer.get("add_prefix_space") or config.get("normalizer"))
            and not any(
                t["lstrip"] or t["rstrip"] or t["single_word"] for t in added_tokens
            )
        )

    def cuts(self, text: bytes) -> np.ndarray:
        """Return a mask of the bytes guaranteed to start a pre-token."""
        is_boundary = np.zeros(len(text), bool)
        if self.can_cut:
            classes, non_whitespace = _classify_text_bytes(text)
            is_boundary[1:] = non_whitespace[:-1] & (
                (classes[1:] == SPACE) | (classes[1:] == LINE_SPACE)
            )
            is_boundary[1:] |= (classes[:-1] == ALPHANUMERIC) & (
                classes[1:] == PUNCTUATION
            )
            for pattern in self.specials:
                for match in re.finditer(pattern, text):
                    is_boundary[match.start() + 1 : match.end()] = False
        return is_boundary

    def lengths(self, pre_tokens: Sequence[str]) -> list[int]:
        return list(
            map(
                len,
                self.library.encode_batch_fast(pre_tokens, add_special_tokens=False),
            )
        )


class SentencePieceTokenizer:
    """Wrapper for a ``sentencepiece`` model. Splits on spaces if no token spans two words."""

    def __init__(self, model: bytes) -> None:
        self.library = sentencepiece.SentencePieceProcessor(
            model_proto=model, num_threads=1
        )
        tokens = map(self.library.id_to_piece, range(self.library.get_piece_size()))
        a_ids, b_ids, joined_ids = self.library.encode(["a", "b", "a b"])
        self.can_cut = a_ids + b_ids == joined_ids and not any(
            "▁" in t.lstrip("▁") for t in tokens
        )
        # The model prefixes text with a space. Add it explicitly so all pre-tokens start with one.
        self.lead = b" " if self.can_cut else b""

    def cuts(self, text: bytes) -> np.ndarray:
        is_boundary = np.zeros(len(text), bool)
        if self.can_cut:
            classes, non_whitespace = _classify_text_bytes(text)
            is_boundary[1:] = non_whitespace[:-1] & (classes[1:] == SPACE)
        return is_boundary

    def lengths(self, pre_tokens: Sequence[str]) -> list[int]:
        prefix = "a" if self.can_cut else ""
        prefix_ids, *encodings = self.library.encode(
            [prefix, *(prefix + pre_token for pre_token in pre_tokens)]
        )
        return [len(ids) - len(prefix_ids) for ids in encodings]


Tokenizer = JsonTokenizer | SentencePieceTokenizer
TOKENIZERS = {".json": JsonTokenizer, ".model": SentencePieceTokenizer}
