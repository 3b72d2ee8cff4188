"""Encode text as token ids using a Hugging Face ``tokenizers`` file."""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Sequence
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from trailmart.llm.batches import to_utf8_bytes, map_texts

# The byte-level pre-tokenizer regex, and the bytes that map to themselves in byte-level vocabularies.
_BYTE_LEVEL_SPLIT = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

# A space followed by a character that cannot be whitespace. The pre-tokenizer always starts a new token there.
_WORD_START_PATTERN = re.compile(rb" [^\x00-\x20\xC2\xE1-\xE3]|\Z")
_IS_WORD_START_BYTE = np.array(
    [bool(_WORD_START_PATTERN.match(bytes([0x20, byte]))) for byte in range(256)]
)

_NON_LATIN1_PATTERN = re.compile(r"[^\x00-\xFF]+")
_LONG_RUN_THRESHOLD = 2000

# Larger chunks contain more repeated words, which are encoded only once per chunk.
_CHUNK_BYTES = 8 << 20


def tokenize(
    documents: DataFrame, tokenizer_file: str, end_id: int, keep_cols: Sequence[str]
) -> tuple[DataFrame, np.dtype]:
    """Return ``keep_cols`` with ``ids`` (the text's token ids followed by ``end_id``) and their count, ``doc_tokens``.

    ``ids`` is binary, packed as uint16 if all ids fit and uint32 otherwise; that dtype is also returned. The
    tokenizer file is read once on the driver and broadcast. Null text is treated as empty.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    id_type = np.dtype(
        "<u2"
        if max(end_id, *Tokenizer.from_str(definition).get_vocab().values()) < 1 << 16
        else "<u4"
    )
    broadcast = documents.sparkSession.sparkContext.broadcast(
        {"definition": definition, "ranks": to_tiktoken_ranks(definition)}
    )

    def encode(texts: pa.Array) -> list:
        # Python workers reuse their copy of a broadcast across tasks, so each builds the encoder only once.
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = Encoder(**broadcast.value)
        encoded = broadcast.value["encoder"].encode(
            [text.decode(errors="replace") for text in to_utf8_bytes(texts)]
        )
        ids = [np.append(token_ids, end_id).astype(id_type) for token_ids in encoded]
        return [[token_ids.tobytes() for token_ids in ids], list(map(len, ids))]

    return (
        map_texts(
            documents, keep_cols, "ids binary, doc_tokens bigint", encode, _CHUNK_BYTES
        ),
        id_type,
    )


class Encoder:
    """A batch encoder that produces the same ids as ``Tokenizer.encode`` with ``add_special_tokens=False``.

    Given the ``ranks`` of a byte-level BPE, each distinct word in a batch is encoded once with ``tiktoken``, which
    applies the same merges several times faster. Falls back to ``tokenizers`` for texts that the two libraries
    could split differently, and for all other tokenizer types.
    """

    def __init__(self, definition: str, ranks: dict | None):
        self._definition = definition
        self._by_rank = ranks and tiktoken.Encoding(
            "converted", pat_str=_BYTE_LEVEL_SPLIT, **ranks
        )
        if ranks:
            vocabulary = ranks["mergeable_ranks"] | ranks["special_tokens"]
            self._token_bytes = np.bincount(
                list(vocabulary.values()), list(map(len, vocabulary))
            ).astype(np.int32)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode(self, texts: Sequence[str]) -> list[np.ndarray]:
        safe_texts = {
            i: text.encode()
            for i, text in enumerate(texts)
            if self._by_rank and _is_tiktoken_safe(text)
        }
        splits = {
            i: _WORD_START_PATTERN.search(text).start()
            for i, text in safe_texts.items()
        }
        tail_ids = dict(
            zip(
                safe_texts,
                self._encode_words(
                    [text[splits[i] :] for i, text in safe_texts.items()]
                ),
            )
        )

        def encode_text(i: int) -> np.ndarray:
            if i not in safe_texts:
                return np.array(
                    self._tokenizer.encode(texts[i], add_special_tokens=False).ids,
                    np.uint32,
                )
            head_ids = self._by_rank.encode(
                safe_texts[i][: splits[i]].decode(), allowed_special="all"
            )
            return np.concatenate([np.array(head_ids, np.uint32), tail_ids[i]])

        return list(map(encode_text, range(len(texts))))

    def _encode_words(self, texts: list[bytes]) -> list[np.ndarray]:
        """Encode texts that begin at a word start, so their words can be concatenated and encoded in any order."""
        content = np.frombuffer(b"".join(texts), np.uint8)
        if not len(content):
            return [np.empty(0, np.uint32)] * len(texts)
        spaces = np.flatnonzero(content[:-1] == 0x20)
        bounds = np.append(
            spaces[_IS_WORD_START_BYTE[content[spaces + 1]]], len(content)
        )
        words = pa.LargeStringArray.from_buffers(
            len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(content)
        )
        words = words.dictionary_encode()

        _, offsets, dict_buffer = words.dictionary.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(words.dictionary) + 1)
        ids = self._by_rank.encode_to_numpy(
            dict_buffer[: offsets[-1]].to_pybytes().decode(), allowed_special="all"
        )
        ids_by_word = pa.LargeListArray.from_arrays(
            np.cumsum(self._token_bytes[ids]).searchsorted(offsets, "right"), ids
        )
        encoded_words = ids_by_word.take(words.indices)
        text_ends = encoded_words.offsets.to_numpy()[
            bounds.searchsorted(np.cumsum(list(map(len, texts))))
        ]
        return np.split(encoded_words.values.to_numpy(), text_ends[:-1])


def to_tiktoken_ranks(definition: str) -> dict | None:
    """Convert the vocabulary to ``tiktoken`` format, or return None if the tokenizer is not a plain byte-level BPE.

    Merging by token id is equivalent to following the merge list if ids increase along that list and every token
    encodes to itself.
    """
    config = json.loads(definition)
    tokenizer = Tokenizer.from_str(definition)
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    added = config["added_tokens"]
    if (
        config["normalizer"]
        or not pre_tokenizer.items()
        >= {"type": "ByteLevel", "use_regex": True, "add_prefix_space": False}.items()
        or "merges" not in model
        or any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        or any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or not token["special"]
            for token in added
        )
        or any(
            " " in token["content"] or not token["content"].isascii() for token in added
        )
    ):
        return None
    unprintable = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
    char_to_byte = {chr(b): b for b in _PRINTABLE_BYTES} | {
        chr(256 + i): b for i, b in enumerate(unprintable)
    }
    merged = ["".join(merge).replace(" ", "") for merge in model["merges"]]
    ids = [model["vocab"][token] for token in merged]
    if ids != sorted(set(ids)) or any(
        len(tokenizer.model.tokenize(token)) != 1 for token in [*char_to_byte, *merged]
    ):
        return None
    return {
        "mergeable_ranks": {
            bytes(map(char_to_byte.get, token)): model["vocab"][token]
            for token in [*char_to_byte, *merged]
        },
        "special_tokens": {token["content"]: token["id"] for token in added},
    }


def _is_tiktoken_safe(text: str) -> bool:
    """Return whether ``text`` can safely be encoded with ``tiktoken``.

    It must have no character whose class depends on the Unicode version, and no run too long for regex backtracking.
    """

    def get_major_category(category: str) -> str:
        return category[0] if category[0] in "LNZ" else ""

    is_latin1 = len(text.encode("latin-1", "ignore")) == len(text)
    for char in () if is_latin1 else set("".join(_NON_LATIN1_PATTERN.findall(text))):
        category = unicodedata.category(char)
        if category == "Cn" or get_major_category(category) != get_major_category(
            unicodedata.ucd_3_2_0.category(char)
        ):
            return False
    blocks = (
        text[stop - _LONG_RUN_THRESHOLD : stop]
        for stop in range(_LONG_RUN_THRESHOLD, len(text), _LONG_RUN_THRESHOLD)
    )
    return all(" " in block and not block.isspace() for block in blocks)
