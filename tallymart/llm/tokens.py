"""Encode text as token ids using a tokenizer file from the ``tokenizers`` library."""

import os
import re
import struct
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import SparkSession
from tokenizers import Tokenizer

ID_BYTES = 4
# About 130 MB per Python worker.
MAX_CACHED_WORDS = 1_000_000
MAX_CACHED_WORD_BYTES = 40

_PLAIN_WORD = re.compile(rb"([A-Za-z]+)([,.]?)")
# Detects tokenizers whose word-by-word output differs from their full-text output.
_PROBE_TEXT = (
    " It 's  ONE, of\tthe\n12 3\r\n, . Zxqv. caf\u00e9 \u0301\x0bx\x0cy ".encode()
)


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to $TOKENIZER_DIR."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"name the folder that holds {filename}, or set TOKENIZER_DIR")
    return os.path.join(directory, filename)


def pack_ids(ids: list[int]) -> bytes:
    """Pack token ids as little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


def broadcast_encoder(
    spark: SparkSession, tokenizer_file: str
) -> Callable[[bytes], bytes]:
    """Return a function for executors that encodes UTF-8 text as packed token ids.

    The text is not truncated and no special tokens are added. The file's content is broadcast, so
    executors need no access to it. Python workers keep the broadcast value between tasks, so the
    tokenizer and its word cache are reused.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    broadcast_state = spark.sparkContext.broadcast({"definition": tokenizer_json})

    def encode(text: bytes) -> bytes:
        state = broadcast_state.value
        if "encoder" not in state:
            state["encoder"] = WordEncoder(Tokenizer.from_str(state["definition"]))
        return state["encoder"].encode(text)

    return encode


class WordEncoder(dict):
    """Text encoder that lazily caches the packed token ids of each word.

    Some tokenizers lowercase, drop whitespace and split letters from punctuation. For those, a
    word's ids are independent of context and can be cached, and alphabetic words can be passed
    directly to the model, which is much faster. Other tokenizers fall back to full-text encoding.
    """

    def __init__(self, tokenizer: Tokenizer):
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        self._model = tokenizer.model
        added_tokens = (
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        )
        has_added_words = any(
            re.fullmatch("[A-Za-z,. ]+", token) for token in added_tokens
        )
        self._goes_by_word = not has_added_words and self._by_word(
            _PROBE_TEXT
        ) == self._whole(_PROBE_TEXT)

    def encode(self, text: bytes) -> bytes:
        """Encode ``text`` as packed token ids."""
        return self._by_word(text) if self._goes_by_word else self._whole(text)

    def __missing__(self, word: bytes) -> bytes:
        if word.isalpha() and word.islower():
            ids = pack_ids([token.id for token in self._model.tokenize(word.decode())])
        elif word_match := _PLAIN_WORD.fullmatch(word):
            ids = self[word_match[1].lower()] + self[word_match[2]]
        else:
            ids = self._whole(word)
        if len(self) < MAX_CACHED_WORDS and len(word) <= MAX_CACHED_WORD_BYTES:
            self[word] = ids
        return ids

    def _by_word(self, text: bytes) -> bytes:
        return b"".join(map(self.__getitem__, text.split()))

    def _whole(self, text: bytes) -> bytes:
        encoding = self._tokenizer.encode(
            text.decode(errors="replace"), add_special_tokens=False
        )
        return pack_ids(encoding.ids)
