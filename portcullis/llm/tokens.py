"""Encode texts as token ids using a tokenizer file from the ``tokenizers`` library."""

import hashlib
import os
import re
from array import array
from collections.abc import Iterator, Sequence
from functools import cached_property
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
import tokenizers
from pyspark.sql import SparkSession

from portcullis.llm.batches import limit_batch_bytes, values

ID_BYTES = 4
_WORD_CACHE_SIZE = 690_000
_MAX_CACHED_WORD_LENGTH = 32
_WORD_BATCH_SIZE = 1_000
_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))
_PLAIN_WORD_PATTERN = re.compile(f" ?[{_LETTERS}]+")
# Covers every type of word boundary and every letter allowed in a plain word.
_PROBE_TEXT = (
    "It's a Test, no?  Two.\n\nLines \n end.. a,b\tc 12,5 d.e \u00e9t\u00e9 \u0301x. NO!! a:b; "
    f"c# d$ e% f& g* {_LETTERS} {' '.join(_LETTERS)} "
)


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of ``name`` in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def _build_char_mask(text: bytes, characters: str) -> np.ndarray:
    return np.frombuffer(
        text.translate(bytes(chr(n) in characters for n in range(256))), bool
    )


def _mark_word_starts(text: bytes) -> np.ndarray:
    """Mark the last whitespace before a word, a line's first word, and punctuation after a letter."""
    data = np.frombuffer(text, np.uint8)
    is_whitespace = (data == ord(" ")) | (data == ord("\n"))
    # These bytes never start whitespace: printable ASCII, and two-byte characters from U+00C0 on.
    can_start_word = ((data > 0x20) & (data < 0x7F)) | ((data >= 0xC3) & (data <= 0xDF))
    # A special token terminates the preceding text, which changes how a whitespace run is split.
    can_start_word &= (data != ord("<")) & (data != ord("["))
    starts = np.zeros(len(data) + 1, bool)
    starts[:-2] = is_whitespace[:-1] & can_start_word[1:]
    starts[1:-1] |= (data[:-1] == ord("\n")) & can_start_word[1:]
    starts[1:-1] |= (
        _build_char_mask(text, ascii_letters)[:-1]
        & _build_char_mask(text, ".,!?:;#$%&*")[1:]
    )
    return starts


def _to_binary_array(data: pa.Buffer, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), data]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


class Encoder:
    """A serializable tokenizer for use in Spark tasks. Only the driver needs the tokenizer file.

    Most tokenizers encode each word independently, and words repeat, so each worker keeps a bounded
    cache of token ids by word. If word-level encoding changes the ids of a probe text, the encoder
    falls back to encoding whole texts. No special tokens, truncation or padding are applied.
    """

    def __init__(self, spark: SparkSession, path: str):
        definition = Path(path).read_bytes()
        self.version = (
            f"{Path(path).stem}@{hashlib.sha256(definition).hexdigest()[:12]}"
        )
        self._definition = spark.sparkContext.broadcast(definition)
        # Workers reuse their copy of a broadcast value across tasks, so it can serve as a cache.
        self._memory = spark.sparkContext.broadcast({})
        limit_batch_bytes(spark)

    @cached_property
    def _tokenizer(self) -> tokenizers.Tokenizer:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = tokenizers.Tokenizer.from_buffer(self._definition.value)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _spellings(self) -> list[str]:
        """Translation table from a plain word's code points to their normalized, pre-tokenized form."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer

        def preprocess(text: str) -> str:
            text = normalizer.normalize_str(text) if normalizer else text
            return (
                "".join(p for p, _ in pre_tokenizer.pre_tokenize_str(text))
                if pre_tokenizer
                else text
            )

        translation_table = [preprocess(chr(code)) for code in range(256)]
        translation_table[ord(" ")] = preprocess(" a").removesuffix(preprocess("a"))
        return translation_table

    @cached_property
    def _works_by_word(self) -> bool:
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        probe = [" ".join([_PROBE_TEXT, *added_tokens]).encode()]
        return list(self._by_word(probe)) == list(self._each(probe))

    def encode(self, texts: Sequence[bytes]) -> Sequence[bytes]:
        """Return each UTF-8 text's token ids, packed as little-endian unsigned 32-bit integers."""
        return self._by_word(texts) if self._works_by_word else list(self._each(texts))

    def _each(self, texts: Sequence[bytes]) -> Iterator[bytes]:
        for offset in range(0, len(texts), _WORD_BATCH_SIZE):
            batch = [
                text.decode(errors="replace")
                for text in texts[offset : offset + _WORD_BATCH_SIZE]
            ]
            for encoding in self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            ):
                yield array("I", encoding.ids).tobytes()

    def _by_word(self, texts: Sequence[bytes]) -> Sequence[bytes]:
        data = b"".join(texts)
        text_offsets = np.cumsum([0, *map(len, texts)])
        starts = _mark_word_starts(data)
        # Trailing whitespace in one text is not a prefix of the next text's first word.
        starts[text_offsets - 1] = False
        starts[text_offsets] = True
        word_offsets = np.flatnonzero(starts)
        words = _to_binary_array(pa.py_buffer(data), word_offsets).dictionary_encode()
        distinct_word_ids = pa.array(
            self._recall(values(words.dictionary)), pa.large_binary()
        )
        _, id_offsets, ids = distinct_word_ids.take(words.indices).buffers()
        id_offsets = np.frombuffer(id_offsets, np.int64, len(word_offsets))
        return values(
            _to_binary_array(ids, id_offsets[word_offsets.searchsorted(text_offsets)])
        )

    def _recall(self, words: np.ndarray) -> list[bytes]:
        """Return each word's token ids. Uncached plain words go directly to the tokenizer's model."""
        cache = self._memory.value
        translation_table = self._spellings
        tokenize = self._tokenizer.model.tokenize
        token_ids = list(map(cache.get, words))
        miss_indices = [index for index, ids in enumerate(token_ids) if ids is None]
        fallback_indices = []
        for index in miss_indices:
            if _PLAIN_WORD_PATTERN.fullmatch(
                word := words[index].decode(errors="replace")
            ):
                tokens = tokenize(word.translate(translation_table))
                token_ids[index] = array("I", [token.id for token in tokens]).tobytes()
            else:
                fallback_indices.append(index)
        for index, ids in zip(fallback_indices, self._each(words[fallback_indices])):
            token_ids[index] = ids
        for index in miss_indices[: _WORD_CACHE_SIZE - len(cache)]:
            if len(words[index]) <= _MAX_CACHED_WORD_LENGTH:
                cache[words[index]] = token_ids[index]
        return token_ids
