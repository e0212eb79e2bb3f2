"""Pretrained tokenizers, broadcast to the executors and loaded once per Python worker."""

import base64
import hashlib
import importlib.metadata
import json
import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
import tokenizers
from pyspark.sql import SparkSession

from plimsoll.llm.texts import as_bytes, iter_batch_bounds

Encoder = Callable[[list[str]], pa.ListArray]

# Preferred batch size for encoding: larger batches have a higher share of repeated words.
ENCODING_BATCH_BYTES = 4 << 20

_MAX_FILE_BYTES = 64 << 20
_MAX_REMEMBERED_BYTES = 24 << 20
_LIBRARY_CALL_BYTES = 4 << 10
_TOKEN_IDS_TYPE = pa.list_(pa.uint32())

# Pre-tokenization pattern for byte-level BPE. Rank files do not include it.
_TIKTOKEN_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


class Vocabulary:
    """A tokenizer loaded from a `.json` (tokenizers), `.model` (sentencepiece) or `.tiktoken` file.

    A relative `path` is resolved against TOKENIZER_DIR. Set `by_word` if the tokenizer always splits
    before a space that follows a visible character and before a comma or full stop that follows a
    letter, as word-level and byte-level BPE commonly do. Each distinct word is then encoded once,
    which produces the same token ids several times faster.
    """

    def __init__(
        self, spark: SparkSession, path: str | os.PathLike, by_word: bool = False
    ):
        path = (
            Path(path)
            if os.path.isabs(path)
            else Path(os.environ["TOKENIZER_DIR"], path)
        )
        if (
            path.suffix not in _TOKENIZER_BACKENDS
            or path.stat().st_size > _MAX_FILE_BYTES
        ):
            raise ValueError(
                f"{path} must end in one of {list(_TOKENIZER_BACKENDS)} and hold at most {_MAX_FILE_BYTES} bytes"
            )
        content = path.read_bytes()
        library, self._load = _TOKENIZER_BACKENDS[path.suffix]
        self._by_word = by_word
        self._shared = spark.sparkContext.broadcast({"content": content})

        library_version = f"{library} {importlib.metadata.version(library)}\n"
        #: Digest of the tokenizer file and the version of the library that loads it.
        self.version = hashlib.sha256(library_version.encode() + content).hexdigest()
        config = json.loads(content) if library == "tokenizers" else {}
        normalizer = config.get("normalizer") or {"normalizers": []}
        #: The normalisation steps of a `.json` tokenizer, and the added tokens that it extracts first.
        self.normalizers: list[dict] = normalizer.get("normalizers", [normalizer])
        self.special_strings: list[str] = [
            token["content"] for token in config.get("added_tokens", [])
        ]

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each full text, treating nulls as empty and adding no special tokens."""
        if not self._by_word:
            return self._encode_each(texts)
        words, bounds = _split_into_words(texts)
        dict_encoded = words.dictionary_encode()
        token_ids = self._encode_distinct(dict_encoded.dictionary).take(
            dict_encoded.indices
        )
        # Arrow's allocator would otherwise retain the lookup tables' memory, several times the size of the texts.
        pa.default_memory_pool().release_unused()
        return pa.ListArray.from_arrays(
            token_ids.offsets.take(bounds), token_ids.values
        )

    def _encode_each(self, texts: pa.Array) -> pa.ListArray:
        # Workers reuse a broadcast value across tasks, so it also serves as a per-worker cache.
        cache = self._shared.value
        if "encoder" not in cache:
            cache["encoder"] = self._load(cache["content"])
        strings = texts.fill_null("").to_numpy(zero_copy_only=False).tolist()
        encoded = [
            cache["encoder"](strings[start:end])
            for start, end in iter_batch_bounds(texts, _LIBRARY_CALL_BYTES)
        ]
        return pa.chunked_array(encoded, _TOKEN_IDS_TYPE).combine_chunks()

    def _encode_distinct(self, words: pa.Array) -> pa.ListArray:
        cache = self._shared.value
        cached_words, cached_ids = cache.get(
            "words", (words[:0], pa.array([], _TOKEN_IDS_TYPE))
        )
        # Frequent words tend to be cached early, so evict the newest entries first.
        while cached_words.nbytes + cached_ids.nbytes > _MAX_REMEMBERED_BYTES:
            cached_words, cached_ids = (
                cached_words[: len(cached_words) * 7 // 8],
                cached_ids[: len(cached_words) * 7 // 8],
            )
        matches = pc.index_in(cached_words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(cached_words) + np.arange(len(new_words))
        cached_ids = pa.concat_arrays([cached_ids, self._encode_each(new_words)])
        cache["words"] = pa.concat_arrays([cached_words, new_words]), cached_ids
        return cached_ids.take(cache_indices)


def _split_into_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts at the `by_word` boundaries, returning the words and the index of each text's first word."""
    encoded = as_bytes(texts)
    data = np.frombuffer(b"".join(encoded), np.uint8)
    text_starts = np.cumsum([0, *map(len, encoded)])
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (data[1:] == 0x20) & (data[:-1] > 0x20)
    # In UTF-8, non-ASCII whitespace is two bytes starting with C2, or three starting with E1 to E3.
    is_boundary[2:] &= data[:-1] != 0xC2
    is_boundary[3:] &= (data[:-2] < 0xE1) | (data[:-2] > 0xE3)
    follows_letter = (data[:-1] >= ord("a")) & (data[:-1] <= ord("z"))
    is_boundary[1:-1] |= follows_letter & (
        (data[1:] == ord(",")) | (data[1:] == ord("."))
    )
    is_boundary[text_starts] = True
    offsets = np.flatnonzero(is_boundary)
    words = pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )
    return words, np.searchsorted(offsets, text_starts)


def _load_huggingface(content: bytes) -> Encoder:
    # Disable parallelism by default, since Spark allocates one core per task.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = tokenizers.Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(texts: list[str]) -> pa.ListArray:
        # Elements of a pretokenized input are encoded independently, with less overhead than batch encoding.
        encoding = tokenizer.encode(
            texts, is_pretokenized=True, add_special_tokens=False
        )
        offsets = np.searchsorted(encoding.word_ids, np.arange(len(texts) + 1)).astype(
            np.int32
        )
        return pa.ListArray.from_arrays(offsets, np.array(encoding.ids, np.uint32))

    return encode


def _load_sentencepiece(content: bytes) -> Encoder:
    processor = sentencepiece.SentencePieceProcessor(model_proto=content)
    return lambda texts: pa.array(
        processor.encode(texts, num_threads=1), _TOKEN_IDS_TYPE
    )


def _load_tiktoken(content: bytes) -> Encoder:
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, content.splitlines())
    }
    encoding = tiktoken.Encoding(
        "ranks",
        pat_str=_TIKTOKEN_SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    )
    return lambda texts: pa.array(
        [encoding.encode_ordinary(text) for text in texts], _TOKEN_IDS_TYPE
    )


_TOKENIZER_BACKENDS = {
    ".json": ("tokenizers", _load_huggingface),
    ".model": ("sentencepiece", _load_sentencepiece),
    ".tiktoken": ("tiktoken", _load_tiktoken),
}
