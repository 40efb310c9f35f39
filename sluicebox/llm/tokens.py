"""Tokenize documents and split them, without truncation, into pieces that fit the sequence length."""

import codecs
import json
import os
import string
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from sluicebox.llm.batches import (
    to_binary_array,
    from_binary_array,
    limit_batch_bytes,
    slice_texts_by_bytes,
)
from sluicebox.llm.word_memory import WordTokenCache
from sluicebox.operators.partitioning import spread

SEQUENCE_LENGTH = 2048
ID_TYPE = np.dtype("<u4")
PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
_BYTES_PER_CHUNK = 2 * 2**20
# Match only letters below U+0800, which are classified consistently across the Unicode versions in use.
_PLAIN_WORD_PATTERN = r"\A ?[^\PL\x{800}-\x{10FFFF}]+\z"
# Byte-level BPE maps printable bytes to themselves and the remaining bytes, in order, to code points from 256 up.
_UNPRINTABLE_BYTES = sorted(set(range(256)) - set(map(ord, ByteLevel.alphabet())))
_BYTE_SYMBOLS = "".join(
    chr(256 + _UNPRINTABLE_BYTES.index(byte) if byte in _UNPRINTABLE_BYTES else byte)
    for byte in range(256)
)
# The second-to-last UTF-8 byte of each non-ASCII whitespace character.
_UNICODE_SPACE_BYTES = bytes(
    {chr(code).encode()[-2] for code in range(0x80, 0x3001) if chr(code).isspace()}
)


def default_tokenizer() -> str:
    """Return the path of the default byte-level BPE tokenizer file in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer: str | None = None,
    length: int = SEQUENCE_LENGTH,
    end_id: int = 0,
) -> DataFrame:
    """Return a row per piece: ``doc_id``, ``piece`` (from 0), ``start``, ``length`` and ``ids`` (little-endian uint32).

    Each document is tokenized in full and terminated with ``end_id``; null text is treated as empty. Documents longer
    than ``length`` tokens are split into pieces of that length, where only the first may be shorter. Duplicate rows
    and null ids are processed normally. ``tokenizer`` is the path of a ``tokenizers`` library file, whose contents
    are broadcast to the executors.
    """
    piece_tokenizer = PieceTokenizer(docs.sparkSession, tokenizer, length, end_id)
    return piece_tokenizer.input_of(docs).mapInArrow(
        piece_tokenizer.pieces, PIECE_SCHEMA
    )


class PieceTokenizer:
    """Tokenizes documents and splits them into pieces on the executors.

    Byte-level BPE never merges a word with the whitespace or punctuation that follows it. For these tokenizers, each
    distinct word is encoded once and cached, producing the same ids as encoding the full text at much lower cost.
    """

    def __init__(
        self, spark: SparkSession, tokenizer: str | None, length: int, end_id: int
    ):
        tokenizer_json = Path(tokenizer or default_tokenizer()).read_text(
            encoding="utf-8"
        )
        self.length = length
        self.end_id = end_id
        self.largest_id = max(
            end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values()
        )
        self.separators = _get_word_separators(json.loads(tokenizer_json))
        # Each Python worker deserializes a broadcast once, so the dict also caches state across that worker's tasks.
        self._per_worker = spark.sparkContext.broadcast({"definition": tokenizer_json})

    @staticmethod
    def input_of(docs: DataFrame) -> DataFrame:
        limit_batch_bytes(docs.sparkSession)
        text = coalesce(make_valid_utf8("text"), lit("")).cast("binary")
        return spread(docs.select("doc_id", "text")).select(
            col("doc_id").cast("bigint"), text.alias("text")
        )

    @property
    def _tokenizer(self) -> Tokenizer:
        state = self._per_worker.value
        if "tokenizer" not in state:
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            state["tokenizer"] = Tokenizer.from_str(state["definition"])
            state["tokenizer"].no_truncation()
            state["tokenizer"].no_padding()
        return state["tokenizer"]

    @property
    def _memory(self) -> WordTokenCache:
        state = self._per_worker.value
        if "memory" not in state:
            state["memory"] = WordTokenCache(self.largest_id)
        return state["memory"]

    def pieces(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Tokenize batches from ``input_of`` and yield batches matching ``PIECE_SCHEMA``."""
        for batch in batches:
            for chunk in slice_texts_by_bytes(batch["text"], _BYTES_PER_CHUNK):
                yield self._cut(
                    batch["doc_id"][chunk], *self._encode(batch["text"][chunk])
                )

    def _cut(
        self, doc_ids: pa.Array, token_ids: np.ndarray, doc_lengths: np.ndarray
    ) -> pa.RecordBatch:
        piece_counts = -(-doc_lengths // self.length)
        doc_indices = np.repeat(np.arange(len(doc_lengths)), piece_counts)
        remaining_pieces = (
            np.cumsum(piece_counts)[doc_indices] - np.arange(len(doc_indices)) - 1
        )
        ends = doc_lengths[doc_indices] - remaining_pieces * self.length
        lengths = np.minimum(ends, self.length)
        piece_indices = (piece_counts[doc_indices] - remaining_pieces - 1).astype(
            np.int32
        )
        pieces = to_binary_array(
            token_ids, np.append(0, np.cumsum(lengths)) * ID_TYPE.itemsize
        )
        columns = [
            doc_ids.take(doc_indices),
            piece_indices,
            ends - lengths,
            lengths,
            pieces,
        ]
        return pa.record_batch(columns, ["doc_id", "piece", "start", "length", "ids"])

    def _encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all documents and the token count of each document."""
        data, text_offsets = from_binary_array(texts.cast(pa.binary()))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_offsets] = True
        is_boundary[_find_word_ends(data, self.separators)] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = to_binary_array(data, word_offsets).dictionary_encode()
        encoded = self._memory.encode(words.dictionary, self._encode_words).take(
            words.indices
        )
        token_offsets = encoded.offsets.to_numpy()[
            np.searchsorted(word_offsets, text_offsets)
        ].astype(np.int64)
        return (
            np.insert(encoded.values.to_numpy(), token_offsets[1:], self.end_id),
            np.diff(token_offsets) + 1,
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode each word. Plain alphabetic words need no pre-tokenization, so they go directly to the BPE model."""
        tokenizer = self._tokenizer
        apply_merges = self._tokenizer.model.tokenize

        def encode_word(word: bytes, is_plain: bool) -> list[int]:
            if is_plain and self.separators:
                return [
                    token.id
                    for token in apply_merges(
                        codecs.charmap_decode(word, "strict", _BYTE_SYMBOLS)[0]
                    )
                ]
            return tokenizer.encode_batch_fast(
                [word.decode()], add_special_tokens=False
            )[0].ids

        columns = words, pc.match_substring_regex(
            words.cast(pa.string()), _PLAIN_WORD_PATTERN
        )
        encoded = map(
            encode_word,
            *(column.to_numpy(zero_copy_only=False).tolist() for column in columns),
        )
        return pa.array(list(encoded), pa.list_(pa.uint32()))


def _get_word_separators(config: dict) -> bytes:
    """Return the characters guaranteed to end a word, or empty bytes if the tokenizer is not plain byte-level BPE."""

    def is_split_safe(token: dict) -> bool:
        return not (
            token["rstrip"]
            or token["single_word"]
            or set(token["content"]).isdisjoint(string.punctuation)
        )

    splitter = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    is_plain = (
        splitter.get("type") == "ByteLevel"
        and splitter.get("use_regex")
        and not splitter["add_prefix_space"]
    )
    if (
        not is_plain
        or config["normalizer"]
        or not all(map(is_split_safe, added_tokens))
    ):
        return b""
    return f" \n{string.punctuation}".encode().translate(
        None, "".join(t["content"] for t in added_tokens).encode()
    )


def _find_word_ends(data: np.ndarray, separators: bytes) -> np.ndarray:
    """Return the offsets of separators after an ASCII letter, and of whitespace known to follow non-whitespace."""
    offsets = np.flatnonzero(_bytes_isin(data[2:], separators)) + 2
    prev = data.take(offsets - 1)
    after_non_space = (prev > ord(" ")) & (
        (prev < 0x80) | ~_bytes_isin(data.take(offsets - 2), _UNICODE_SPACE_BYTES)
    )
    return offsets[
        _bytes_isin(prev, string.ascii_letters.encode())
        | after_non_space & (data.take(offsets) <= ord(" "))
    ]


def _bytes_isin(data: np.ndarray, values: bytes) -> np.ndarray:
    return np.frombuffer(
        data.tobytes().translate(bytes(byte in values for byte in range(256))), bool
    )
