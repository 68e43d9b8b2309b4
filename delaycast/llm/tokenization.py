"""Tokenize documents and split the token ids into pieces that fit the sequence length."""

import json
import os
import string
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from delaycast.llm.blocks import TextBlock, concat_ranges, iter_block_slices
from delaycast.llm.corpus import select_id_and_text
from delaycast.operators.arrays import get_column_type

SEQUENCE_TOKENS = 2048
DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_BLOCK_BYTES = 4 * 1024 * 1024
_REMEMBERED_CHUNKS = 1_000_000
_CHUNKS_PER_CALL = 1000
_PUNCTUATION = ".,;:!?"
_ADDED_TOKEN_STARTS = "<["


def _build_byte_mask(byte_values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


_IS_PUNCTUATION = _build_byte_mask(_PUNCTUATION.encode())
_IS_ALPHANUMERIC = _build_byte_mask((string.ascii_letters + string.digits).encode())
# Exclude bytes that can start whitespace (including four UTF-8 lead bytes) or an added token.
_IS_WORD_START = ~_build_byte_mask(
    bytes(range(33)) + b"\xc2\xe1\xe2\xe3" + _ADDED_TOKEN_STARTS.encode()
)


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    max_length: int = SEQUENCE_TOKENS,
    eos_token_id: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per document piece: ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``.

    Each text is tokenized in full and followed by ``eos_token_id``; null or empty text yields only
    that id. Documents longer than ``max_length`` are split so that only the first piece can be
    shorter. ``ids`` holds little-endian uint32 values. Duplicate rows produce duplicate pieces.

    ``tokenizer_path`` points to a ``tokenizers`` JSON file and defaults to the byte-level tokenizer
    in ``TOKENIZER_DIR``. The file only needs to exist on the driver.
    """
    path = tokenizer_path or os.path.join(
        os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER
    )
    tokenizer_json = Path(path).read_text(encoding="utf-8")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_padding()
    tokenizer.no_truncation()
    token_widths = (
        _token_widths(tokenizer)
        if _is_plain_byte_level_bpe(json.loads(tokenizer_json))
        else None
    )
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        (tokenizer, token_widths)
    )

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = Encoder(*tokenizer_broadcast.value, eos_token_id)
        for batch in batches:
            for block_slice in iter_block_slices(batch["text"], _BLOCK_BYTES):
                yield _build_piece_batch(
                    batch["doc_id"][block_slice],
                    *encoder(batch["text"][block_slice]),
                    max_length,
                )

    text_df = select_id_and_text(docs, id_col, text_col)
    schema = f"doc_id {get_column_type(text_df, 'doc_id')}, piece int, start bigint, length bigint, ids binary"
    return text_df.mapInArrow(tokenize_partition, schema)


class Encoder:
    """Text encoder that caches token ids per word when ``token_widths`` (in bytes) is provided.

    A byte-level tokenizer never merges across pre-tokenization boundaries. Texts are split into
    chunks at guaranteed boundaries, and the ids of previously seen chunks are reused.
    """

    def __init__(
        self, tokenizer: Tokenizer, token_widths: np.ndarray | None, eos_token_id: int
    ):
        self._tokenizer = tokenizer
        self._widths = token_widths
        self._end_id = eos_token_id
        self._chunks = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.uint32()))

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with EOS after each text, and per-text token counts."""
        if self._widths is None:
            encode = self._tokenizer.encode
            ids_per_text = [
                encode(text, add_special_tokens=False).ids for text in texts.to_pylist()
            ]
            ids_with_eos = [
                np.array([*ids, self._end_id], np.uint32) for ids in ids_per_text
            ]
            return np.concatenate(ids_with_eos), np.array(
                [len(ids) for ids in ids_with_eos]
            )
        block = TextBlock.of(texts)
        split_points = _find_safe_split_points(block)
        buffers = [
            None,
            pa.py_buffer(split_points.astype(np.int32)),
            pa.py_buffer(block.data),
        ]
        encoded = self._encode_chunks(
            pa.Array.from_buffers(pa.string(), len(split_points) - 1, buffers)
        )
        token_offsets = encoded.offsets.to_numpy()[
            np.searchsorted(split_points, block.offsets)
        ].astype(np.int64)
        ids = encoded.values.to_numpy().copy()
        # The newline after each text is its own chunk and token, so it can be overwritten with EOS.
        ids[token_offsets[1:] - 1] = self._end_id
        return ids, np.diff(token_offsets)

    def _encode_chunks(self, chunks: pa.Array) -> pa.ListArray:
        if len(self._chunks) > _REMEMBERED_CHUNKS:
            # Evict the newest entries, since the chunks seen first tend to be the most frequent.
            retained = slice(_REMEMBERED_CHUNKS // 2)
            self._chunks, self._ids = self._chunks[retained], self._ids[retained]
        num_cached = len(self._chunks)
        dict_encoded = pa.concat_arrays([self._chunks, chunks]).dictionary_encode()
        self._chunks = dict_encoded.dictionary
        batch_starts = range(num_cached, len(self._chunks), _CHUNKS_PER_CALL)
        new_ids = (
            self._encode_new(self._chunks[start : start + _CHUNKS_PER_CALL])
            for start in batch_starts
        )
        self._ids = pa.concat_arrays([self._ids, *new_ids])
        return self._ids.take(dict_encoded.indices[num_cached:])

    def _encode_new(self, chunks: pa.Array) -> pa.ListArray:
        [encoding] = self._tokenizer.encode_batch_fast(
            [chunks.to_pylist()], is_pretokenized=True, add_special_tokens=False
        )
        ids = np.array(encoding.ids, np.uint32)
        byte_ends = np.cumsum(pc.binary_length(chunks).to_numpy())
        token_ends = np.searchsorted(np.cumsum(self._widths[ids]), byte_ends) + 1
        return pa.ListArray.from_arrays(np.append(0, token_ends), ids)


def _is_plain_byte_level_bpe(config: dict) -> bool:
    """Return whether the tokenizer is plain byte-level BPE, as :func:`_find_safe_split_points` requires."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    return (
        (model["type"], pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
        and pre_tokenizer.get("use_regex", True)
        and not (
            config["normalizer"]
            or pre_tokenizer["add_prefix_space"]
            or model.get("dropout")
        )
        and not (
            model.get("continuing_subword_prefix") or model.get("end_of_word_suffix")
        )
        and all(byte in model["vocab"] for byte in ByteLevel.alphabet())
        and all(
            token["content"][0] in _ADDED_TOKEN_STARTS
            and not set(token["content"]) & set(_PUNCTUATION + " \n")
            and not (token["lstrip"] or token["rstrip"] or token["single_word"])
            for token in config["added_tokens"]
        )
    )


def _token_widths(tokenizer: Tokenizer) -> np.ndarray:
    vocabulary = tokenizer.get_vocab()
    widths = np.zeros(max(vocabulary.values()) + 1, np.int32)
    widths[list(vocabulary.values())] = list(map(len, vocabulary))
    for token_id, token in tokenizer.get_added_tokens_decoder().items():
        widths[token_id] = len(token.content.encode())
    return widths


def _find_safe_split_points(block: TextBlock) -> np.ndarray:
    """Return byte offsets at which texts can be split without changing their tokenization.

    Splits fall before a space that precedes a word, on both sides of a newline that precedes a
    word or terminates a text, and before punctuation that follows an ASCII letter or digit.
    """
    data = block.data
    split_mask = np.zeros(len(data) + 1, bool)
    whitespace_offsets = np.flatnonzero(
        (data[:-1] == ord(" ")) | (data[:-1] == ord("\n"))
    )
    whitespace_offsets = whitespace_offsets[
        _IS_WORD_START[data[whitespace_offsets + 1]]
    ]
    split_mask[whitespace_offsets] = split_mask[
        whitespace_offsets[data[whitespace_offsets] == ord("\n")] + 1
    ] = True
    punctuation_offsets = np.flatnonzero(_IS_PUNCTUATION[data])
    split_mask[punctuation_offsets[_IS_ALPHANUMERIC[data[punctuation_offsets - 1]]]] = (
        True
    )
    split_mask[block.offsets] = split_mask[block.offsets[1:] - 1] = True
    return np.flatnonzero(split_mask)


def _build_piece_batch(
    doc_ids: pa.Array, ids: np.ndarray, token_counts: np.ndarray, max_length: int
) -> pa.RecordBatch:
    piece_counts = -(-token_counts // max_length)
    doc_indices = np.repeat(np.arange(len(token_counts)), piece_counts)
    piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
    ends = (
        token_counts[doc_indices]
        - (piece_counts[doc_indices] - 1 - piece_indices) * max_length
    )
    lengths = np.minimum(ends, max_length)
    offsets = np.append(0, np.cumsum(lengths * ids.itemsize)).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(ids.astype("<u4", copy=False))]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": ends - lengths,
            "length": lengths,
            "ids": pa.Array.from_buffers(pa.binary(), len(doc_indices), buffers),
        }
    )
