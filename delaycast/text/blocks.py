"""Texts packed into blocks, for jobs that join every word to an arbitrarily large lookup table.

Each lookup row is shuffled once per block that contains the word, rather than once per occurrence.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, monotonically_increasing_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from delaycast.operators.arrays import get_column_type
from delaycast.plans.lineage import materialize
from delaycast.sources.tables import create_small_dataframe

_BLOCK_WORDS = 1_000_000


@dataclass(frozen=True)
class Block:
    """A batch of texts and the lookup rows that match their words (``known``).

    For each occurrence of a matched word, in token order, ``texts`` holds the text index, ``words``
    the row index into ``known``, and ``places`` the token offset within the block. Both ``places``
    and the text ``lengths`` count out-of-vocabulary words too.
    """

    ids: pa.Array
    lengths: pa.Array
    known: pa.Table
    texts: np.ndarray
    words: np.ndarray
    places: np.ndarray

    def matrix(self, column: str, width: int) -> np.ndarray:
        """Return an array column of ``known`` as a matrix with ``width`` columns."""
        return (
            self.known[column].combine_chunks().flatten().to_numpy().reshape(-1, width)
        )

    def bags(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a sparse bag of words as (text indices, word indices, counts), sorted by text."""
        vocab_size = max(len(self.known), 1)
        pairs, counts = np.unique(
            self.texts * vocab_size + self.words, return_counts=True
        )
        return *np.divmod(pairs, vocab_size), counts


class WordBlocks:
    """Tokenized texts (``id`` and ``words``), packed into blocks once for reuse.

    ``rows`` has one block per partition; while it is cached, a pass does not shuffle the texts.
    ``vocabulary`` has the ``occurrences`` of each ``word`` in each block.
    """

    def __init__(self, tokenized: DataFrame):
        self.id_type = get_column_type(tokenized, "id")
        schema = f"""
            ids array<{self.id_type}>, lengths array<int>, slots binary,
            words array<string>, occurrences array<bigint>"""
        packed = tokenized.mapInArrow(_pack_blocks, schema)
        packed = materialize(packed.withColumn("key", monotonically_increasing_id()))
        keys = sorted(row.key for row in packed.select("key").collect())
        block_ids = create_small_dataframe(
            packed.sparkSession, enumerate(keys), "block int, key bigint"
        )
        packed = packed.join(broadcast(block_ids), "key")
        self._tasks = max(len(keys), 1)
        self.rows = self._by_block(packed.select("block", "ids", "lengths", "slots"))
        entries = "posexplode(arrays_zip(words, occurrences)) AS (slot, entry)"
        self.vocabulary = materialize(
            packed.selectExpr("block", entries).selectExpr(
                "block AS block", "slot", "entry.words AS word", "entry.occurrences"
            )
        )

    def map(
        self, lookup: DataFrame, func: Callable[[Block], dict], schema: str
    ) -> DataFrame:
        """Apply ``func`` to each block to get output columns. ``lookup`` has one row per ``word``."""
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

        def apply_func(packed: pa.Table, lookup_rows: pa.Table) -> pa.Table:
            return pa.table(
                func(_unpack_block(packed, lookup_rows.sort_by("slot"))), arrow_schema
            )

        matched = self._by_block(
            self.vocabulary.drop("occurrences").join(lookup, "word")
        )
        return (
            self.rows.groupBy("block")
            .cogroup(matched.groupBy("block"))
            .applyInArrow(apply_func, schema)
        )

    def _by_block(self, df: DataFrame) -> DataFrame:
        return df.repartitionById(self._tasks, "block")


def _pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, size = [], 0
    for batch in batches:
        buffer.append(batch)
        size += len(batch) + len(batch["words"].flatten())
        if size >= _BLOCK_WORDS:
            yield _to_block_row(buffer)
            buffer, size = [], 0
    if size:
        yield _to_block_row(buffer)


def _to_block_row(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    ids, texts = (
        pa.concat_arrays([batch[name] for batch in batches]) for name in ("id", "words")
    )
    words = texts.flatten().dictionary_encode()
    word_codes = words.indices.to_numpy()

    def as_list(values: pa.Array) -> pa.ListArray:
        return pa.ListArray.from_arrays([0, len(values)], values)

    return pa.record_batch(
        {
            "ids": as_list(ids),
            "lengths": as_list(texts.value_lengths()),
            "slots": [word_codes.tobytes()],
            "words": as_list(words.dictionary),
            "occurrences": as_list(pa.array(np.bincount(word_codes))),
        }
    )


def _unpack_block(packed: pa.Table, lookup_rows: pa.Table) -> Block:
    ids, lengths = (
        packed[name].combine_chunks().flatten() for name in ("ids", "lengths")
    )
    word_codes = np.frombuffer(packed["slots"][0].as_py(), np.int32)
    code_to_row = np.full(word_codes.max(initial=0) + 1, -1)
    code_to_row[lookup_rows["slot"].to_numpy()] = np.arange(len(lookup_rows))
    text_indices = np.repeat(np.arange(len(ids)), lengths.fill_null(0).to_numpy())
    word_indices = code_to_row[word_codes]
    offsets = np.flatnonzero(word_indices >= 0)
    return Block(
        ids, lengths, lookup_rows, text_indices[offsets], word_indices[offsets], offsets
    )
