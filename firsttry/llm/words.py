"""Tokenize text batches into hashed words on executors, without a Python object per word."""

import unicodedata
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.types import StructType

from firsttry.llm.arrays import splitmix64_mix, split_by_size
from firsttry.llm.frames import (
    clean_text,
    pack_columns,
    unpack_columns,
    limit_arrow_batch_size,
)
from firsttry.operators.in_task import register_pickle_by_value

# Process texts in chunks of this many bytes to bound task memory and keep arrays in the
# CPU cache. A single text larger than this is not split.
CHUNK_BYTES = 2**20
HASH_BASE = 0x9E3779B97F4A7C15
ASCII_SIZE = 128


def is_word_character(character: str) -> bool:
    return unicodedata.category(character)[0] in "LMN"


class Words:
    """A tokenized batch of texts. Words are runs of word characters, compared in lower case.

    ``codes`` holds the concatenated code points, with a newline before and after each text. Word
    ``i`` is ``codes[starts[i]:ends[i]]`` in text ``owners[i]``; text ``t`` contains the words from
    ``bounds[t]`` up to but excluding ``bounds[t + 1]``.
    """

    def __init__(
        self, texts: pa.Array, is_word_char: Callable[[str], bool] = is_word_character
    ):
        strings = texts.to_pylist()
        self.n_texts = len(strings)
        self.codes = np.frombuffer(
            "\n".join(["", *strings, ""]).encode("utf-32-le"), "<u4"
        )
        self.text_starts = np.cumsum([1, *(len(string) + 1 for string in strings)])
        self._alphabet = [
            *range(ASCII_SIZE),
            *np.unique(self.codes[self.codes >= ASCII_SIZE]).tolist(),
        ]

        lowercase_codes = self.per_character(
            lambda c: ord(c.lower()[0]) if is_word_char(c) else 0, np.uint32
        )
        word_boundaries = np.flatnonzero(np.diff(lowercase_codes > 0)) + 1
        self.starts = word_boundaries[0::2]
        self.ends = word_boundaries[1::2]
        self.bounds = np.searchsorted(self.starts, self.text_starts)
        self.owners = np.repeat(np.arange(self.n_texts), np.diff(self.bounds))

        self._powers = np.cumprod(
            np.broadcast_to(np.uint64(HASH_BASE), len(lowercase_codes) + 1)
        )
        self._sums = np.zeros(len(lowercase_codes) + 1, np.uint64)
        np.cumsum(self._powers[:-1] * lowercase_codes, out=self._sums[1:])
        self.hashes = self.hash_ranges(self.starts, self.ends)

    def per_character(self, func: Callable[[str], int], dtype: type) -> np.ndarray:
        """Map ``func`` over all characters, calling it once per distinct character."""
        lookup = np.zeros(self._alphabet[-1] + 1, dtype)
        lookup[self._alphabet] = [func(chr(code)) for code in self._alphabet]
        return lookup.take(self.codes)

    def hash_ranges(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a position-independent 64-bit hash of each range's lower-case word characters."""
        n_codes = len(self.codes)
        aligned = (self._sums[ends] - self._sums[starts]) * self._powers[
            n_codes - starts
        ]
        return splitmix64_mix(aligned * np.uint64(pow(HASH_BASE, -n_codes, 2**64)))

    def vocabulary(self) -> tuple[np.ndarray, np.ndarray]:
        """Return one occurrence index per distinct word, and the vocabulary index of every word."""
        encoded = pc.dictionary_encode(pa.array(self.hashes))
        vocab_idx = encoded.indices.to_numpy().astype(np.intp)
        unique_word_idx = np.empty(len(encoded.dictionary), np.intp)
        unique_word_idx[vocab_idx] = np.arange(len(vocab_idx))
        return unique_word_idx, vocab_idx


def get_chunk_slices(texts: pa.Array, n_bytes: int = CHUNK_BYTES) -> list[slice]:
    return split_by_size(pc.binary_length(texts).to_numpy() + 1, n_bytes)


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], n_bytes: int = CHUNK_BYTES
) -> Iterator:
    """Split each batch into chunks containing about ``n_bytes`` bytes of ``text``."""
    return (
        batch[chunk]
        for batch in batches
        for chunk in get_chunk_slices(batch["text"], n_bytes)
    )


def apply_text_udf(func: Callable[[pa.Array], dict], schema: str) -> Column:
    """Apply ``func`` to chunks of texts and return a struct column with the given ``schema``.

    ``func`` must return a dict mapping field names to their values for the chunk.
    """

    def process_chunks(texts: pa.Array) -> pa.Array:
        results = (func(texts[chunk]) for chunk in get_chunk_slices(texts))
        return pa.concat_arrays(
            [pa.record_batch(result).to_struct_array() for result in results]
        )

    return arrow_udf(process_chunks, schema)(clean_text())


def with_text_fields(
    docs: DataFrame, func: Callable[[pa.Array], dict], schema: str
) -> DataFrame:
    """Add the ``apply_text_udf`` fields as columns. Only the text is sent to Python, just once."""
    limit_arrow_batch_size(docs.sparkSession)
    packed = pack_columns(docs, found=apply_text_udf(func, schema))
    return unpack_columns(
        packed,
        **{name: col("found")[name] for name in StructType.fromDDL(schema).names}
    )


register_pickle_by_value(__name__)
