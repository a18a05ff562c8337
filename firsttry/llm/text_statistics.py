"""Language-independent document statistics that distinguish prose from low-quality text."""

import unicodedata

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from firsttry.llm.words import Words, apply_text_udf
from firsttry.operators.in_task import register_pickle_by_value

CHARACTER_KINDS = "lower upper digit space newline stop shout prose symbol".split()
STATISTICS = (
    *(f"{kind}_share" for kind in CHARACTER_KINDS),
    "log_words",
    "log_word_length",
    "short_words",
    "long_words",
    "stuttered_words",
    "repeated_words",
    "repeated_triples",
    "repeated_lines",
)
SHORT_WORD, LONG_WORD = 3, 20


def text_statistics() -> Column:
    """Return a struct of ``STATISTICS`` for the ``text`` column; all are 0 for null or empty text.

    Shares are square-root transformed, since a little noise is nearly as informative as a lot.
    """
    return apply_text_udf(
        measure_texts, ", ".join(f"{name} float" for name in STATISTICS)
    )


def measure_texts(texts: pa.Array) -> dict[str, np.ndarray]:
    words, n_texts = Words(texts), len(texts)
    text_indices = words.owners
    hashes = words.hashes
    lengths = words.ends - words.starts
    n_words = np.diff(words.bounds)

    def average_per_text(values: np.ndarray) -> np.ndarray:
        return np.bincount(text_indices, values, n_texts) / np.maximum(n_words, 1)

    repeats_previous = np.zeros(len(hashes), bool)
    repeats_previous[1:] = (hashes[1:] == hashes[:-1]) & (
        text_indices[1:] == text_indices[:-1]
    )
    in_same_text = text_indices[2:] == text_indices[:-2]
    trigram_hashes = (hashes[:-2] + 3 * hashes[1:-1] + 9 * hashes[2:])[in_same_text]
    shares = {
        **_compute_character_shares(words),
        "short_words": average_per_text(lengths <= SHORT_WORD),
        "long_words": average_per_text(lengths >= LONG_WORD),
        "stuttered_words": average_per_text(repeats_previous),
        "repeated_words": _compute_duplicate_share(text_indices, hashes, n_texts),
        "repeated_triples": _compute_duplicate_share(
            text_indices[2:][in_same_text], trigram_hashes, n_texts
        ),
        "repeated_lines": _compute_duplicate_share(*_hash_lines(words), n_texts),
    }
    stats = {name: np.sqrt(share) for name, share in shares.items()}
    stats |= {
        "log_words": np.log1p(n_words),
        "log_word_length": np.log1p(average_per_text(lengths)),
    }
    return {name: stats[name].astype(np.float32) for name in STATISTICS}


def _classify_character(char: str) -> str:
    category = unicodedata.category(char)
    if category[0] in "LM":
        return "upper" if char.isupper() else "lower"
    if category[0] == "N":
        return "digit"
    if char.isspace():
        return "newline" if char == "\n" else "space"
    if char in ".。":
        return "stop"
    if char in "!?！？":
        return "shout"
    is_prose_punctuation = char in ",;:'\"()，、" or category in ("Pd", "Pi", "Pf")
    return "prose" if is_prose_punctuation else "symbol"


def _compute_character_shares(words: Words) -> dict[str, np.ndarray]:
    kind_ids = words.per_character(
        lambda char: CHARACTER_KINDS.index(_classify_character(char)), np.uint8
    )
    text_lengths = np.diff(words.text_starts)
    n_kinds = len(CHARACTER_KINDS)
    bin_indices = (
        np.repeat(np.arange(words.n_texts) * n_kinds, text_lengths) + kind_ids[1:]
    )
    counts = np.bincount(bin_indices, minlength=words.n_texts * n_kinds).reshape(
        -1, n_kinds
    )
    # Exclude the newline separator appended to each text.
    counts[:, CHARACTER_KINDS.index("newline")] -= 1
    shares = counts.T / np.maximum(text_lengths - 1, 1)
    return {
        f"{kind}_share": share
        for kind, share in zip(CHARACTER_KINDS, shares, strict=True)
    }


def _hash_lines(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of each line that contains a word."""
    newline_offsets = np.flatnonzero(words.codes == ord("\n"))
    hashes = words.hash_ranges(newline_offsets[:-1] + 1, newline_offsets[1:])
    text_indices = (
        np.searchsorted(words.text_starts, newline_offsets[1:], side="right") - 1
    )
    return text_indices[hashes != 0], hashes[hashes != 0]


def _compute_duplicate_share(
    text_indices: np.ndarray, hashes: np.ndarray, n_texts: int
) -> np.ndarray:
    """Return the fraction of each text's items that duplicate an earlier item."""
    index_bits = n_texts.bit_length()
    keys = np.sort(
        text_indices.astype(np.uint64) << (64 - index_bits) | hashes >> index_bits
    )
    n_duplicates = np.bincount(
        text_indices[1:][keys[1:] == keys[:-1]], minlength=n_texts
    )
    return n_duplicates / np.maximum(np.bincount(text_indices, minlength=n_texts), 1)


register_pickle_by_value(__name__)
