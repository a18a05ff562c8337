"""Identify languages with a mixture model that supports multilingual documents.

Each language is a distribution over the character n-grams of its words. Each document is a mixture
in which every word comes from one language, with shares estimated by expectation-maximisation (EM).
Backward elimination then repeatedly drops the language with the smallest share and selects the set
with the highest penalised likelihood. An extra uniform component accounts for unknown scripts.
"""

import unicodedata
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from firsttry.llm.arrays import offsets, concat_ranges, split_by_size
from firsttry.llm.frames import (
    clean_text,
    pack_columns,
    unpack_columns,
    limit_arrow_batch_size,
)
from firsttry.llm.words import Words, with_text_fields, iter_text_chunks
from firsttry.operators.in_task import register_pickle_by_value

UNDETERMINED = "und"
NGRAM_ORDERS = (1, 2, 3, 4)
N_BUCKETS = 2**17
MAX_LANGUAGES = 256
# Probability mass spread uniformly across buckets to smooth unseen n-grams.
UNSEEN_MASS = 0.01
# Minimum word likelihood relative to its best language. Limits the influence of a single name.
WORD_LIKELIHOOD_FLOOR = 1e-3
EM_STEPS = 8
# Approximate batch size for fitting (words times components), to bound memory use per task.
CELLS_PER_BATCH = 2**22

LANGUAGE_SCHEMA = """lang_pred string, score double, unknown_share double,
    languages array<struct<lang: string, share: double>>"""


@dataclass(frozen=True)
class LanguageModel:
    """Per-language log-probability ratios of hashed n-grams against a uniform distribution."""

    languages: tuple[str, ...]
    log_ratios: np.ndarray


def fit_language_model(docs: DataFrame) -> LanguageModel:
    """Fit a model from the n-gram counts of the full texts, grouped by ``lang``.

    Rows with a null ``lang`` or without letters are ignored. Only aggregated counts are collected
    to the driver: at most ``N_BUCKETS`` for each of up to ``MAX_LANGUAGES`` languages.
    """
    limit_arrow_batch_size(docs.sparkSession)
    texts = docs.select(col("lang").cast("string"), clean_text().alias("text"))
    labelled = texts.filter("lang IS NOT NULL")
    if labelled.select("lang").distinct().count() > MAX_LANGUAGES:
        raise ValueError(f"The column lang holds more than {MAX_LANGUAGES} values.")
    count_table = (
        labelled.mapInArrow(_count_ngrams, "lang string, bucket long, n long")
        .groupBy("lang", "bucket")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    languages = pc.unique(count_table["lang"]).sort()
    counts = np.zeros((len(languages), N_BUCKETS), np.float32)
    language_indices = pc.index_in(count_table["lang"], languages).to_numpy()
    counts[language_indices, count_table["bucket"].to_numpy()] = count_table[
        "n"
    ].to_numpy()
    ratios = UNSEEN_MASS + (1 - UNSEEN_MASS) * N_BUCKETS * counts / counts.sum(
        1, keepdims=True
    )
    return LanguageModel(tuple(languages.to_pylist()), np.log(ratios))


def identify_languages(
    docs: DataFrame, model: LanguageModel, penalty: float = 2.0
) -> DataFrame:
    """Add each text's detected ``languages`` and their word shares, in descending order of share.

    ``lang_pred`` is the top known language and ``score`` is its share. ``unknown_share`` is the
    share not attributed to any known language. A mixture may have any number of components, each
    penalised by ``penalty`` times the log of the word count. Null texts and texts without letters
    get ``und`` with score 0, as do all texts if the model is empty. Ties are broken by language
    name. Each row, including duplicates, is scored independently on its full text, and its other
    columns are preserved.
    """
    return with_text_fields(
        docs, partial(_identify_batch, model, penalty), LANGUAGE_SCHEMA
    )


def filter_known_languages(
    docs: DataFrame, model: LanguageModel, max_unknown_share: float = 0.5
) -> DataFrame:
    """Keep rows written mostly in any mix of known languages, preserving their columns."""
    predictions = identify_languages(pack_columns(docs, text=col("text")), model)
    return unpack_columns(predictions.filter(col("unknown_share") <= max_unknown_share))


def _is_letter_or_mark(character: str) -> bool:
    return unicodedata.category(character)[0] in "LM"


def _hash_ngrams(
    words: Words, word_indices: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram order, yield the selected words' hash buckets and per-word n-gram counts.

    Words include the separator on each side. A word shorter than the order forms a single n-gram.
    """
    starts = words.starts[word_indices] - 1
    ends = words.ends[word_indices] + 1
    for order in NGRAM_ORDERS:
        n_grams = np.maximum(ends - starts - order + 1, 1)
        ngram_starts = concat_ranges(starts, n_grams)
        hashes = words.hash_ranges(
            ngram_starts, np.minimum(ngram_starts + order, np.repeat(ends, n_grams))
        )
        yield (hashes + np.uint64(order)).view(np.int64) & (N_BUCKETS - 1), n_grams


def _count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = defaultdict(lambda: np.zeros(N_BUCKETS))
    for chunk in iter_text_chunks(batches):
        for language in pc.unique(chunk["lang"]):
            words = Words(
                chunk["text"].filter(pc.equal(chunk["lang"], language)),
                _is_letter_or_mark,
            )
            unique_indices, word_ids = words.vocabulary()
            word_counts = np.bincount(word_ids)
            for buckets, n_grams in _hash_ngrams(words, unique_indices):
                counts[language.as_py()] += np.bincount(
                    buckets, word_counts.repeat(n_grams), N_BUCKETS
                )
    for language, bucket_counts in counts.items():
        seen = np.flatnonzero(bucket_counts)
        columns = {"bucket": seen, "n": bucket_counts[seen].astype(np.int64)}
        yield pa.record_batch({"lang": pa.repeat(language, len(seen)), **columns})


def _identify_batch(model: LanguageModel, penalty: float, texts: pa.Array) -> dict:
    words = Words(texts, _is_letter_or_mark)
    n_known = len(model.languages)
    is_letter = words.per_character(str.isalpha, bool)
    is_scorable = np.logical_or.reduceat(is_letter, words.text_starts[:-1]) & (
        n_known > 0
    )

    # The last component is the unknown language. Its share is 1 for texts that cannot be scored.
    shares = np.zeros((len(texts), n_known + 1))
    top_language = np.full(len(texts), n_known)
    if is_scorable.any():
        likelihoods, word_ids = _compute_word_likelihoods(model, words)
        word_ids = word_ids[is_scorable[words.owners]]
        n_words = np.diff(words.bounds)[is_scorable]
        initial_shares = _estimate_initial_shares(likelihoods, word_ids, n_words)
        scorable_indices = np.flatnonzero(is_scorable)
        word_offsets = offsets(n_words)
        for batch in split_by_size(n_words * len(initial_shares), CELLS_PER_BATCH):
            batch_word_ids = word_ids[
                word_offsets[batch.start] : word_offsets[batch.stop]
            ]
            mixture = _select_best_mixture(
                likelihoods,
                batch_word_ids,
                n_words[batch],
                initial_shares[:, batch],
                penalty,
            )
            shares[scorable_indices[batch]] = mixture
        # If the selected mixture has no known language, predict the closest one with a score of 0.
        known_shares = shares[is_scorable, :n_known]
        top_language[is_scorable] = np.where(
            known_shares.any(1),
            known_shares.argmax(1),
            initial_shares[:n_known].argmax(0),
        )
    scores = shares[np.arange(len(texts)), top_language]
    shares[~is_scorable, n_known] = 1.0

    names = pa.array([*model.languages, UNDETERMINED])
    text_indices, components = np.nonzero(shares[:, :n_known])
    components = components[
        np.lexsort((-shares[text_indices, components], text_indices))
    ]
    entries = pa.record_batch(
        {"lang": names.take(components), "share": shares[text_indices, components]}
    )
    list_offsets = offsets(np.bincount(text_indices, minlength=len(texts)))
    return {
        "lang_pred": names.take(top_language),
        "score": scores,
        "unknown_share": shares[:, n_known],
        "languages": pa.ListArray.from_arrays(list_offsets, entries.to_struct_array()),
    }


def _compute_word_likelihoods(
    model: LanguageModel, words: Words
) -> tuple[np.ndarray, np.ndarray]:
    """Return a (components, distinct words) likelihood matrix and each word's column index.

    Each column is scaled so that its maximum is 1.
    """
    unique_indices, word_ids = words.vocabulary()
    log_scores = np.zeros((len(model.languages) + 1, len(unique_indices)), np.float32)
    for buckets, n_grams in _hash_ngrams(words, unique_indices):
        ngram_offsets = offsets(n_grams)[:-1]
        for row, log_ratios in enumerate(model.log_ratios):
            log_scores[row] += np.add.reduceat(log_ratios.take(buckets), ngram_offsets)
    # All n-gram orders cover the same characters, so average their log-likelihoods.
    return (
        np.maximum(
            np.exp((log_scores - log_scores.max(0)) / len(NGRAM_ORDERS)),
            WORD_LIKELIHOOD_FLOOR,
        ),
        word_ids,
    )


def _estimate_initial_shares(
    likelihoods: np.ndarray, word_ids: np.ndarray, n_words: np.ndarray
) -> np.ndarray:
    """Return the (components, texts) shares after one EM step from a uniform initialisation."""
    word_offsets = offsets(n_words)[:-1]
    posteriors = likelihoods / likelihoods.sum(0)
    return (
        np.stack(
            [np.add.reduceat(row.take(word_ids), word_offsets) for row in posteriors]
        )
        / n_words
    )


def _select_best_mixture(
    likelihoods: np.ndarray,
    word_ids: np.ndarray,
    n_words: np.ndarray,
    initial_shares: np.ndarray,
    penalty: float,
) -> np.ndarray:
    """Return the (texts, components) shares of the mixtures with the best penalised likelihood."""
    best_shares = np.zeros(initial_shares.shape[::-1])
    best_scores = np.full(len(n_words), -np.inf)
    penalties = penalty * np.log1p(n_words)
    shares = initial_shares.copy()
    mixture_sizes = np.full(len(n_words), len(initial_shares))
    while n_components := mixture_sizes.max():
        is_active = mixture_sizes == n_components
        text_indices = np.flatnonzero(is_active)
        lengths = n_words[is_active]
        components = np.argsort(-shares[:, is_active], axis=0, kind="stable")[
            :n_components
        ]
        flat_indices = np.repeat(components * likelihoods.shape[1], lengths, axis=1)
        flat_indices += word_ids[is_active.repeat(n_words)]
        fitted_shares, scores = _run_em(
            likelihoods.take(flat_indices), shares[components, text_indices], lengths
        )
        shares[:, is_active] = 0
        shares[components, text_indices] = fitted_shares
        scores -= n_components * penalties[is_active]
        is_best = scores >= best_scores[is_active]
        best_shares[text_indices[is_best]], best_scores[text_indices[is_best]] = (
            shares.T[text_indices[is_best]],
            scores[is_best],
        )

        # Components with a total expected word count c < 1 add at most -log(1 - c) to the
        # log-likelihood. If that is below the penalty for one component, prune them all at once.
        cumulative_words = np.sort(fitted_shares, axis=0)[:-1].cumsum(0) * lengths
        mixture_sizes[is_active] -= np.maximum(
            (cumulative_words < -np.expm1(-penalties[is_active])).sum(0), 1
        )
    return best_shares / best_shares.sum(1, keepdims=True)


def _run_em(
    likelihoods: np.ndarray, shares: np.ndarray, n_words: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run EM on all texts at once and return their shares and log-likelihoods."""
    word_offsets = offsets(n_words)[:-1]
    for _ in range(EM_STEPS if len(shares) > 1 else 1):
        joint = np.repeat((shares / shares.sum(0)).astype(np.float32), n_words, axis=1)
        joint *= likelihoods
        marginal = joint.sum(0)
        joint /= marginal
        shares = np.maximum(
            np.add.reduceat(joint, word_offsets, axis=1) / n_words, 1e-12
        )
    return shares, np.add.reduceat(np.log(marginal), word_offsets, dtype=np.float64)


register_pickle_by_value(__name__)
