"""Score document toxicity from the clauses matched by the abuse grammar.

Each matched clause adds a hazard: its grammar weight times the strength of its insult. A
document's score is ``1 - exp(-hazard)``, the probability that at least one clause is toxic.

The insult lexicon is seeded with a short English list and can be extended to any language using
labelled data. Words and stems associated with toxic documents are added, and all strengths are
fitted by expectation-maximisation (EM), which downweights words that only co-occur with insults.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_if, expr, xxhash64

from firsttry.llm.frames import (
    resolve_binary_labels,
    bounded_sample,
    clean_text,
    limit_arrow_batch_size,
)
from firsttry.llm.grammar import (
    CUE_PUNCTUATION,
    CUE_WORDS,
    END,
    HARM,
    INSULT,
    WORD,
    Transducer,
    build_abuse_grammar,
)
from firsttry.llm.jaccard_join import cluster_near_duplicates
from firsttry.llm.words import Words, with_text_fields, iter_text_chunks
from firsttry.operators.in_task import register_pickle_by_value
from firsttry.operators.lookups import Lookup, join_lookups
from firsttry.sources.scratch import materialize_with_metrics

# Common English insults by strength. The weaker ones also have benign meanings and need a target.
SEED_INSULTS = {
    0.8: "asshole bastard bitch cretin dumbass idiot idiots imbecile moron morons scumbag",
    0.25: """clown coward creep disgusting dumb fool freak garbage jerk liar loser pathetic pig scum
        stupid trash ugly useless worthless""",
}
STEM_LENGTHS = (4, 5, 6, 7, 8)
THREAT_STRENGTH = 1.5
# Bounds on term strength. The upper bound ensures that a negation can outweigh any word.
MIN_STRENGTH, MAX_STRENGTH = 0.05, 2.0

# Minimum fraction of toxic documents and log-likelihood ratio against the base rate for a new term.
MIN_PRECISION, MIN_EVIDENCE = 0.6, 5.0
# Pseudo-count of the prior that shrinks each strength towards its initial value.
PRIOR_USES = 3.0
EM_STEPS = 200
# Maximum document-term pairs to fit on the driver. Above this, each E-step runs as a Spark job.
USES_IN_MEMORY = 4_000_000
NO_TOKEN = -1


@dataclass(frozen=True)
class ToxicityModel:
    """An abuse grammar and a lexicon of sorted word and stem hashes with their ``strengths``."""

    grammar: Transducer
    terms: np.ndarray
    strengths: np.ndarray
    base_hazard: float = 0.01

    @classmethod
    def untrained(cls) -> "ToxicityModel":
        words = Words(pa.array(SEED_INSULTS.values()))
        empty_model = cls(build_abuse_grammar(), np.empty(0, np.uint64), np.empty(0))
        return empty_model.with_terms(
            words.hashes, np.array(list(SEED_INSULTS))[words.owners]
        )

    def with_terms(self, terms: np.ndarray, strengths: np.ndarray) -> "ToxicityModel":
        """Return a copy with the given terms added. Existing terms keep their strengths."""
        terms, first_idx = np.unique(
            np.concatenate([self.terms, terms]), return_index=True
        )
        return replace(
            self, terms=terms, strengths=np.append(self.strengths, strengths)[first_idx]
        )


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_labelled: int = 100_000
) -> ToxicityModel:
    """Learn the lexicon from ``labels``, a table of ``doc_id`` and ``toxic``.

    Training uses the full texts of a deterministic sample of at most ``max_labelled`` labelled ids.
    All terms associated with toxic documents are fitted, then pruned by strength alone. Duplicates
    and near-duplicates with the same label have a combined weight of one document. Null labels and
    tied conflicting labels are ignored; unless both classes remain, the untrained model is returned.
    """
    limit_arrow_batch_size(docs.sparkSession)
    sample = bounded_sample(
        resolve_binary_labels(labels, "toxic"), ["doc_id"], max_labelled
    )
    labelled, metrics = materialize_with_metrics(
        docs.select("doc_id", clean_text().alias("text")).join(
            broadcast(sample), "doc_id"
        ),
        n=count("*"),
        n_toxic=count_if(col("label") == 1),
    )
    model = ToxicityModel.untrained()
    if not 0 < metrics["n_toxic"] < metrics["n"]:
        return model

    # Cluster ids are derived from document ids, so different texts must not share a doc_id.
    clustered = cluster_near_duplicates(labelled.withColumn("doc_id", xxhash64("text")))
    keys = ["class_id", "label"]
    cluster_weights = Lookup.measure(
        clustered.groupBy(keys).agg((1 / count("*")).alias("share")), keys
    )
    n, n_toxic = cluster_weights.table.selectExpr(
        "count(*)", "count_if(label = 1)"
    ).first()
    examples = join_lookups(clustered, [cluster_weights]).select(
        "doc_id", "text", "label", "share"
    )
    new_terms = _select_toxic_terms(examples, n_toxic / n)
    model = model.with_terms(new_terms, np.zeros(len(new_terms)))
    return _fit_strengths(model, examples, n, n_toxic)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a toxicity ``score`` from 0 to 1 and the matched ``clauses`` with their hazards.

    A clause spans from the start of its sentence to the end of its attack, in code points. Null or
    empty text has no clauses and gets the same baseline score as any unmatched text. Each row,
    including duplicates, is scored independently on its full text. Other columns are preserved.
    """
    schema = (
        "score double, clauses array<struct<start: long, end: long, hazard: double>>"
    )
    return with_text_fields(docs, partial(_score_batch, model), schema)


@dataclass(frozen=True)
class _Matches:
    """The last word, sentence start, weight, threat flag and lexicon terms of each match."""

    words: np.ndarray
    sentence_starts: np.ndarray
    weights: np.ndarray
    is_threat: np.ndarray
    terms: np.ndarray


def _hash_terms(words: Words, word_idx: np.ndarray) -> np.ndarray:
    """Hash each selected word and its stems, using 0 where the stem length exceeds the word's."""
    starts = words.starts[word_idx]
    ends = words.ends[word_idx]
    stem_hashes = (
        np.where(
            starts + n <= ends,
            ~words.hash_ranges(starts, np.minimum(starts + n, ends)),
            0,
        )
        for n in STEM_LENGTHS
    )
    return np.stack([words.hashes[word_idx], *stem_hashes], axis=1)


def _find_matches(model: ToxicityModel, words: Words) -> _Matches:
    unique_word_idx, vocab_idx = words.vocabulary()
    hashes = _hash_terms(words, unique_word_idx)
    term_idx = np.searchsorted(model.terms, hashes)
    term_idx[np.append(model.terms, np.uint64(0))[term_idx] != hashes] = len(
        model.terms
    )

    vocab_symbols = np.where((term_idx < len(model.terms)).any(1), INSULT, WORD).astype(
        np.int8
    )
    cues = Words(pa.array(CUE_WORDS.values()))
    for i, symbol in enumerate(CUE_WORDS):
        vocab_symbols[np.isin(hashes[:, 0], cues.hashes[cues.owners == i])] = symbol
    punctuation_symbols = {
        char: symbol for symbol, chars in CUE_PUNCTUATION.items() for char in chars
    }
    tokens = words.per_character(
        lambda char: punctuation_symbols.get(char, NO_TOKEN), np.int8
    )
    tokens[words.starts] = vocab_symbols[vocab_idx]
    positions = np.flatnonzero(tokens != NO_TOKEN)
    symbols = tokens[positions]

    # Only sentences with an INSULT or HARM symbol can match, so skip the transducer for the rest.
    sentence_ids = np.cumsum(symbols == END) - (symbols == END)
    is_candidate = np.isin(
        sentence_ids, sentence_ids[(symbols == INSULT) | (symbols == HARM)]
    )
    positions = positions[is_candidate]
    symbols = symbols[is_candidate]
    sentence_ids = sentence_ids[is_candidate]
    weights = model.grammar.attack_weights(symbols.tolist())
    match_idx = np.flatnonzero(weights)
    last_word_idx = np.searchsorted(words.starts, positions[match_idx])
    return _Matches(
        last_word_idx,
        positions[np.searchsorted(sentence_ids, sentence_ids[match_idx])],
        weights[match_idx],
        symbols[match_idx] != INSULT,
        term_idx[vocab_idx[last_word_idx]],
    )


def _score_batch(model: ToxicityModel, texts: pa.Array) -> dict:
    words = Words(texts)
    matches = _find_matches(model, words)
    strengths = np.minimum(
        np.append(model.strengths, 0)[matches.terms].sum(1), MAX_STRENGTH
    )
    hazards = matches.weights * np.where(matches.is_threat, THREAT_STRENGTH, strengths)
    doc_idx = words.owners[matches.words]
    offsets = words.text_starts[doc_idx]
    spans = {
        "start": matches.sentence_starts - offsets,
        "end": words.ends[matches.words] - offsets,
    }
    clauses = pa.record_batch({**spans, "hazard": hazards}).to_struct_array()
    return {
        "score": -np.expm1(
            -model.base_hazard - np.bincount(doc_idx, hazards, len(texts))
        ),
        "clauses": pa.ListArray.from_arrays(
            doc_idx.searchsorted(range(len(texts) + 1)), clauses
        ),
    }


def _select_toxic_terms(examples: DataFrame, base_rate: float) -> np.ndarray:
    """Return hashes of words and stems whose toxicity rate is significantly above the base rate."""
    log_likelihood_ratio = f"""n_toxic * ln(n_toxic / n / {base_rate}D)
        + nvl((n - n_toxic) * ln((1 - n_toxic / n) / {1 - base_rate}D), 0)"""
    # Round so that floating-point summation order does not affect terms at the threshold.
    selected = (
        examples.mapInArrow(_count_terms, "term long, n double, n_toxic double")
        .groupBy("term")
        .agg(F.sum("n").alias("n"), F.sum("n_toxic").alias("n_toxic"))
        .filter(
            f"round(n_toxic / n, 9) >= {MIN_PRECISION} AND {log_likelihood_ratio} >= {MIN_EVIDENCE}"
        )
    )
    return selected.select("term").toArrow()["term"].to_numpy().view(np.uint64)


def _count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each term's weighted document frequency per chunk, overall and for toxic documents."""
    for batch in iter_text_chunks(batches):
        words = Words(batch["text"])
        unique_word_idx, vocab_idx = words.vocabulary()
        terms, inverse = np.unique(
            _hash_terms(words, unique_word_idx), return_inverse=True
        )
        pairs = np.sort(
            inverse[vocab_idx] * len(batch) + words.owners[:, None], axis=None
        )
        term_idx, doc_idx = np.divmod(pairs[np.diff(pairs, prepend=-1) > 0], len(batch))
        weights, labels = (
            batch[name].to_numpy()[doc_idx] for name in ("share", "label")
        )
        n, n_toxic = (
            np.bincount(term_idx, w).astype(float) for w in (weights, weights * labels)
        )
        counts = {"term": terms.view(np.int64), "n": n, "n_toxic": n_toxic}
        yield pa.record_batch(counts).filter(terms != 0)


def _compute_term_weights(
    model: ToxicityModel, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield matched ``terms`` and their total grammar weights for each document that has any."""
    n_terms = len(model.terms)
    for batch in iter_text_chunks(batches):
        words = Words(batch["text"])
        matches = _find_matches(model, words)
        match_idx, variant_idx = np.nonzero(
            (matches.terms < n_terms) & ~matches.is_threat[:, None]
        )
        pairs = (
            words.owners[matches.words[match_idx]] * n_terms
            + matches.terms[match_idx, variant_idx]
        )
        pairs, inverse = np.unique(pairs, return_inverse=True)
        doc_idx, term_idx = np.divmod(pairs, n_terms)
        weights = np.bincount(inverse, matches.weights[match_idx]).astype(float)
        offsets = doc_idx.searchsorted(range(len(batch) + 1))
        yield (
            batch.drop_columns(["text"])
            .append_column("terms", pa.ListArray.from_arrays(offsets, term_idx))
            .append_column("weights", pa.ListArray.from_arrays(offsets, weights))
            .filter(np.diff(offsets) > 0)
        )


def _fit_strengths(
    model: ToxicityModel, examples: DataFrame, n: int, n_toxic: int
) -> ToxicityModel:
    """Fit by EM: attribute toxic labels to terms and the base hazard, then re-estimate both."""
    schema = (
        "doc_id long, label int, share double, terms array<long>, weights array<double>"
    )
    doc_terms, metrics = materialize_with_metrics(
        examples.mapInArrow(partial(_compute_term_weights, model), schema),
        n_uses=expr("nvl(sum(label * size(terms)), 0)"),
        n_matched=expr("nvl(sum(label * share), 0)"),
    )
    # Non-toxic examples contribute to the likelihood only through their totals.
    exploded = doc_terms.selectExpr(
        "share", "inline(arrays_zip(terms, weights)) AS (term, weight)"
    )
    exposure = _totals(
        exploded.selectExpr("term", "share * weight AS amount"), len(model.terms)
    )
    e_step = _build_e_step(doc_terms.filter("label = 1"), metrics["n_uses"])
    n_unmatched = n_toxic - metrics["n_matched"]

    strengths = np.full(len(model.terms), 0.5)
    base = model.base_hazard
    for _ in range(EM_STEPS):
        expected_counts = e_step(strengths, base)
        strengths = (expected_counts[:-1] + PRIOR_USES * model.strengths) / (
            exposure + PRIOR_USES
        )
        base = (expected_counts[-1] + n_unmatched + PRIOR_USES * model.base_hazard) / (
            n + PRIOR_USES
        )
    keep_mask = strengths >= MIN_STRENGTH
    return ToxicityModel(
        model.grammar, model.terms[keep_mask], strengths[keep_mask], float(base)
    )


def _build_e_step(
    toxic: DataFrame, n_uses: int
) -> Callable[[np.ndarray, float], np.ndarray]:
    """Return a function that runs ``_compute_expected_counts`` over all toxic examples.

    Input size only determines whether it runs on the driver or on the executors.
    """
    if n_uses <= USES_IN_MEMORY:
        batches = toxic.toArrow().sort_by("doc_id").to_batches()
        return partial(_compute_expected_counts, batches)

    def run_distributed_e_step(strengths: np.ndarray, base: float) -> np.ndarray:
        def aggregate_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            expected_counts = _compute_expected_counts(batches, strengths, base)
            term_idx = np.flatnonzero(expected_counts)
            yield pa.record_batch(
                {"term": term_idx, "amount": expected_counts[term_idx]}
            )

        return _totals(
            toxic.mapInArrow(aggregate_partition, "term long, amount double"),
            len(strengths) + 1,
        )

    return run_distributed_e_step


def _compute_expected_counts(
    batches: Iterable[pa.RecordBatch], strengths: np.ndarray, base: float
) -> np.ndarray:
    """Return expected toxic clause counts per term, followed by the count for the base hazard."""
    expected_counts = np.zeros(len(strengths) + 1)
    for batch in batches:
        term_idx, weights = (
            batch[name].flatten().to_numpy() for name in ("terms", "weights")
        )
        doc_idx = np.repeat(
            np.arange(len(batch)), batch["terms"].value_lengths().to_numpy()
        )
        hazards = weights * strengths[term_idx]
        probabilities = -np.expm1(-base - np.bincount(doc_idx, hazards, len(batch)))
        doc_scale = batch["share"].to_numpy() / probabilities
        expected_counts[:-1] += np.bincount(
            term_idx, hazards * doc_scale[doc_idx], len(strengths)
        )
        expected_counts[-1] += base * doc_scale.sum()
    return expected_counts


def _totals(amounts: DataFrame, n_terms: int) -> np.ndarray:
    """Sum ``amount`` by ``term`` and return an array indexed by term."""
    totals = amounts.groupBy("term").agg(F.sum("amount").alias("amount")).toArrow()
    return np.bincount(totals["term"].to_numpy(), totals["amount"].to_numpy(), n_terms)


register_pickle_by_value(__name__)
