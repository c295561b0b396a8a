"""Toxicity classifier using a factorization machine (Rendle 2010) over hashed text terms.

Each term has a linear weight and a latent factor vector. A text's margin is the sum of its term weights plus all
pairwise dot products of their factors, which captures interactions such as an insult co-occurring with the mention
of a group. The pairwise sum is computed as (||sum(v)||^2 - sum(||v||^2)) / 2, without enumerating the pairs.

Terms are lowercased words and their stems, encoded as binary features so that a long text does not dilute a toxic
passage. Training uses sparse products over every term that appears in more than one document of a bounded labelled
sample, and leaves feature selection to regularization. Optimization is sequential, so it runs in a single task and
the sample stays on the executors. Scoring requires no shuffle.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, explode, lit, log, when

from agelens.llm.text_batches import (
    Tokens,
    hash_strings,
    map_texts,
    find_runs,
    unique_with_counts,
)
from agelens.llm.training import (
    MAX_TRAINING_ROWS,
    logistic,
    prior_log_odds,
    sample_training_rows,
)

TOXICITY_THRESHOLD = 0.7

# Word prefixes of these lengths are added as terms, so inflections and compounds share features.
STEM_LENGTHS = (4, 5, 7)

# Approximate maximum G statistic expected by chance among a million terms that are independent of the label.
EVIDENCE_NOISE_LEVEL = 25.0

# Texts per vocabulary lookup during training. Only the resulting term indices are retained.
ROWS_PER_LOOKUP = 2000


@dataclass(frozen=True)
class FactorizationMachineSettings:
    """Hyperparameters. The penalties (L1 on weights, group lasso on factors) are relative to the summed loss."""

    factor_cnt: int = 8
    steps: int = 1500
    batch_rows: int = 256
    weight_rate: float = 1.0
    factor_rate: float = 0.1
    weight_penalty: float = 0.05
    factor_penalty: float = 4.0
    seed: int = 0


def _lists_by_owner(
    doc_indices: np.ndarray, values: np.ndarray, text_cnt: int
) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.searchsorted(doc_indices, np.arange(text_cnt + 1)).astype(np.int32), values
    )


def _extract_terms(texts: pa.Array) -> pa.Array:
    """Return the distinct 32-bit word and stem hashes of each text, splitting on non-alphanumeric characters."""
    words = Tokens.words(
        pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\pL\pM\pN ]+", " ")
    )
    doc_indices, codes = np.divmod(
        unique_with_counts(words.owners << 32 | words.codes)[0], 2**32
    )
    lengths = pc.utf8_length(words.vocabulary).to_numpy()[codes]
    parts = [
        doc_indices << 32 | hash_strings(words.vocabulary).astype(np.uint32)[codes]
    ]
    for length in STEM_LENGTHS:
        stems = pc.utf8_slice_codeunits(words.vocabulary, 0, length).dictionary_encode()
        hashes = ~hash_strings(stems.dictionary).astype(np.uint32)[
            stems.indices.to_numpy()
        ]
        parts.append((doc_indices << 32 | hashes[codes])[lengths >= length])
    pairs, _ = unique_with_counts(np.concatenate(parts))
    return _lists_by_owner(pairs >> 32, pairs.astype(np.int32), len(texts))


def _lookup_term_indices(vocabulary: np.ndarray, terms: pa.Array) -> pa.Array:
    """Map each list of terms to vocabulary indices, dropping out-of-vocabulary terms."""
    term_indices = pc.index_in(terms.flatten(), pa.array(vocabulary, pa.int32()))
    doc_indices = pc.list_parent_indices(terms).filter(term_indices.is_valid())
    return _lists_by_owner(
        doc_indices.to_numpy(), term_indices.drop_null().to_numpy(), len(terms)
    )


@dataclass(frozen=True)
class _DocumentTermMatrix:
    """Sparse binary document-term matrix in COO format, with row indices `owners` and column indices `places`."""

    owners: np.ndarray
    places: np.ndarray
    text_cnt: int

    @classmethod
    def of(cls, indices: pa.Array) -> _DocumentTermMatrix:
        return cls(
            pc.list_parent_indices(indices).to_numpy(),
            indices.flatten().to_numpy().astype(np.intp),
            len(indices),
        )

    @classmethod
    def of_arrays(cls, indices: Sequence[np.ndarray]) -> _DocumentTermMatrix:
        doc_indices = np.arange(len(indices)).repeat(list(map(len, indices)))
        return cls(doc_indices, np.concatenate(indices, dtype=np.intp), len(indices))

    def where(self, mask: np.ndarray) -> _DocumentTermMatrix:
        (selected,) = mask.nonzero()
        return _DocumentTermMatrix(
            self.owners[selected], self.places[selected], self.text_cnt
        )


def _squared_norms(rows: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", rows, rows)


def _compute_margins(
    matrix: _DocumentTermMatrix, weights: np.ndarray, factors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's margin (linear and pairwise terms, excluding bias) and the sum of its factor vectors."""
    vectors, (starts, _) = factors.take(matrix.places, axis=0), find_runs(matrix.owners)
    factor_sums = np.zeros((matrix.text_cnt, factors.shape[1]))
    factor_sums[matrix.owners[starts]] = np.add.reduceat(vectors, starts)
    unary_sums = np.bincount(
        matrix.owners,
        weights[matrix.places] - _squared_norms(vectors) / 2,
        matrix.text_cnt,
    )
    return unary_sums + _squared_norms(factor_sums) / 2, factor_sums


@dataclass(frozen=True)
class ToxicityModel:
    """Fitted model with a weight and factor vector per `vocabulary` term. Out-of-vocabulary terms are ignored."""

    vocabulary: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def probabilities(self, texts: pa.Array) -> pa.Array:
        matrix = _DocumentTermMatrix.of(
            _lookup_term_indices(self.vocabulary, _extract_terms(texts))
        )
        return pa.array(
            logistic(
                self.bias + _compute_margins(matrix, self.weights, self.factors)[0]
            )
        )

    def score(self, text: Column | str) -> Column:
        """Return the probability of label 1, based only on the full text. Null is treated as an empty string."""
        # Round because floating-point sums can vary slightly depending on the batch a text is in.
        return F.round(map_texts(text, self.probabilities, "double"), 10)


def _score_recurring_terms(sample: DataFrame) -> pa.Table:
    """Return terms found in multiple texts, with the G statistic of term presence versus label as `evidence`."""
    total, positives = sample.agg(
        F.count("*"), coalesce(F.sum("label"), lit(0))
    ).first()
    terms = sample.select("label", explode("features").alias("term"))
    counts = (
        terms.groupBy("term")
        .agg(F.count("*").alias("rows"), F.sum("label").alias("toxic"))
        .where("rows > 1")
    )

    def log_likelihood(k: Column, n: Column) -> Column:
        return sum(
            when(count > 0, count * log(count / n)).otherwise(0.0)
            for count in (k, n - k)
        )

    split_ll = log_likelihood(counts.toxic, counts.rows) + log_likelihood(
        positives - counts.toxic, total - counts.rows
    )
    g_statistic = 2 * (split_ll - log_likelihood(lit(positives), lit(total)))
    return (
        counts.select("term", g_statistic.alias("evidence")).toArrow().sort_by("term")
    )


class _AdaGradParameters:
    """Parameter matrix optimized with proximal AdaGrad (Duchi et al. 2011), which shrinks unneeded rows to zero."""

    def __init__(
        self,
        values: np.ndarray,
        learning_rate: float,
        penalty: float | np.ndarray = 0.0,
    ):
        self.values = values.astype(np.float32)
        self.in_use = values.any(axis=1)
        self._rate = learning_rate
        self._penalties = np.full(len(values), penalty, np.float32)
        self._squares = np.full(len(values), 1e-6, np.float32)

    def movable(self, gradient_indices: np.ndarray) -> np.ndarray:
        """Return the indices of rows to update: nonzero rows and `gradient_indices`. All other rows stay zero."""
        update_mask = self.in_use.copy()
        update_mask[gradient_indices] = True
        return np.flatnonzero(update_mask)

    def descend(self, rows: np.ndarray, gradients: np.ndarray) -> None:
        self._squares[rows] = squared_grad_sums = self._squares[rows] + _squared_norms(
            gradients
        )
        step_sizes = self._rate / np.sqrt(squared_grad_sums)
        updated = self.values.take(rows, axis=0) - step_sizes[:, None] * gradients
        norms = np.maximum(np.sqrt(_squared_norms(updated)), 1e-12)
        shrinkage = np.maximum(1 - step_sizes * self._penalties[rows] / norms, 0)
        self.values[rows], self.in_use[rows] = (
            updated * shrinkage[:, None],
            shrinkage > 0,
        )


def _fit_factorization_machine(
    terms: pa.Table,
    term_indices: Sequence[np.ndarray],
    labels: np.ndarray,
    settings: FactorizationMachineSettings,
) -> ToxicityModel:
    """Minimize logistic loss, penalizing weights more for terms with a low G statistic to limit overfitting."""
    rng = np.random.default_rng(settings.seed)
    row_cnt = max(len(labels), 1)
    l1_scale = (
        np.clip(
            EVIDENCE_NOISE_LEVEL / np.maximum(terms["evidence"].to_numpy(), 1), 0.2, 4
        )
        ** 2
    )
    initial_factors = rng.normal(0, 0.01, (len(terms), settings.factor_cnt))
    bias = _AdaGradParameters(
        np.full((1, 1), prior_log_odds(labels)), settings.weight_rate
    )
    weights = _AdaGradParameters(
        np.zeros((len(terms), 1)),
        settings.weight_rate,
        l1_scale * settings.weight_penalty / row_cnt,
    )
    factors = _AdaGradParameters(
        initial_factors, settings.factor_rate, settings.factor_penalty / row_cnt
    )

    term_to_grad_row = np.empty(len(terms), np.intp)
    for _ in range(settings.steps if len(labels) else 0):
        batch = rng.integers(len(labels), size=settings.batch_rows)
        matrix = _DocumentTermMatrix.of_arrays([term_indices[row] for row in batch])
        is_active = weights.in_use | factors.in_use
        margins, factor_sums = _compute_margins(
            matrix.where(is_active[matrix.places]),
            weights.values.ravel(),
            factors.values,
        )
        errors = (logistic(bias.values.item() + margins) - labels[batch]) / len(batch)
        weight_grads = np.bincount(
            matrix.places, errors[matrix.owners], len(terms)
        ).astype(np.float32)[:, None]

        # Only texts with a nonzero error and nonzero factors contribute to their terms' factor gradients.
        doc_grads = errors * factor_sums.T
        contributing = matrix.where(doc_grads.any(axis=0)[matrix.owners])
        rows = factors.movable(contributing.places)
        term_to_grad_row[rows] = np.arange(len(rows))
        grad_rows = term_to_grad_row[contributing.places]
        factor_grads = -weight_grads.take(rows, axis=0) * factors.values.take(
            rows, axis=0
        )
        for factor_grad, doc_grad in zip(factor_grads.T, doc_grads):
            factor_grad += np.bincount(
                grad_rows, doc_grad[contributing.owners], len(rows)
            ).astype(np.float32)
        factors.descend(rows, factor_grads)
        rows = weights.movable(matrix.places)
        weights.descend(rows, weight_grads.take(rows, axis=0))
        bias.descend(np.arange(1), errors.sum().reshape(1, 1))

    selected = weights.in_use | factors.in_use
    params = weights.values[selected, 0].astype(float), factors.values[selected].astype(
        float
    )
    return ToxicityModel(
        terms["term"].to_numpy()[selected], bias.values.item(), *params
    )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    settings: FactorizationMachineSettings = FactorizationMachineSettings(),
    max_rows: int = MAX_TRAINING_ROWS,
) -> ToxicityModel:
    """Fit a model to `labels` (`doc_id`, `label`) on at most `max_rows` documents from `sample_training_rows`.

    If there are no valid labels, the model scores every text as 0.5.
    """
    sample = sample_training_rows(
        docs, labels, map_texts("text", _extract_terms, "array<int>"), max_rows
    )
    terms = _score_recurring_terms(sample)

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, rows = terms["term"].to_numpy(), []
        for batch in batches:
            for chunk in (
                batch.slice(start, ROWS_PER_LOOKUP)
                for start in range(0, len(batch), ROWS_PER_LOOKUP)
            ):
                term_indices = _lookup_term_indices(vocabulary, chunk["features"])
                doc_terms = np.split(
                    term_indices.flatten().to_numpy().copy(),
                    term_indices.offsets.to_numpy()[1:-1],
                )
                rows += zip(
                    chunk["doc_id"].to_pylist(), doc_terms, chunk["label"].to_pylist()
                )
        if rows:
            _, term_indices, labels = zip(*sorted(rows, key=lambda row: row[0]))
            model = _fit_factorization_machine(
                terms, term_indices, np.array(labels), settings
            )
            yield pa.record_batch({"model": [pickle.dumps(vars(model))]})

    if (
        model_rows := sample.coalesce(1)
        .mapInArrow(fit_partition, "model binary")
        .collect()
    ):
        return ToxicityModel(**pickle.loads(model_rows[0].model))
    return _fit_factorization_machine(terms, [], np.zeros(0), settings)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return the rows of `docs` scoring below `threshold`. Each text is scored independently, including duplicates."""
    return docs.where(model.score("text") < threshold)
