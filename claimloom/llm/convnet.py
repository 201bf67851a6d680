"""A small convolutional text classifier over hashed words (Kim, 2014), in NumPy."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd

from claimloom.llm.words import mix64

# k-max pooling keeps each filter's top two activations, to distinguish an isolated word from a pattern.
POOLING_TOP_K = 2
# Index of the all-zero embedding, used for padding and out-of-vocabulary words.
PADDING_ID = -1
# softplus(0), subtracted to centre the pooled features.
SOFTPLUS_AT_ZERO = np.log(2)


@dataclass(frozen=True)
class TrainingConfig:
    """Network architecture and training hyperparameters."""

    dimensions: int = 8
    widths: tuple[int, ...] = (1, 2, 3)
    filters_per_width: int = 4
    steps: int = 300
    batch_size: int = 32
    learning_rate: float = 0.03
    embedding_rate: float = 0.3
    initial_spread: float = 0.2
    # L2 penalty on kernels and output weights, in units of training examples. Matters for small samples.
    prior_weight: float = 0.1
    # Document frequency at which a word's initial noise and learning rate are halved, to limit overfitting.
    rare_below: int = 100
    seed: int = 0


@dataclass(frozen=True)
class TrainingSet:
    """Texts encoded as word hash buckets, with binary labels and frequency weights."""

    texts: Sequence[np.ndarray]
    labels: np.ndarray
    counts: np.ndarray

    def word_evidence(self) -> tuple[pd.Index, np.ndarray, np.ndarray]:
        """Return the buckets seen in multiple texts, their weighted document frequencies and evidence scores.

        The score is the cube of the smoothed positive rate among texts containing the word. One positive
        text is left out, because every rare word in a text would otherwise leak its label.
        """
        all_buckets = np.concatenate(
            [np.empty(0, np.int32), *map(pd.unique, self.texts)]
        )
        all_buckets, doc_counts = np.unique(all_buckets, return_counts=True)
        buckets = pd.Index(all_buckets[doc_counts > 1])
        doc_freqs, positive_freqs = np.zeros((2, len(buckets) + 1))
        for text, label, weight in zip(
            self.texts, self.labels, self._independent_weights()
        ):
            token_ids = buckets.get_indexer(text)
            doc_freqs[token_ids] += weight
            positive_freqs[token_ids] += weight * label
        evidence = (np.maximum(positive_freqs - 1, 0) / (doc_freqs + 1)) ** 3
        return buckets, doc_freqs[:PADDING_ID], evidence[:PADDING_ID]

    def _independent_weights(self) -> np.ndarray:
        """Return sample weights, normalised by the largest positive weight.

        Near-duplicates, identified by the MinHash of their word bigrams, share one weight.
        """
        min_hashes = np.arange(len(self.texts), dtype=np.uint64)
        for i, text in enumerate(self.texts):
            if len(text) > 1:
                min_hashes[i] = mix64(
                    mix64(text[:-1].astype(np.uint64)) + text[1:].astype(np.uint64)
                ).min()
        _, groups, sizes = np.unique(
            min_hashes, return_inverse=True, return_counts=True
        )
        return (
            self.counts / self.counts[self.labels == 1].max(initial=1) / sizes[groups]
        )


@dataclass
class ConvNet:
    """A text CNN with embeddings, filters of several widths, k-max pooling, softplus and a sigmoid output.

    Only the ``buckets`` seen in training store an embedding, so the hash space can be large enough that
    neutral words rarely collide with predictive ones. ``kernels`` is indexed by tap, dimension and filter,
    and is zero beyond each filter's width.
    """

    buckets: pd.Index
    embeddings: np.ndarray
    kernels: np.ndarray
    biases: np.ndarray
    weights: np.ndarray
    intercept: np.ndarray

    @classmethod
    def fit(
        cls, dataset: TrainingSet, config: TrainingConfig = TrainingConfig()
    ) -> ConvNet:
        """Fit the network by minimising the log loss, weighted to represent the full population.

        Max pooling passes gradients to only a few words per text, so it needs a warm start: the first
        embedding dimension is initialised to each word's evidence score, and every filter is initialised
        to respond to it. Unless both classes are present, the model predicts the smoothed base rate.
        """
        rng = np.random.default_rng(config.seed)
        buckets, doc_freqs, evidence = dataset.word_evidence()
        word_scales = doc_freqs / (doc_freqs + config.rare_below)
        noise = rng.normal(
            0, config.initial_spread, (len(buckets) + 1, config.dimensions)
        )
        embeddings = (np.append(word_scales, 0)[:, None] * noise).astype(np.float32)
        embeddings[:PADDING_ID, 0] = evidence
        odds = (dataset.counts @ dataset.labels + 0.5) / (
            dataset.counts @ (1 - dataset.labels) + 1
        )
        model = cls(
            buckets, embeddings, *_init_filters(config, rng), np.array(np.log(odds))
        )
        if 0 < dataset.labels.sum() < len(dataset.labels):
            model._descend(dataset, word_scales, config, rng)
        else:
            model.weights[:] = 0
        return model

    def predict(self, buckets: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each text's positive-class probability. ``offsets`` delimits the texts in ``buckets``."""
        return self._forward(self.buckets.get_indexer(buckets), offsets)[0]

    def gradients(
        self,
        token_ids: np.ndarray,
        offsets: np.ndarray,
        labels: np.ndarray,
        loss_weights: np.ndarray,
    ) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
        """Compute the gradients of the weighted log loss.

        Returns the gradients for ``dense()``, the indices of the affected embeddings, and their gradients.
        """
        probabilities, features, pooled_ids = self._forward(token_ids, offsets)
        grad_logits = (probabilities - labels) * loss_weights
        grad_weights = np.tensordot(grad_logits, features - SOFTPLUS_AT_ZERO, 1)
        grad_pooled = grad_logits[:, None, None] * self.weights * -np.expm1(-features)
        grad_kernels = np.einsum(
            "nkf,nkftd->tdf", grad_pooled, self.embeddings[pooled_ids]
        ) * (self.kernels != 0)
        grad_vectors = np.einsum("nkf,tdf->nkftd", grad_pooled, self.kernels)
        grads = [
            grad_kernels,
            grad_pooled.sum(axis=(0, 1)),
            grad_weights,
            grad_logits.sum(),
        ]
        return (
            grads,
            pooled_ids[pooled_ids != PADDING_ID],
            grad_vectors[pooled_ids != PADDING_ID],
        )

    def dense(self) -> list[np.ndarray]:
        return [self.kernels, self.biases, self.weights, self.intercept]

    def _forward(
        self, token_ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return probabilities, pooled features, and the token ids in each pooled activation's receptive field."""
        taps, _, filter_count = self.kernels.shape
        padding = taps - 1 + POOLING_TOP_K
        padded = np.insert(token_ids, np.repeat(offsets[1:], padding), PADDING_ID)
        kernels = self.kernels.transpose(0, 2, 1).copy()
        filters = np.arange(filter_count)
        positions = np.empty((len(offsets) - 1, POOLING_TOP_K, filter_count), np.int64)
        pooled = np.empty(positions.shape)
        for i, (start, end) in enumerate(
            pairwise((offsets + padding * np.arange(len(offsets))).tolist())
        ):
            tap_outputs = kernels @ self.embeddings.take(padded[start:end], axis=0).T
            activations = sum(
                tap_outputs[tap, :, tap : end - start - taps + 1 + tap]
                for tap in range(taps)
            )
            for rank in range(POOLING_TOP_K):
                max_indices = activations.argmax(axis=1)
                positions[i, rank], pooled[i, rank] = (
                    start + max_indices,
                    activations[filters, max_indices],
                )
                activations[filters, max_indices] = -np.inf
        features = np.logaddexp(0, pooled + self.biases)
        logits = ((features - SOFTPLUS_AT_ZERO) * self.weights).sum(
            axis=(1, 2)
        ) + self.intercept
        return (
            np.exp(-np.logaddexp(0, -logits)),
            features,
            padded[positions[..., None] + np.arange(taps)],
        )

    def _descend(
        self,
        dataset: TrainingSet,
        word_scales: np.ndarray,
        config: TrainingConfig,
        rng: np.random.Generator,
    ) -> None:
        """Train on class-balanced batches, using Adam for the dense parameters and SGD for the embeddings."""
        texts = dataset.texts
        sampling_probs = 0.5 / np.bincount(dataset.labels)[dataset.labels]
        loss_weights = (
            dataset.counts / dataset.counts.sum() / sampling_probs / config.batch_size
        )
        exp_avgs, exp_avg_sqs = (
            [np.zeros(parameter.shape) for parameter in self.dense()] for _ in range(2)
        )
        batches = rng.choice(
            len(texts), (config.steps, config.batch_size), p=sampling_probs
        )
        for step, batch in enumerate(batches, start=1):
            token_ids = self.buckets.get_indexer(
                np.concatenate([texts[i] for i in batch])
            )
            offsets = np.cumsum([0, *(len(texts[i]) for i in batch)])
            grads, rows, grad_vectors = self.gradients(
                token_ids, offsets, dataset.labels[batch], loss_weights[batch]
            )
            for gradient, parameter in (
                (grads[0], self.kernels),
                (grads[2], self.weights),
            ):
                gradient += config.prior_weight / len(texts) * parameter
            lr_decay = 1 - (step - 1) / config.steps
            rates = lr_decay * config.embedding_rate * word_scales[rows]
            np.subtract.at(self.embeddings, rows, rates[:, None] * grad_vectors)
            for parameter, gradient, exp_avg, exp_avg_sq in zip(
                self.dense(), grads, exp_avgs, exp_avg_sqs
            ):
                exp_avg += 0.1 * (gradient - exp_avg)
                exp_avg_sq += 0.01 * (gradient**2 - exp_avg_sq)
                direction = (
                    exp_avg
                    / (1 - 0.9**step)
                    / (np.sqrt(exp_avg_sq / (1 - 0.99**step)) + 1e-3)
                )
                parameter -= lr_decay * config.learning_rate * direction


def predict_out_of_fold(
    dataset: TrainingSet, folds: int, config: TrainingConfig = TrainingConfig()
) -> np.ndarray:
    """Return each text's out-of-fold positive-class probability, using stratified k-fold cross-validation."""
    fold_ids = np.argsort(np.argsort(dataset.labels, kind="stable")) % folds
    predictions = np.empty(len(fold_ids))
    for fold in range(folds):
        train = np.flatnonzero(fold_ids != fold)
        train_set = TrainingSet(
            [dataset.texts[i] for i in train],
            dataset.labels[train],
            dataset.counts[train],
        )
        model = ConvNet.fit(train_set, config)
        for i in np.flatnonzero(fold_ids == fold):
            [predictions[i]] = model.predict(
                dataset.texts[i], np.array([0, len(dataset.texts[i])])
            )
    return predictions


def _init_filters(config: TrainingConfig, rng: np.random.Generator) -> list[np.ndarray]:
    """Return the initial kernels, biases and output weights."""
    widths = np.repeat(config.widths, config.filters_per_width)
    kernels = rng.normal(0, 0.1, (widths.max(), config.dimensions, len(widths))).astype(
        np.float32
    )
    kernels[:, 0] += 1 / widths
    kernels *= np.arange(widths.max())[:, None, None] < widths
    return [kernels, np.zeros(len(widths)), np.ones((POOLING_TOP_K, len(widths)))]
