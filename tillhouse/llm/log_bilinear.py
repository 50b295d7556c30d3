"""A log-bilinear model of symbol sequences, trained with noise-contrastive estimation (NCE).

The model predicts the next symbol's embedding as a linear function of the context embeddings, and
scores each symbol by the dot product of its embedding with that prediction (Mnih and Teh, "A Fast and
Simple Algorithm for Training Neural Probabilistic Language Models", 2012). Training only discriminates
each observed symbol from a few noise samples drawn by frequency. Scoring uses the full softmax.
"""

from dataclasses import dataclass

import numpy as np

from tillhouse.llm.arrays import offsets_to_row_indices

END_SYMBOL = 0

_SCORE_BATCH_ROWS = 512


@dataclass(frozen=True)
class LogBilinear:
    """A log-bilinear model with a unigram ``noise`` distribution and a flat parameter vector, ``weights``."""

    noise: np.ndarray
    context: int
    dimensions: int
    weights: np.ndarray

    @classmethod
    def initial(cls, noise: np.ndarray, context: int, dimensions: int) -> "LogBilinear":
        """Create an untrained model that predicts the unigram distribution."""
        n_params = len(noise) * (2 * dimensions + 1) + context * dimensions**2
        model = cls(noise, context, dimensions, np.zeros(n_params, np.float32))
        input_embeddings, projection, _, biases = model.parts(model.weights)
        input_embeddings[:] = np.random.default_rng(0).normal(
            0, 0.1, input_embeddings.shape
        )
        projection[:] = np.tile(np.eye(dimensions), (context, 1)) / context**0.5
        biases[:] = np.log(noise)
        return model

    def parts(self, params: np.ndarray) -> tuple[np.ndarray, ...]:
        """Split a parameter vector into views: input embeddings, context projection, output embeddings, biases."""
        n_symbols = len(self.noise)
        matrices = params[: -len(self.noise)].reshape(-1, self.dimensions)
        return (
            matrices[:n_symbols],
            matrices[n_symbols:-n_symbols],
            matrices[-n_symbols:],
            params[-n_symbols:],
        )

    def examples(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Build one row per symbol: its context, left-padded with ``END_SYMBOL``, followed by the symbol."""
        padded = np.insert(symbols, np.repeat(offsets[:-1], self.context), END_SYMBOL)
        windows = np.lib.stride_tricks.sliding_window_view(padded, self.context + 1)
        return windows[
            np.arange(len(symbols)) + self.context * offsets_to_row_indices(offsets)
        ]

    def log_probabilities(self, examples: np.ndarray) -> np.ndarray:
        """Return the natural log probability of each row's last symbol given its context."""
        input_embeddings, projection, output_embeddings, biases = self.parts(
            self.weights
        )
        output_weights = np.column_stack([output_embeddings, biases])
        log_probs = np.empty(len(examples))
        for start in range(0, len(examples), _SCORE_BATCH_ROWS):
            batch = examples[start : start + _SCORE_BATCH_ROWS]
            predicted = np.ones((len(batch), self.dimensions + 1), np.float32)
            predicted[:, :-1] = (
                input_embeddings.take(batch[:, :-1], axis=0).reshape(len(batch), -1)
                @ projection
            )
            logits = output_weights @ predicted.T
            logits -= logits.max(axis=0)
            target_logits = logits[batch[:, -1], np.arange(len(batch))]
            log_probs[start : start + len(batch)] = target_logits - np.log(
                np.exp(logits, out=logits).sum(axis=0)
            )
        return log_probs

    def gradient(self, examples: np.ndarray, noise_ids: np.ndarray) -> np.ndarray:
        """Compute the gradient of the mean NCE loss, sharing the sampled ``noise_ids`` across all rows."""
        input_embeddings, projection, output_embeddings, biases = self.parts(
            self.weights
        )
        context_ids = examples[:, :-1]
        target_ids = examples[:, -1]
        context_vectors = input_embeddings.take(context_ids, axis=0).reshape(
            len(examples), -1
        )
        predicted = context_vectors @ projection
        target_vectors = output_embeddings.take(target_ids, axis=0)
        noise_vectors = output_embeddings[noise_ids]
        nce_biases = biases - np.log(len(noise_ids) * self.noise).astype(np.float32)
        target_errors = (
            _sigmoid(
                np.einsum("ij,ij->i", predicted, target_vectors)
                + nce_biases[target_ids]
            )
            - 1
        )
        noise_errors = _sigmoid(predicted @ noise_vectors.T + nce_biases[noise_ids])
        grad_predicted = (
            target_errors[:, None] * target_vectors + noise_errors @ noise_vectors
        )

        gradient = np.zeros_like(self.weights)
        grad_inputs, grad_projection, grad_outputs, grad_biases = self.parts(gradient)
        grad_projection += context_vectors.T @ grad_predicted
        _scatter_add_rows(
            grad_inputs, context_ids.ravel(), grad_predicted @ projection.T
        )
        _scatter_add_rows(grad_outputs, target_ids, target_errors[:, None] * predicted)
        _scatter_add_rows(grad_outputs, noise_ids, noise_errors.T @ predicted)
        _scatter_add_rows(grad_biases, target_ids, target_errors)
        _scatter_add_rows(grad_biases, noise_ids, noise_errors.sum(axis=0))
        return gradient / len(examples)


class Trainer:
    """Trains a model in place using RMSProp on shuffled minibatches."""

    def __init__(
        self,
        model: LogBilinear,
        learning_rate: float,
        seed: object,
        batch_size: int = 1024,
        n_noise_samples: int = 32,
    ):
        self.model = model
        self._rate = learning_rate
        self._batch_rows = batch_size
        self._noise_draws = n_noise_samples
        self._random = np.random.default_rng(seed)
        self._cumulative_noise = np.cumsum(model.noise)[:-1]
        self._squares = np.zeros_like(model.weights)
        self._steps = 0

    def learn(self, examples: np.ndarray) -> None:
        """Run one training pass over the examples."""
        examples = examples.take(self._random.permutation(len(examples)), axis=0)
        for batch in np.array_split(examples, -(-len(examples) // self._batch_rows)):
            stratified_samples = (
                np.arange(self._noise_draws) + self._random.random(self._noise_draws)
            ) / self._noise_draws
            gradient = self.model.gradient(
                batch, np.searchsorted(self._cumulative_noise, stratified_samples)
            )
            self._steps += 1
            self._squares += (gradient**2 - self._squares) / min(self._steps, 200)
            warmup_factor = min(1.0, self._steps / 20)
            self.model.weights[:] -= (
                warmup_factor * self._rate * gradient / (np.sqrt(self._squares) + 1e-5)
            )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.tanh(values / 2) / 2 + 0.5


def _scatter_add_rows(
    target: np.ndarray, row_indices: np.ndarray, values: np.ndarray
) -> None:
    flat_indices = (
        np.arange(target.size).reshape(target.shape).take(row_indices, axis=0)
    )
    np.add.at(target.reshape(-1), flat_indices.ravel(), values.ravel())
