"""A small neural network that predicts a masked token from its left and right context.

The context embeddings feed one hidden layer. The output is a class-factored softmax: a softmax over
token classes times a softmax within the token's class (Goodman, 2001). It is exactly normalized,
and its cost is about the square root of that of a full-vocabulary softmax.
"""

from itertools import pairwise

import numpy as np

from reelshelf.llm.arrays import lengths_to_offsets

# Number of context tokens on each side of the target.
CONTEXT_RADIUS = 2
FREQUENCY_CLASSES = 48

_CONTEXT_OFFSETS = np.r_[-CONTEXT_RADIUS:0, 1 : CONTEXT_RADIUS + 1][:, None]
_EMBEDDING_DIM = 16
_HIDDEN_DIM = 32
_UNSEEN_COUNT = 0.1
# Sized so that a batch's working set fits in the CPU cache.
_ROWS_PER_BATCH = 2048
# Logits up to this magnitude can be exponentiated without float32 overflow or underflow.
_MAX_SAFE_LOGIT = 60


def assign_frequency_classes(counts: np.ndarray) -> np.ndarray:
    """Bucket tokens, sorted by `counts`, into classes. Frequent tokens get smaller classes."""
    mass = np.sqrt(counts)
    return (FREQUENCY_CLASSES * (np.cumsum(mass) - mass) / mass.sum()).astype(int)


class WindowNetwork:
    """Network architecture for a vocabulary. The caller holds the weights as one flat array."""

    def __init__(self, counts: np.ndarray, classes: np.ndarray):
        """Initialize from token counts and non-decreasing class ids, adding a padding token."""
        self.padding = len(counts)
        self._counts = counts + _UNSEEN_COUNT
        self.class_of = np.unique(classes, return_inverse=True)[1].astype(np.uint8)
        self._class_starts = lengths_to_offsets(np.bincount(self.class_of))
        # Token outputs come first, followed by class outputs.
        num_outputs = len(counts) + len(self._class_starts) - 1
        self._shapes = [
            (len(counts) + 1, _EMBEDDING_DIM),
            (2 * CONTEXT_RADIUS * _EMBEDDING_DIM, _HIDDEN_DIM),
            (1, _HIDDEN_DIM),
            (num_outputs, _HIDDEN_DIM),
            (num_outputs, 1),
        ]
        self._offsets = lengths_to_offsets(
            [rows * columns for rows, columns in self._shapes]
        )

    def initial_weights(self) -> np.ndarray:
        """Return initial weights that predict the unigram distribution."""
        weights = (
            np.random.default_rng(0)
            .normal(0, 0.15, self._offsets[-1])
            .astype(np.float32)
        )
        *_, output_weights, output_bias = self.layers(weights)
        output_weights[:] = 0
        class_counts = np.bincount(self.class_of, self._counts)
        priors = [
            self._counts / class_counts[self.class_of],
            class_counts / class_counts.sum(),
        ]
        output_bias[:, 0] = np.log(np.concatenate(priors))
        return weights

    def log_probabilities(
        self,
        weights: np.ndarray,
        tokens: np.ndarray,
        positions: np.ndarray,
        gradient: np.ndarray | None = None,
    ) -> np.ndarray:
        """Return the log-probability of the token at each of `positions`, given only its context.

        If `gradient` is provided, the gradient of their sum is accumulated into it in place.
        """
        embedding, hidden_weights, hidden_bias, *output_layers = self.layers(weights)
        order = np.argsort(self.class_of[tokens[positions]], kind="stable")
        targets = tokens[positions[order]]
        context = tokens.take(positions[order] + _CONTEXT_OFFSETS).astype(np.intp)

        def embed_context(batch: slice) -> np.ndarray:
            return embedding.take(context[:, batch].T, axis=0).reshape(
                -1, len(hidden_weights)
            )

        hidden = np.empty((len(positions), _HIDDEN_DIM), weights.dtype)
        # Adding a pre-tiled bias matrix is much faster than broadcasting a single row.
        biases = np.tile(hidden_bias, (min(len(positions), _ROWS_PER_BATCH), 1))
        for batch in _batch_slices(len(positions)):
            linear = np.matmul(embed_context(batch), hidden_weights, out=hidden[batch])
            np.tanh(np.add(linear, biases[: len(linear)], out=linear), out=linear)

        log_probs = np.empty(len(positions), np.float32)
        if gradient is None:
            log_probs[order] = self._predict(*output_layers, hidden, targets)
            return log_probs

        d_embedding, d_hidden_weights, d_hidden_bias, *d_output_layers = self.layers(
            gradient
        )
        d_hidden = np.zeros_like(hidden)
        log_probs[order] = self._predict(
            *output_layers, hidden, targets, (*d_output_layers, d_hidden)
        )
        for batch in _batch_slices(len(positions)):
            tanh_grad = np.square(hidden[batch], out=hidden[batch])
            d_hidden[batch] *= np.subtract(1, tanh_grad, out=tanh_grad)
            d_hidden_weights += embed_context(batch).T @ d_hidden[batch]
        d_hidden_bias += np.ones(len(positions), weights.dtype) @ d_hidden
        # View column pairs as complex numbers so each scatter-add updates two columns at once.
        complex_dtype = np.result_type(weights, np.complex64)
        flat_grad = d_embedding.view(complex_dtype).ravel()
        columns = np.arange(_EMBEDDING_DIM // 2)
        columns = np.tile(columns, 2 * CONTEXT_RADIUS * len(biases))
        for batch in _batch_slices(len(positions)):
            indices = np.repeat(
                context[:, batch].T * (_EMBEDDING_DIM // 2), _EMBEDDING_DIM // 2
            )
            indices += columns[: len(indices)]
            np.add.at(
                flat_grad,
                indices,
                (d_hidden[batch] @ hidden_weights.T).view(complex_dtype).ravel(),
            )
        return log_probs

    def _predict(
        self,
        output_weights: np.ndarray,
        bias: np.ndarray,
        hidden: np.ndarray,
        targets: np.ndarray,
        gradients: tuple[np.ndarray, ...] = (),
    ) -> np.ndarray:
        """Return the log-probabilities of `targets`, which must be sorted by class.

        If provided, `gradients` accumulates the gradients of `output_weights`, `bias` and `hidden`.
        """
        # Each softmax is a tuple of (example slice, output slice, label for each example).
        classes = self.class_of[targets].astype(np.intp)
        index_in_class = targets - self._class_starts[classes]
        softmaxes = [
            (rows, slice(self.padding, None), classes)
            for rows in _batch_slices(len(targets))
        ]
        class_rows = pairwise(lengths_to_offsets(np.bincount(classes)).tolist())
        for (start, end), (low, high) in zip(
            class_rows, pairwise(self._class_starts.tolist())
        ):
            if start < end and high - low > 1:
                softmaxes.append((slice(start, end), slice(low, high), index_in_class))

        # Activations lie in [-1, 1], so the weights bound the logits. This usually lets us skip
        # subtracting the max logit for numerical stability.
        bounds = np.sqrt(
            _HIDDEN_DIM * np.einsum("ij,ij->i", output_weights, output_weights)
        ) + abs(bias[:, 0])
        needs_shift = bounds.max() > _MAX_SAFE_LOGIT
        log_probs = np.zeros(len(targets), hidden.dtype)
        ones = np.ones(len(targets), hidden.dtype)
        columns = np.arange(len(targets))
        for rows, outputs, labels in softmaxes:
            softmax_weights = output_weights[outputs]
            activations = hidden[rows]
            logits = softmax_weights @ activations.T
            logits += bias[outputs]
            if needs_shift:
                logits -= logits.max(axis=0)
            target_indices = (
                labels[rows] * len(activations) + columns[: len(activations)]
            )
            target_logits = logits.take(target_indices)
            sum_exp = np.exp(logits, out=logits).sum(axis=0)
            log_probs[rows] += target_logits - np.log(sum_exp)
            if gradients:
                d_output_weights, d_bias, d_hidden = gradients
                d_logits = np.multiply(logits, -1 / sum_exp, out=logits)
                d_logits.ravel()[target_indices] += 1
                d_output_weights[outputs] += d_logits @ activations
                d_bias[outputs, 0] += d_logits @ ones[rows]
                d_hidden[rows] += d_logits.T @ softmax_weights
        return log_probs

    def layers(self, flat: np.ndarray) -> list[np.ndarray]:
        """Return views of the embedding, hidden weights and bias, and output weights and bias."""
        parts = np.split(flat, self._offsets[1:-1])
        return [part.reshape(shape) for part, shape in zip(parts, self._shapes)]


def _batch_slices(num_rows: int) -> list[slice]:
    return [
        slice(start, start + _ROWS_PER_BATCH)
        for start in range(0, num_rows, _ROWS_PER_BATCH)
    ]
