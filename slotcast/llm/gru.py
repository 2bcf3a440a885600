"""A bidirectional gated recurrent unit (GRU) network that classifies every byte of a window.

A batch is an array of symbols with shape (position, window). The gates follow Cho et al. (2014):

    update, reset = sigmoid(input[byte] + state @ recurrent)
    candidate = tanh(input[byte] + reset * (state @ recurrent))
    state += update * (candidate - state)
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

# Padding symbol for short windows. Its input weights are zero, so a zero state stays zero and the
# backward direction reaches the last real byte in its initial state.
PAD = 256

_DIRECTIONS = (slice(None), slice(None, None, -1))
_MAX_GRADIENT_NORM = 1.0
# Adam's decay rates (beta1, beta2) for the first and second moments of the gradients.
_MEAN_DECAY, _SQUARE_DECAY = 0.9, 0.99


class _StepCache(NamedTuple):
    previous: np.ndarray
    update: np.ndarray
    reset: np.ndarray
    recalled: np.ndarray
    candidate: np.ndarray
    state: np.ndarray


class BidirectionalGru(NamedTuple):
    """Network weights. All except the class ``bias`` have a leading direction axis.

    Per direction, ``inputs`` has shape (gate, symbol, unit), ``recurrent`` (gate, unit, unit), and
    ``outputs`` (class, unit).
    """

    inputs: np.ndarray
    recurrent: np.ndarray
    outputs: np.ndarray
    bias: np.ndarray

    @classmethod
    def random(
        cls, n_units: int, n_classes: int, rng: np.random.Generator
    ) -> BidirectionalGru:
        """Initialise the weights randomly.

        Update gates are biased towards zero so the hidden state is retained from the first step.
        """
        inputs = rng.normal(0, 0.3, (2, 3, PAD + 1, n_units))
        inputs[:, 0] -= 1
        inputs[:, :, PAD] = 0
        recurrent = rng.normal(0, n_units**-0.5, (2, 3, n_units, n_units))
        outputs = rng.normal(0, n_units**-0.5, (2, n_classes, n_units))
        params = (inputs, recurrent, outputs, np.zeros((n_classes, 1)))
        return cls(*(param.astype(np.float32) for param in params))

    def probabilities(self, symbols: np.ndarray) -> np.ndarray:
        """Return class probabilities with shape (position, class, window), zeroed at padding."""
        states = [
            (step.state for step in self._run(direction, symbols))
            for direction in range(2)
        ]
        return self._classify(symbols, states)

    def loss_and_gradient(
        self, symbols: np.ndarray, labels: np.ndarray
    ) -> tuple[float, BidirectionalGru]:
        """Return the mean per-byte cross-entropy against the window labels, and its gradient."""
        caches = [
            _StepCache(*map(np.stack, zip(*self._run(direction, symbols))))
            for direction in range(2)
        ]
        d_logits = self._classify(symbols, [cache.state for cache in caches])
        non_pad_mask = symbols != PAD
        window_indices = np.arange(len(labels))
        loss = -np.log(d_logits[:, labels, window_indices][non_pad_mask] + 1e-30).mean()
        d_logits[:, labels, window_indices] -= non_pad_mask
        d_logits /= non_pad_mask.sum()
        direction_grads = [
            self._through_time(
                direction, symbols[order], caches[direction], d_logits[order]
            )
            for direction, order in enumerate(_DIRECTIONS)
        ]
        return float(loss), BidirectionalGru(
            *map(np.stack, zip(*direction_grads)), d_logits.sum((0, 2))[:, None]
        )

    def _run(self, direction: int, symbols: np.ndarray) -> Iterator[_StepCache]:
        inputs = self.inputs[direction]
        recurrent = self.recurrent[direction]
        state = np.zeros((symbols.shape[1], recurrent.shape[-1]), inputs.dtype)
        for step_symbols in symbols[_DIRECTIONS[direction]]:
            input_proj = inputs.take(step_symbols, axis=1)
            hidden_proj = state @ recurrent
            gates, candidate = input_proj[:2], input_proj[2]
            gates += hidden_proj[:2]
            _sigmoid_in_place(gates)
            candidate += gates[1] * hidden_proj[2]
            np.tanh(candidate, out=candidate)
            prev_state, state = state, candidate - state
            state *= gates[0]
            state += prev_state
            yield _StepCache(
                prev_state, gates[0], gates[1], hidden_proj[2], candidate, state
            )

    def _classify(
        self, symbols: np.ndarray, states: list[Iterable[np.ndarray]]
    ) -> np.ndarray:
        logits = np.empty(
            (len(symbols), len(self.bias), symbols.shape[1]), self.bias.dtype
        )
        logits[:] = self.bias
        for order, output_weights, direction_states in zip(
            _DIRECTIONS, self.outputs, states
        ):
            for step_logits, state in zip(logits[order], direction_states):
                step_logits += output_weights @ state.T
        for step_logits, step_symbols in zip(logits, symbols):
            step_logits -= step_logits.max(axis=0)
            np.exp(step_logits, out=step_logits)
            step_logits *= (step_symbols != PAD) / step_logits.sum(axis=0)
        return logits

    def _through_time(
        self,
        direction: int,
        symbols: np.ndarray,
        cache: _StepCache,
        d_logits: np.ndarray,
    ) -> tuple[np.ndarray, ...]:
        """Backpropagate through time for one direction, with all arrays in that direction's order."""
        # Derivatives of the new state with respect to each gate's pre-activation, at all positions.
        candidate_deriv = cache.update * (1 - cache.candidate**2)
        update_deriv = (
            (cache.candidate - cache.previous) * cache.update * (1 - cache.update)
        )
        reset_deriv = candidate_deriv * cache.recalled * cache.reset * (1 - cache.reset)
        d_input_proj = np.stack([update_deriv, reset_deriv, candidate_deriv], axis=1)
        d_hidden_proj = np.stack(
            [update_deriv, reset_deriv, candidate_deriv * cache.reset], axis=1
        )

        d_state = d_logits.transpose(0, 2, 1) @ self.outputs[direction]
        carry_gate = 1 - cache.update
        recurrent_transposed = self.recurrent[direction].transpose(0, 2, 1)
        for t in reversed(range(len(symbols))):
            d_hidden_proj[t] *= d_state[t]
            if t:
                d_state[t - 1] += d_state[t] * carry_gate[t] + (
                    d_hidden_proj[t] @ recurrent_transposed
                ).sum(0)
        d_input_proj *= d_state[:, None]

        grads_by_unit = d_input_proj.transpose(1, 3, 0, 2).reshape(-1, symbols.size)
        symbol_grads = np.array(
            [
                np.bincount(symbols.ravel(), unit_grads, PAD + 1)
                for unit_grads in grads_by_unit
            ]
        )
        symbol_grads[:, PAD] = 0
        d_inputs = (
            symbol_grads.reshape(3, -1, PAD + 1)
            .transpose(0, 2, 1)
            .astype(d_input_proj.dtype)
        )
        d_recurrent = (cache.previous.transpose(0, 2, 1)[:, None] @ d_hidden_proj).sum(
            0
        )
        return d_inputs, d_recurrent, (d_logits @ cache.state).sum(0)


def train(
    network: BidirectionalGru,
    batches: Iterable[tuple[np.ndarray, np.ndarray]],
    learning_rates: Iterable[float],
) -> BidirectionalGru:
    """Run one Adam step per learning rate, each on the next batch of windows and labels."""
    trained = BidirectionalGru(*(param.copy() for param in network))
    first_moments, second_moments = (
        [np.zeros_like(param) for param in network] for _ in range(2)
    )
    for step, (learning_rate, batch) in enumerate(
        zip(learning_rates, batches), start=1
    ):
        _, grads = trained.loss_and_gradient(*batch)
        grad_norm = np.sqrt(sum(np.square(grad).sum() for grad in grads))
        for param, grad, first_moment, second_moment in zip(
            trained, grads, first_moments, second_moments
        ):
            grad = grad / max(1, grad_norm / _MAX_GRADIENT_NORM)
            first_moment += (1 - _MEAN_DECAY) * (grad - first_moment)
            second_moment += (1 - _SQUARE_DECAY) * (grad**2 - second_moment)
            denominator = np.sqrt(second_moment / (1 - _SQUARE_DECAY**step)) + 1e-8
            param -= (
                learning_rate * first_moment / (1 - _MEAN_DECAY**step) / denominator
            )
    return trained


def _sigmoid_in_place(values: np.ndarray) -> None:
    values *= 0.5
    np.tanh(values, out=values)
    values += 1
    values *= 0.5
