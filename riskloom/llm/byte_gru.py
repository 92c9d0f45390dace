"""A bidirectional gated recurrent unit (GRU) network that labels every byte of a window.

Windows are batched in time-major arrays of shape (time, batch), so that each time step of
the recurrence is a few matrix operations over many windows.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np

# Padding token for positions past the end of a window. It zeroes the update gate, so the hidden state is unchanged.
PAD = 256

_RESET, _UPDATE, _PROPOSAL = range(3)
_DIRECTIONS = (slice(None), slice(None, None, -1))


@dataclass(frozen=True)
class ByteGru:
    """Byte-level bidirectional GRU. All weights except ``bias`` have one set per direction.

    Attributes:
        inputs: Input-to-hidden weights of shape (direction, gate, token, unit).
        recurrent: Hidden-to-hidden weights of shape (direction, gate, unit, unit).
        readout: Output layer weights of shape (direction, label, unit).
        bias: Output layer bias of shape (label, 1).
    """

    inputs: np.ndarray
    recurrent: np.ndarray
    readout: np.ndarray
    bias: np.ndarray

    @classmethod
    def untrained(cls, num_labels: int, units: int, rng: np.random.Generator) -> Self:
        inputs = rng.normal(0, 0.1, (2, 3, PAD + 1, units))
        inputs[:, _UPDATE] -= np.linspace(0, 1.5, units)
        inputs[:, _UPDATE, PAD] = -1e4
        recurrent = rng.normal(0, 0.5 / units**0.5, (2, 3, units, units))
        readout = rng.normal(0, 1 / units**0.5, (2, num_labels, units))
        return cls(
            *(
                weight.astype(np.float32)
                for weight in (inputs, recurrent, readout, np.zeros((num_labels, 1)))
            )
        )

    @property
    def weights(self) -> list[np.ndarray]:
        return [self.inputs, self.recurrent, self.readout, self.bias]

    def probabilities(self, tokens: np.ndarray) -> np.ndarray:
        """Return label probabilities of shape (label, time, batch), with 0 at padded positions."""
        return self._read_out(
            [self._sweep(i, tokens[order]) for i, order in enumerate(_DIRECTIONS)],
            tokens,
        )

    def gradients(self, tokens: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradients of the mean per-token cross-entropy w.r.t. ``weights``, given one label per window."""
        caches: tuple[list, list] = ([], [])
        states = [
            self._sweep(i, tokens[order], caches[i])
            for i, order in enumerate(_DIRECTIONS)
        ]
        valid_mask = tokens != PAD
        grad_logits = self._read_out(states, tokens)
        grad_logits[labels, :, np.arange(len(labels))] -= valid_mask.T
        grad_logits /= int(valid_mask.sum())
        direction_grads = [
            self._through_time(
                i, tokens[order], states[i], caches[i], grad_logits[:, order]
            )
            for i, order in enumerate(_DIRECTIONS)
        ]
        return [
            *map(np.stack, zip(*direction_grads)),
            grad_logits.sum(axis=(1, 2))[:, None],
        ]

    def _sweep(
        self, direction: int, tokens: np.ndarray, cache: list | None = None
    ) -> np.ndarray:
        """Return the initial hidden state and the state after each token. Gates use a sigmoid, ``(1 + tanh(x)) / 2``."""
        inputs = self.inputs[direction]
        recurrent = self.recurrent[direction]
        states = np.empty(
            (len(tokens) + 1, tokens.shape[1], recurrent.shape[-1]), inputs.dtype
        )
        states[0] = 0
        for step_tokens, prev_state, next_state in zip(tokens, states, states[1:]):
            gates = inputs.take(step_tokens, axis=1, mode="clip")
            hidden_proj = prev_state @ recurrent
            sigmoid_gates = gates[:_PROPOSAL]
            candidate = gates[_PROPOSAL]
            sigmoid_gates += hidden_proj[:_PROPOSAL]
            np.tanh(sigmoid_gates, out=sigmoid_gates)
            sigmoid_gates += 1
            sigmoid_gates *= 0.5
            candidate += gates[_RESET] * hidden_proj[_PROPOSAL]
            np.tanh(candidate, out=candidate)
            np.subtract(candidate, prev_state, out=next_state)
            next_state *= gates[_UPDATE]
            next_state += prev_state
            if cache is not None:
                cache.append((*gates, hidden_proj[_PROPOSAL]))
        return states

    def _read_out(self, states: list[np.ndarray], tokens: np.ndarray) -> np.ndarray:
        forward, backward = (
            (weights @ direction_states[1:].reshape(tokens.size, -1).T).reshape(
                -1, *tokens.shape
            )
            for weights, direction_states in zip(self.readout, states)
        )
        scores = forward + backward[:, ::-1] + self.bias[:, :, None]
        scores -= scores.max(axis=0)
        np.exp(scores, out=scores)
        scores *= (tokens != PAD) / scores.sum(axis=0)
        return scores

    def _through_time(
        self,
        direction: int,
        tokens: np.ndarray,
        states: np.ndarray,
        cache: list,
        grad_logits: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run backpropagation through time for one direction."""
        units = states.shape[-1]
        grad_output = np.tensordot(grad_logits, self.readout[direction], axes=(0, 0))
        recurrent_transposed = self.recurrent[direction].transpose(0, 2, 1)
        grad_input_proj = np.empty((3, *grad_output.shape), states.dtype)
        grad_hidden_proj = np.empty_like(grad_input_proj)
        grad_state = np.zeros_like(states[0])
        for step in reversed(range(len(tokens))):
            reset, update, candidate, hidden_proj = cache[step]
            grad_state += grad_output[step]
            grad_candidate = grad_state * update * (1 - candidate**2)
            grad_reset = grad_candidate * hidden_proj * 2 * reset * (1 - reset)
            grad_update = (
                grad_state * (candidate - states[step]) * 2 * update * (1 - update)
            )
            grad_input_proj[:, step] = grad_reset, grad_update, grad_candidate
            grad_hidden_proj[:, step] = grad_reset, grad_update, grad_candidate * reset
            grad_state = grad_state * (1 - update) + (
                grad_hidden_proj[:, step] @ recurrent_transposed
            ).sum(axis=0)
        indices = (tokens.reshape(-1, 1) * units + np.arange(units)).ravel()
        grad_inputs = np.array(
            [
                np.bincount(indices, g.ravel(), (PAD + 1) * units)
                for g in grad_input_proj
            ],
            states.dtype,
        )
        grad_recurrent = states[:-1].reshape(-1, units).T @ grad_hidden_proj.reshape(
            3, -1, units
        )
        grad_readout = grad_logits.reshape(len(grad_logits), -1) @ states[1:].reshape(
            -1, units
        )
        return grad_inputs.reshape(3, PAD + 1, units), grad_recurrent, grad_readout
