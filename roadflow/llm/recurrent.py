"""A small bidirectional LSTM in numpy that labels every element of sequences of any lengths."""

from __future__ import annotations

import numpy as np


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (np.tanh(0.5 * x) + 1)


class BidirectionalLSTM:
    """Chance that each row of ``inputs`` belongs to the positive class, given its whole sequence."""

    def __init__(self, width: int, hidden: int = 12, seed: int = 1):
        pick = np.random.default_rng(seed)
        small = lambda *shape: (pick.standard_normal(shape) / shape[0] ** 0.5).astype(np.float32)
        self.hidden = hidden
        self.weights = {"out": small(2 * hidden, 1)[:, 0], "bias": np.zeros(1, np.float32)}
        for way in ("forward", "backward"):
            self.weights |= {f"{way} in": small(width, 4 * hidden), f"{way} state": small(hidden, 4 * hidden),
                             f"{way} bias": np.repeat(np.float32([0, 1, 0, 0]), hidden)}

    def _steps(self, starts: np.ndarray, lengths: np.ndarray, way: str):
        """Rows to read at each step, longest sequences first, so that those still running come first."""
        order = np.argsort(-lengths, kind="stable")
        starts, lengths = starts[order], lengths[order]
        running = len(lengths) - np.searchsorted(lengths[::-1], np.arange(lengths.max(initial=0)), side="right")
        for step, count in enumerate(running):
            yield starts[:count] + (step if way == "forward" else lengths[:count] - 1 - step)

    def _read(self, inputs, starts, lengths, way, keep):
        size, state = self.hidden, self.weights[f"{way} state"]
        gates_in = inputs @ self.weights[f"{way} in"] + self.weights[f"{way} bias"]
        out, memory = np.zeros((len(inputs), size), np.float32), []
        hidden = cell = np.zeros((len(lengths), size), np.float32)
        for rows in self._steps(starts, lengths, way):
            before, old = hidden[:len(rows)], cell[:len(rows)]
            gates = gates_in[rows] + before @ state
            take, hold, show = np.split(_sigmoid(gates[:, :3 * size]), 3, axis=1)
            fresh = np.tanh(gates[:, 3 * size:])
            cell = hold * old + take * fresh
            bent = np.tanh(cell)
            hidden = show * bent
            out[rows] = hidden
            if keep:
                memory.append((rows, before, old, take, hold, show, fresh, bent))
        return out, memory

    def chances(self, inputs: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        starts = np.cumsum(lengths) - lengths
        read = [self._read(inputs, starts, lengths, way, False)[0] for way in ("forward", "backward")]
        return _sigmoid(np.hstack(read) @ self.weights["out"] + self.weights["bias"])

    def gradients(self, inputs: np.ndarray, lengths: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean cross entropy, by going back through every step."""
        starts, size = np.cumsum(lengths) - lengths, self.hidden
        read = {way: self._read(inputs, starts, lengths, way, True) for way in ("forward", "backward")}
        both = np.hstack([out for out, _ in read.values()])
        wrong = (_sigmoid(both @ self.weights["out"] + self.weights["bias"]) - labels) / len(labels)
        found = {"out": both.T @ wrong, "bias": wrong.sum(keepdims=True)}
        for number, (way, (_, memory)) in enumerate(read.items()):
            state = self.weights[f"{way} state"]
            outer = np.outer(wrong, self.weights["out"][number * size:(number + 1) * size])
            into, on_state = np.zeros((len(inputs), 4 * size), np.float32), np.zeros_like(state)
            late_hidden = late_cell = np.zeros((0, size), np.float32)
            for rows, before, old, take, hold, show, fresh, bent in reversed(memory):
                on_hidden, on_cell = outer[rows], np.zeros((len(rows), size), np.float32)
                on_hidden[:len(late_hidden)] += late_hidden
                on_cell[:len(late_cell)] += late_cell
                on_cell += on_hidden * show * (1 - bent ** 2)
                gates = np.hstack([on_cell * fresh * take * (1 - take), on_cell * old * hold * (1 - hold),
                                   on_hidden * bent * show * (1 - show), on_cell * take * (1 - fresh ** 2)])
                into[rows] = gates
                on_state += before.T @ gates
                late_hidden, late_cell = gates @ state.T, on_cell * hold
            found |= {f"{way} in": inputs.T @ into, f"{way} state": on_state, f"{way} bias": into.sum(0)}
        return found

    def train(self, inputs: np.ndarray, lengths: np.ndarray, labels: np.ndarray, rounds: int, batch: int = 32, rate: float = 0.02, seed: int = 2):
        """Adam over shuffled batches of whole sequences, with a falling rate."""
        pick, starts = np.random.default_rng(seed), np.cumsum(lengths) - lengths
        first = {k: np.zeros_like(w) for k, w in self.weights.items()}
        second = {k: np.zeros_like(w) for k, w in self.weights.items()}
        step, total = 0, rounds * -(-len(lengths) // batch)
        for _ in range(rounds):
            order = pick.permutation(len(lengths))
            for begin in range(0, len(order), batch):
                chosen = order[begin:begin + batch]
                rows = np.concatenate([np.arange(starts[i], starts[i] + lengths[i]) for i in chosen])
                step += 1
                for k, g in self.gradients(inputs[rows], lengths[chosen], labels[rows]).items():
                    first[k] += 0.1 * (g - first[k])
                    second[k] += 0.01 * (g * g - second[k])
                    scaled = first[k] / (1 - 0.9 ** step) / (np.sqrt(second[k] / (1 - 0.99 ** step)) + 1e-8)
                    self.weights[k] = (self.weights[k] - rate * (1 - step / (total + 1)) * scaled).astype(np.float32)
