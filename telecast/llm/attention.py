"""A small causal self-attention model over word pieces, trained and run in numpy.

Texts are read in windows that overlap, so that every symbol is scored once and
with context before it. One head of masked attention looks back over the
window; its result, added to the embedding of the last symbol, gives first the
probability of each group of symbols, then of each symbol within its group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

#: Symbols that a window scores, and symbols before them that it only reads.
SCORED, CONTEXT = 32, 16
WINDOW = SCORED + CONTEXT
_CAUSAL = np.arange(WINDOW)[None, :] <= np.arange(CONTEXT, WINDOW)[:, None]
#: Above this, exponentials in single precision could overflow when summed.
_HIGHEST = np.float32(60)


def windows(starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First scored position and end of the text for each window over texts that lie one after another."""
    per_text = -(-sizes // SCORED)
    text = np.repeat(np.arange(len(sizes)), per_text)
    nth = np.arange(len(text)) - np.repeat(np.cumsum(per_text) - per_text, per_text)
    return starts[text] + nth * SCORED, np.c_[starts[text], starts[text] + sizes[text]]


#: Symbols in one group. Frequent symbols should come first, so that groups differ in frequency.
GROUP = 32


def picked(logits: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Log probability of the chosen column in each row; exponentials of all, and their sum. Overwrites its input."""
    np.minimum(logits, _HIGHEST, out=logits)
    hit = logits[np.arange(len(logits)), chosen]
    np.exp(logits, out=logits)
    total = logits @ np.ones(logits.shape[1], np.float32)
    return hit - np.log(total), logits, total


class AttentionModel:
    """Predicts `symbols` symbols, a multiple of GROUP; one more, numbered `symbols`, starts every text."""

    def __init__(self, symbols: int, width: int = 32, seed: int = 5):
        draw = np.random.default_rng(seed)

        def matrix(*shape: int) -> np.ndarray:
            return (draw.standard_normal(shape) / np.sqrt(width)).astype(np.float32)

        self.symbols, self.width = symbols, width
        self.parts = {"embed": matrix(symbols + 1, width), "place": matrix(WINDOW, width) * 0.1, "query": matrix(width, width), "key": matrix(width, width), "value": matrix(width, width), "mix": matrix(width, width) * 0.1, "group": matrix(width, symbols // GROUP), "member": matrix(symbols // GROUP, width, GROUP)}

    def weights(self) -> np.ndarray:
        """All parts in one row."""
        return np.concatenate([p.ravel() for p in self.parts.values()])

    def set_weights(self, row: np.ndarray) -> None:
        ends = np.cumsum([p.size for p in self.parts.values()])
        self.parts = {k: part.reshape(p.shape).astype(np.float32) for (k, p), part in zip(self.parts.items(), np.split(row, ends[:-1]))}

    def _read(self, inputs: np.ndarray, valid: np.ndarray) -> dict[str, np.ndarray]:
        p = self.parts
        x = p["embed"][inputs] + p["place"]
        q, k, v = x[:, CONTEXT:] @ (p["query"] * np.float32(self.width**-0.5)), x @ p["key"], x @ p["value"]
        look = q @ k.transpose(0, 2, 1)
        np.exp(np.minimum(look, _HIGHEST, out=look), out=look)
        look *= _CAUSAL & valid[:, None, :]
        total = (look.reshape(-1, WINDOW) @ np.ones(WINDOW, np.float32)).reshape(*look.shape[:2], 1)
        total += total == 0  # positions after the end of a text see nothing
        seen = (look @ v) / total
        state = (x[:, CONTEXT:] + seen @ p["mix"]).reshape(-1, self.width)
        return {"x": x, "q": q, "k": k, "v": v, "look": look, "total": total, "seen": seen, "state": state}

    def _predict(self, state: np.ndarray, targets: np.ndarray, weight: np.ndarray | None = None) -> tuple[np.ndarray, dict[str, np.ndarray]]:
        """Log probability of each target; with weights also the gradients of the weighted log loss."""
        p, groups = self.parts, targets // GROUP
        order = np.argsort(groups.astype(np.uint16), kind="stable")  # 16 bits sort in linear time
        state, groups, members = state[order], groups[order], targets[order] % GROUP
        ends = np.searchsorted(groups, np.arange(self.symbols // GROUP + 1))
        found = [(g, slice(ends[g], ends[g + 1])) for g in np.flatnonzero(np.diff(ends))]
        logits = np.empty((len(state), GROUP), state.dtype)
        for g, rows in found:
            np.matmul(state[rows], p["member"][g], out=logits[rows])
        group_value, group_chance, group_total = picked(state @ p["group"], groups)
        member_value, member_chance, member_total = picked(logits, members)
        value = np.empty(len(state), state.dtype)
        value[order] = group_value + member_value
        if weight is None:
            return value, {}
        for chance, total, hit in ((group_chance, group_total, groups), (member_chance, member_total, members)):
            chance /= total[:, None]
            chance[np.arange(len(hit)), hit] -= 1
            chance *= weight[order, None]
        d_state, d_member = group_chance @ p["group"].T, np.zeros_like(p["member"])
        for g, rows in found:
            d_state[rows] += member_chance[rows] @ p["member"][g].T
            d_member[g] = state[rows].T @ member_chance[rows]
        slopes = {"state": np.empty_like(d_state), "group": state.T @ group_chance, "member": d_member}
        slopes["state"][order] = d_state
        return value, slopes

    def gradients(self, inputs: np.ndarray, valid: np.ndarray, targets: np.ndarray, counted: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean log loss over the counted targets, and its gradient for every part."""
        p, r = self.parts, self._read(inputs, valid)
        flat, weight = targets.ravel(), counted.ravel().astype(np.float32) / np.float32(max(1, counted.sum()))
        value, slopes = self._predict(r["state"], flat, weight)
        n, w = len(inputs), self.width
        d_state = slopes.pop("state").reshape(n, SCORED, w)
        d_seen = d_state @ p["mix"].T
        d_look = d_seen @ r["v"].transpose(0, 2, 1)
        look = r["look"] / r["total"]
        d_look = look * (d_look - (d_look * look).sum(axis=2, keepdims=True))
        d_q, d_k, d_v = d_look @ r["k"] * np.float32(w**-0.5), d_look.transpose(0, 2, 1) @ r["q"], look.transpose(0, 2, 1) @ d_seen
        d_x = d_k @ p["key"].T + d_v @ p["value"].T
        d_x[:, CONTEXT:] += d_state + d_q @ p["query"].T

        def outer(a: np.ndarray, b: np.ndarray) -> np.ndarray:
            return a.reshape(-1, a.shape[-1]).T @ b.reshape(-1, b.shape[-1])

        embed = np.zeros_like(p["embed"])
        order = np.argsort(inputs.ravel().astype(np.uint16), kind="stable")
        found, first = np.unique(inputs.ravel()[order], return_index=True)
        embed[found] = np.add.reduceat(d_x.reshape(-1, w)[order], first)
        late = r["x"][:, CONTEXT:]
        return -float(value @ weight), slopes | {"embed": embed, "place": d_x.sum(axis=0), "query": outer(late, d_q), "key": outer(r["x"], d_k), "value": outer(r["x"], d_v), "mix": outer(r["seen"], d_state)}

    def _batches(self, stream: np.ndarray, sizes: np.ndarray, order: np.ndarray | None, batch: int) -> Iterator[tuple]:
        """Inputs, their validity, targets, whether they count, and their positions, for windows over texts.

        `stream` holds the texts one after another.
        """
        starts = np.cumsum(sizes) - sizes
        at, bounds = windows(starts, sizes)
        before = np.r_[self.symbols, stream[:-1]] if len(stream) else stream
        before[starts[sizes > 0]] = self.symbols
        order = np.arange(len(at)) if order is None else order(len(at))
        for i in range(0, len(order), batch):
            chosen = order[i : i + batch]
            places = at[chosen, None] + np.arange(-CONTEXT, SCORED)
            valid = (places >= bounds[chosen, :1]) & (places < bounds[chosen, 1:])
            places = np.clip(places, 0, len(stream) - 1)
            yield before[places], valid, stream[places[:, CONTEXT:]], valid[:, CONTEXT:], places[:, CONTEXT:]

    def train(self, stream: np.ndarray, sizes: np.ndarray, steps: int = 900, batch: int = 64, rate: float = 0.01, seed: int = 5, span: tuple[float, float] = (0.0, 1.0)) -> float:
        """Adam over all windows in random order, again and again. Returns the mean loss of the last tenth of the steps.

        `span` says which part of the whole training this is; the rate falls from its start to its end.
        """
        if not len(stream):
            return 0.0
        draw = np.random.default_rng(seed)
        first = {k: np.zeros_like(v) for k, v in self.parts.items()}
        second = {k: np.zeros_like(v) for k, v in self.parts.items()}
        losses = []

        def order(n: int) -> np.ndarray:
            return np.concatenate([draw.permutation(n) for _ in range(-(-steps * batch // n))])[: steps * batch]

        for step, (inputs, valid, targets, counted, _) in enumerate(self._batches(stream, sizes, order, batch), 1):
            loss, slopes = self.gradients(inputs, valid, targets, counted)
            losses.append(loss)
            pace = rate * min(1.0, step / 50) * (1 - 0.95 * (span[0] + (span[1] - span[0]) * step / steps))
            for k, g in slopes.items():
                first[k] = 0.9 * first[k] + 0.1 * g
                second[k] = 0.99 * second[k] + 0.01 * g * g
                self.parts[k] -= (pace * first[k] / (1 - 0.9**step) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-8)).astype(np.float32)
        return float(np.mean(losses[-max(1, steps // 10) :]))

    def _folded(self) -> tuple[np.ndarray, ...]:
        """What each symbol, and each place in a window, adds to keys and values, and to states and queries.

        All of these are sums of a symbol's part and a place's part, so that
        scoring looks them up. The last column of the values is 1, to count weights.
        Queries are scaled for powers of two, which are faster than those of e.
        """
        p, out = self.parts, []
        for part, one in ((p["embed"], 1), (p["place"], 0)):
            out.append(np.c_[part @ p["key"], part @ p["value"] @ p["mix"], np.full(len(part), one, np.float32)])
            out.append(np.c_[part, part @ p["query"] * np.float32(self.width**-0.5 / np.log(2))])
        return out[0], out[1], out[2], out[3][CONTEXT:]

    def log_chances(self, stream: np.ndarray, sizes: np.ndarray, batch: int = 64, together: int = 8) -> np.ndarray:
        """Natural logarithm of each symbol's probability given those before it in its text.

        Attention reads `batch` windows at once, which fit a processor's cache;
        symbols are predicted for `together` batches at once.
        """
        w, out = self.width, np.zeros(len(stream))
        read, ask, read_place, ask_place = self._folded()
        causal = _CAUSAL.astype(np.float32)
        for inputs, valid, targets, counted, places in self._batches(stream, sizes, None, batch * together):
            state = np.empty((*targets.shape, w), np.float32)
            for i in range(0, len(inputs), batch):
                seen = np.take(read, inputs[i : i + batch], axis=0)
                seen += read_place
                seen[~valid[i : i + batch]] = 0
                own = np.take(ask, inputs[i : i + batch, CONTEXT:], axis=0)
                own += ask_place
                look = own[:, :, w:] @ seen[:, :, :w].transpose(0, 2, 1)
                np.exp2(np.minimum(look, _HIGHEST, out=look), out=look)
                look *= causal
                mixed = look @ seen[:, :, w:]
                # positions after the end of a text may see nothing
                np.divide(mixed[:, :, :w], np.maximum(mixed[:, :, w:], np.finfo(np.float32).tiny), out=state[i : i + batch])
                state[i : i + batch] += own[:, :, :w]
            value, _ = self._predict(state.reshape(-1, w), targets.ravel())
            out[places[counted]] = value.reshape(places.shape)[counted]
        return out
