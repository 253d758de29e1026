"""A log-bilinear model over thousands of outcomes in two levels, trained in numpy with noise-contrastive estimation."""

from __future__ import annotations

import numpy as np

#: Outcomes before each one that the model looks at, and the length of its vectors.
CONTEXT, SIZE = 3, 16
#: Noise outcomes for each observed one.
NOISE = 10
BATCH, RATE = 8192, 0.03
#: Outcomes scored at once. Larger batches leave more rows to each class.
SCORED = 32_768
#: Greatest size of a score. The least score is that of a place in a class that no outcome holds.
LIMIT = 60.0


def group_sums(rows: np.ndarray, groups: np.ndarray, size: int) -> np.ndarray:
    """The sums of the rows of each group, for groups 0 to size - 1, at most 65,535."""
    order = np.argsort(groups.astype(np.uint16), kind="stable")  # 16 bits sort in linear time
    sorted_groups = groups[order]
    first = np.flatnonzero(np.append(True, sorted_groups[1:] != sorted_groups[:-1]))
    sums = np.zeros((size, rows.shape[1]), rows.dtype)
    sums[sorted_groups[first]] = np.add.reduceat(rows[order], first, axis=0)
    return sums


def log_share(scores: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """The log probability of one column in each row of scores, which are overwritten.

    Training keeps scores near log probabilities, so limiting them replaces a search for each row's greatest.
    """
    np.clip(scores, -LIMIT, LIMIT, out=scores)
    value = scores[np.arange(len(chosen)), chosen]
    return value - np.log(np.exp(scores, out=scores) @ np.ones(scores.shape[1], scores.dtype))


def noise_error(against: np.ndarray, noise: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """The slope of the loss in each score. Overwrites ``against``, the log noise less the score.

    ``noise`` is the expected number of noise draws of each column beside one observed
    column. Using the expectation in place of draws makes training repeatable.
    """
    np.minimum(against, LIMIT, out=against)
    np.exp(against, out=against)
    against += 1
    rows = np.arange(len(chosen))
    observed = 1 / against[rows, chosen]
    np.divide(noise, against, out=against)
    against[rows, chosen] -= 1 - observed
    return against


class LogBilinear:
    """Predicts an outcome from those before it: first its class, then its place in the class.

    Each context position maps the vector of its outcome through a matrix of its own.
    Their sum is the predicted vector. A class, and within it an outcome, scores its
    product with that vector plus a bias. ``shares`` holds the outcomes' shares of the
    corpus as classes x places, 0 where a place is empty. Outcome o is place
    o % places of class o // places.
    """

    def __init__(self, shares: np.ndarray, seed: int = 0):
        random = np.random.default_rng(seed)
        classes, places = shares.shape
        self.classes, self.places = classes, places
        self.class_noise = (NOISE * shares.sum(axis=1)).astype(np.float32)
        within = shares / shares.sum(axis=1, keepdims=True)
        self.noise = (NOISE * within).astype(np.float32)
        self.log_class_noise, self.log_noise = (np.log(np.maximum(n, 1e-30)) for n in (self.class_noise, self.noise))
        weights = {
            "context": 0.3 * random.standard_normal((classes * places, SIZE)),
            "positions": np.stack([np.eye(SIZE)] * CONTEXT) / CONTEXT,
            "class": 0.1 * random.standard_normal((classes, SIZE)),
            "class_bias": np.log(shares.sum(axis=1)),
            "place": 0.1 * random.standard_normal((classes, places, SIZE)),
            "place_bias": np.where(within > 0, np.log(np.maximum(within, 1e-30)), -LIMIT),
        }
        self.weights = {k: v.astype(np.float32) for k, v in weights.items()}

    def flat(self) -> np.ndarray:
        return np.concatenate([w.ravel() for w in self.weights.values()])

    def load(self, flat: np.ndarray) -> None:
        at = 0
        for k, w in self.weights.items():
            self.weights[k] = flat[at : at + w.size].reshape(w.shape).astype(np.float32)
            at += w.size

    def _by_class(self, own: np.ndarray) -> tuple[np.ndarray, list[tuple[int, slice]]]:
        """An order that sorts rows by class, and each class's stretch of it."""
        order = np.argsort(own.astype(np.int16), kind="stable")
        ends = np.searchsorted(own[order], np.arange(self.classes + 1))
        return order, [(k, slice(a, b)) for k, (a, b) in enumerate(zip(ends[:-1], ends[1:], strict=True)) if a < b]

    def log_probabilities(self, before: np.ndarray, outcomes: np.ndarray) -> np.ndarray:
        """The normalised natural log probability of each outcome after its context, a batch at a time."""
        w, found = self.weights, np.empty(len(outcomes))
        moved = [w["context"] @ matrix for matrix in w["positions"]]
        for at in range(0, len(outcomes), SCORED):
            own, place = np.divmod(outcomes[at : at + SCORED], self.places)
            predicted = sum(table[column] for table, column in zip(moved, before[at : at + SCORED].T, strict=True))
            values = log_share(predicted @ w["class"].T + w["class_bias"], own)
            order, stretches = self._by_class(own)
            predicted, place, inner = predicted[order], place[order], np.empty_like(values)
            for k, rows in stretches:
                scores = predicted[rows] @ w["place"][k].T
                scores += w["place_bias"][k]
                inner[rows] = log_share(scores, place[rows])
            values[order] += inner
            found[at : at + len(own)] = values
        return found


class Trainer:
    """Trains a model in place by steps over batches of (context, outcome)."""

    def __init__(self, model: LogBilinear, rate: float):
        self.model, self.rate, self.steps = model, rate, 0
        self.moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in model.weights.items()}
        self.random = np.random.default_rng(0)

    def learn(self, before: np.ndarray, outcomes: np.ndarray) -> None:
        """One pass in mixed order, in batches of nearly equal size."""
        order = self.random.permutation(len(outcomes))
        for rows in np.array_split(order, -(-len(order) // BATCH)):
            self.step(self.slopes(before[rows], outcomes[rows]))

    def slopes(self, before: np.ndarray, outcomes: np.ndarray) -> dict[str, np.ndarray]:
        """The mean slope of the loss in every weight."""
        model, w = self.model, self.model.weights
        own, place = np.divmod(outcomes, model.places)
        vectors = [w["context"][column] for column in before.T]
        predicted = sum(v @ matrix for v, matrix in zip(vectors, w["positions"], strict=True))
        ones = np.ones(len(outcomes), np.float32)
        against = predicted @ -w["class"].T
        against += model.log_class_noise - w["class_bias"]
        error = noise_error(against, model.class_noise, own)
        found = {"class": error.T @ predicted, "class_bias": ones @ error}
        back = error @ w["class"]
        found["place"], found["place_bias"] = np.zeros_like(w["place"]), np.zeros_like(w["place_bias"])
        order, stretches = model._by_class(own)
        predicted, place = predicted[order], place[order]
        inner, turned, offsets = np.empty_like(back), -w["place"].transpose(0, 2, 1), model.log_noise - w["place_bias"]
        for k, rows in stretches:
            own_predicted = predicted[rows]
            against = own_predicted @ turned[k]
            against += offsets[k]
            error = noise_error(against, model.noise[k], place[rows])
            np.matmul(error.T, own_predicted, out=found["place"][k])
            np.matmul(ones[rows], error, out=found["place_bias"][k])
            np.matmul(error, w["place"][k], out=inner[rows])
        back[order] += inner
        found["positions"] = np.stack([v.T @ back for v in vectors])
        found["context"] = sum(
            group_sums(back, column, len(w["context"])) @ matrix.T for column, matrix in zip(before.T, w["positions"], strict=True)
        )
        return {k: v / np.float32(len(outcomes)) for k, v in found.items()}

    def step(self, slopes: dict[str, np.ndarray]) -> None:
        self.steps += 1
        for k, slope in slopes.items():
            first, second = self.moments[k]
            first += 0.1 * (slope - first)
            second += 0.01 * (slope * slope - second)
            size = np.sqrt(second / (1 - 0.99**self.steps)) + 1e-8
            self.model.weights[k] -= self.rate * first / (1 - 0.9**self.steps) / size
