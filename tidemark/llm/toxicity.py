"""Find toxic spans with a linear-chain conditional random field, and score documents by them."""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

WORD = re.compile(r"\w+")
ROOT = 4
AROUND = 4
PAIRS_SEEN = 1 << 26


def lower(text: str) -> str:
    """Lower case of the same length, so that places in it are places in ``text``."""
    low = text.lower()
    return low if len(low) == len(text) else "".join(x.lower() if len(x.lower()) == 1 else x for x in text)


def features(word: str) -> list[str]:
    """What the tagger knows of a word: its whole form, and its beginnings of four to six letters."""
    return [word, *[f"{word[:n]}*" for n in (ROOT, 5, 6) if len(word) >= n]]


@dataclass
class Tagger:
    """Two labels, other and toxic, for the words of a text.

    ``weights`` has what each feature adds for toxic, ``bias`` what every word adds, ``moves`` the
    scores of passing from one label to the next.  ``calibration`` turns what the marginals add up
    to into the score of a document.
    """

    weights: dict[str, float]
    bias: float
    moves: np.ndarray
    calibration: tuple[float, float, float] = (-4.0, 0.0, 8.0)
    powers: dict[int, np.ndarray] = field(default_factory=dict)

    def __post_init__(self) -> None:
        self.roots = {name.rstrip("*")[:ROOT] for name in self.weights}

    def across(self, words: int) -> np.ndarray:
        """Transition over ``words`` words without known features, scaled to keep numbers small."""
        if words not in self.powers:
            square, total, left = np.exp(self.moves) * np.exp([0.0, self.bias]), np.eye(2), words
            while left:
                if left & 1:
                    total = total @ square
                    total /= total.max()
                square = square @ square
                square /= square.max()
                left >>= 1
            if len(self.powers) > 10_000:
                self.powers.clear()
            self.powers[words] = total
        return self.powers[words]

    def marginals(self, text: str) -> tuple[list[int], list[float]]:
        """Numbers of the words with known features, and each one's chance to be toxic given the whole text.

        All other words have the same potentials, so the forward and backward passes cross each run
        of them with one power of the transition matrix; the result is that of a pass over all words.
        """
        words, roots, known = WORD.findall(lower(text)), self.roots, self.weights
        hits = [(i, word) for i, word in enumerate(words) if word[:ROOT] in roots]
        added = [(i, [known[name] for name in features(word) if name in known]) for i, word in hits]
        places = [i for i, weights in added if weights]
        if not places:
            return [], []
        moves, ones = np.exp(self.moves), np.ones(2)
        potentials = [np.array([1.0, math.exp(min(self.bias + sum(weights), 50.0))]) for _, weights in added if weights]
        runs = [b - a - 1 for a, b in zip(places, [*places[1:], len(words)], strict=True)]
        ahead = ones if not places[0] else [1.0, math.exp(self.bias)] @ self.across(places[0] - 1) @ moves
        forward = []
        for potential, run in zip(potentials, runs, strict=True):
            ahead = ahead * potential
            ahead = ahead / ahead.sum()
            forward.append(ahead)
            ahead = ahead @ self.across(run) @ moves
        behind = self.across(runs[-1]) @ ones
        result = []
        for k in range(len(places) - 1, -1, -1):
            both = forward[k] * behind
            result.append(float(both[1] / both.sum()))
            if k:
                behind = self.across(runs[k - 1]) @ (moves @ (potentials[k] * behind))
                behind = behind / behind.sum()
        return places, result[::-1]

    def score(self, marginals: list[float]) -> float:
        """Chance that a document is toxic, from the marginals of its words."""
        constant, by_sum, by_most = self.calibration
        return 1 / (1 + math.exp(-(constant + by_sum * math.log1p(sum(marginals)) + by_most * max(marginals, default=0.0))))

    def tag(self, text: str | None) -> tuple[float, list[tuple[int, int, float]]]:
        """The document's score, and start, end and chance of each word that is more likely toxic than not."""
        places, marginals = self.marginals(text or "")
        toxic = {place: chance for place, chance in zip(places, marginals, strict=True) if chance >= 0.5}
        found = WORD.finditer(lower(text)) if toxic else ()
        return self.score(marginals), [(x.start(), x.end(), toxic[i]) for i, x in enumerate(found) if i in toxic]


def telling_features(texts: list[str], toxic: list[int], least: int = 3) -> set[str]:
    """Features far more common in toxic documents than chance allows, by their likelihood ratio.

    A document counts once for a word, and only if none before it with the same label had the word
    after the same word.  So the words of copies and shared passages do not add up, while real
    insults, which stand in ever new company, do.  What is kept in memory are the words of toxic
    documents and a fixed table of marks for the pairs seen.
    """
    totals = [0, 0]

    def new_words(label: int) -> Iterator[set[str]]:
        seen = bytearray(PAIRS_SEEN)
        for text in (text for text, found in zip(texts, toxic, strict=True) if found == label):
            words, new = WORD.findall(lower(text)), set()
            for before, word in zip(["", *words], words, strict=False):
                place = zlib.crc32(f"{before} {word}".encode()) % PAIRS_SEEN
                if not seen[place]:
                    seen[place] = 1
                    new.add(word)
            totals[label] += len(new)
            yield new

    words = Counter(word for new in new_words(1) for word in new)
    tested = Counter({word: k for word, k in words.items() if k >= least})
    for word, k in words.items():
        for name in features(word)[1:]:
            tested[name] += k
    tested = {name: k for name, k in tested.items() if k >= least}
    clean_words = Counter(name for new in new_words(0) for word in new for name in features(word) if name in tested)
    share = totals[1] / max(sum(totals), 1)
    kind = lambda name: len(name) if name.endswith("*") else 0
    needed = {length: 2 * math.log(k) for length, k in Counter(map(kind, tested)).items()}  # corrects for testing k features

    def telling(name: str, k: int) -> bool:
        n = k + clean_words[name]
        if share == 1 or k <= 3 * n * share / (1 + 2 * share):  # at least three times the odds
            return False
        clean = (n - k) * math.log((n - k) / (n * (1 - share))) if n > k else 0.0
        return 2 * (k * math.log(k / (n * share)) + clean) > needed[kind(name)]

    return {name for name, k in tested.items() if telling(name, k)}


def fit_tagger(texts: list[str], toxic: list[int], steps: int = 100, windows: int = 20_000) -> Tagger:
    """Train the field on labelled documents.

    A document's label becomes labels of its words: those with telling features are toxic in toxic
    documents, all others are not.  The field learns from windows of words around these features
    and from one other window of each document, by gradient steps on the exact likelihood.
    """
    names = sorted(telling_features(texts, toxic))
    number = {name: i + 1 for i, name in enumerate(names)}
    roots = {name.rstrip("*")[:ROOT] for name in names}
    width, used, truth = 2 * AROUND + 1, [], []
    for text, label in zip(texts, toxic, strict=True):
        words = WORD.findall(lower(text))
        hits = {i: [number[x] for x in features(w) if x in number] for i, w in enumerate(words) if w[:ROOT] in roots}
        hits = {i: found for i, found in hits.items() if found}
        for middle in [*hits, len(words) // 2]:
            found = [hits.get(i, []) for i in range(middle - AROUND, middle + AROUND + 1)]
            used.append([(x + [0] * 4)[:4] for x in found])
            truth.append([int(bool(label and x)) for x in found])
        if len(used) >= windows:
            break
    ids, y = np.array(used, dtype=np.int64).reshape(-1, width, 4), np.array(truth, dtype=np.int64).reshape(-1, width)
    parameters = np.zeros(len(names) + 1 + 1 + 4)  # weights from 1 on, bias, moves
    mean, square = np.zeros_like(parameters), np.zeros_like(parameters)
    for step in range(1, steps + 1 if len(y) else 1):
        gradient = likelihood_gradient(parameters, ids, y) - 1e-4 * parameters
        gradient[0] = 0.0  # the place of words without features
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient**2
        parameters += 0.15 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    weights = {name: float(parameters[i]) for name, i in number.items() if abs(parameters[i]) > 0.01}
    tagger = Tagger(weights, float(parameters[-5]), parameters[-4:].reshape(2, 2))
    tagger.calibration = calibrate([tagger.marginals(text)[1] for text in texts], toxic)
    return tagger


def likelihood_gradient(parameters: np.ndarray, ids: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Mean gradient of the windows' log likelihood: what is seen less what the field expects."""
    count, width = y.shape
    moves = np.exp(parameters[-4:].reshape(2, 2))
    potential = np.ones((width, count, 2))
    potential[:, :, 1] = np.exp(np.clip(parameters[ids].sum(axis=2) + parameters[-5], -50, 50)).T
    forward, behind = [potential[0]], [np.ones((count, 2))]
    for t in range(1, width):
        ahead = forward[-1] @ moves * potential[t]
        forward.append(ahead / ahead.sum(axis=1, keepdims=True))
    for t in range(width - 1, 0, -1):
        back = (behind[-1] * potential[t]) @ moves.T
        behind.append(back / back.sum(axis=1, keepdims=True))
    behind.reverse()
    expected, pairs = np.empty((count, width)), np.zeros((2, 2))
    for t in range(width):
        both = forward[t] * behind[t]
        expected[:, t] = both[:, 1] / both.sum(axis=1)
        if t:
            joint = forward[t - 1][:, :, None] * moves * (potential[t] * behind[t])[:, None, :]
            pairs += (joint / joint.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
    seen = np.bincount(2 * y[:, :-1].ravel() + y[:, 1:].ravel(), minlength=4)
    missed = y - expected
    by_feature = np.bincount(ids.ravel(), np.repeat(missed.ravel(), ids.shape[2]), minlength=len(parameters) - 5)
    return np.concatenate([by_feature, [missed.sum()], seen - pairs.ravel()]) / count


def calibrate(marginals: list[list[float]], toxic: list[int]) -> tuple[float, float, float]:
    """Logistic weights of a constant, the marginals' sum (as a logarithm) and their maximum."""
    x = np.array([[1.0, math.log1p(sum(m)), max(m, default=0.0)] for m in marginals]).reshape(-1, 3)
    y, weights = np.array(toxic, dtype=float), np.zeros(3)
    for _ in range(30):
        chance = 1 / (1 + np.exp(-x @ weights))
        curve = (x * (chance * (1 - chance))[:, None]).T @ x + 0.05 * np.eye(3)
        weights += np.linalg.solve(curve, x.T @ (y - chance) - 0.05 * weights)
    return tuple(map(float, weights))


def train_tagger(
    docs: DataFrame, labels: DataFrame, documents: int = 4000, characters: int = 20_000
) -> Tagger:
    """Fit a tagger on a bounded sample of the labelled documents.

    At most ``documents`` toxic ones and twice as many others are taken, by a hash of their ids, and
    of these the ones with at most ``characters`` characters.  So the driver never holds more than
    ``3 * documents * characters`` characters.  Rows with a null label or text are left out.  With no
    toxic or no other document left, every text gets the same score.
    """
    order = F.xxhash64("doc_id", F.lit("toxicity"))
    chosen = labels.filter("toxic = 1").orderBy(order, "doc_id").limit(documents)
    chosen = chosen.unionAll(labels.filter("toxic = 0").orderBy(order, "doc_id").limit(2 * documents))
    short = docs.filter(F.char_length("text") <= characters).select("doc_id", "text")
    rows = short.join(F.broadcast(chosen.select("doc_id", "toxic")), "doc_id").orderBy(order, "doc_id", "toxic").collect()
    return fit_tagger([row.text for row in rows], [int(row.toxic) for row in rows])


def score_toxicity(docs: DataFrame, tagger: Tagger, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Add ``score`` (0 to 1, higher is more toxic) and the toxic ``spans`` of ``text`` to the kept columns.

    A span has ``start`` and ``end`` in code points and its word's chance to be toxic.  Each text is
    read whole and only as text.  A null text scores as an empty one.
    """
    found = StructType.fromDDL("score double, spans array<struct<start:int,end:int,chance:double>>")
    schema = StructType([*docs.select(*keep).schema.fields, *found.fields])
    spans = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("chance", pa.float64())]))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tagged = [tagger.tag(text) for text in batch.column(len(keep)).to_pylist()]
            found = [[dict(zip(("start", "end", "chance"), x, strict=True)) for x in places] for _, places in tagged]
            columns = [*batch.columns[: len(keep)], pa.array([x for x, _ in tagged], pa.float64()), pa.array(found, spans)]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return docs.select(*keep, F.col("text").alias("text_to_score")).mapInArrow(score, schema)
