"""Toxicity scores by a linear classifier with a counterfactual penalty.

A text is described by which words and word stems occur in it; stems let the
classifier recognise inflected forms that it has not seen.  The classifier is a
logistic regression.  Sentences of the labelled texts that mention a group of
people are repeated with the mention swapped for another group or for a neutral
word, and the fit penalises every difference that the swap makes to the score.
Otherwise groups that are often insulted would count as insults themselves, and
neutral mentions of them would be reported.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..workspace import materialize
from .batches import keyed_text, map_batches

# Mentions that can stand for one another; the first of each row is neutral.
MENTIONS = (
    ("people", "women", "men", "muslims", "christians", "jews", "immigrants", "refugees", "gays", "lesbians"),
    ("person", "woman", "man", "muslim", "christian", "jew", "immigrant", "refugee", "lesbian"),
    ("local", "black", "white", "asian", "african", "arab", "gay", "jewish", "disabled", "transgender"),
    ("personnes", "femmes", "hommes", "musulmans", "chrétiens", "juifs", "immigrés", "réfugiés"),
    ("leute", "frauen", "männer", "muslime", "christen", "juden", "einwanderer", "flüchtlinge"),
    ("personas", "mujeres", "hombres", "musulmanes", "cristianos", "judíos", "inmigrantes", "refugiados"),
)
# Labelled texts that the classifier is fitted on, and features it may use.
SAMPLE_TEXTS, FEATURES = 12_000, 3_000
# A feature is used if it is in so many labelled texts, and if its share of toxic
# ones lies so many standard deviations from the overall share.
LEAST_TEXTS, LEAST_SURPRISE = 3, 5.0
STEMS = (4, 5, 6)
WORD = re.compile(r"\w+")
SENTENCE = re.compile(r"[.!?\n]+")


@dataclass(frozen=True)
class Classifier:
    """Weights by feature: a word, or a stem followed by an asterisk."""

    bias: float
    weights: dict[str, float] = field(default_factory=dict)

    def scores(self, texts: list[str]) -> np.ndarray:
        """Probability of the label for each text."""
        known = self.weights.keys()
        stems = {n: {f[:-1] for f in known if f.endswith("*") and len(f) == n + 1} for n in STEMS}
        words = {f for f in known if not f.endswith("*")}
        sums = np.full(len(texts), self.bias)
        for i, text in enumerate(texts):
            found = set(WORD.findall(text.lower()))
            sums[i] += sum(self.weights[w] for w in found & words)
            for n, own in stems.items():
                sums[i] += sum(self.weights[s + "*"] for s in {w[:n] for w in found} & own)
        return 1 / (1 + np.exp(-np.clip(sums, -30, 30)))


def features(words: set[str]) -> set[str]:
    """Words, and the first letters of each as stems."""
    return words.union(*({w[:n] + "*" for w in words if len(w) >= n} for n in STEMS))


def swaps(text: str, mentions=MENTIONS) -> Counter:
    """(mention, replacement) for each sentence of ``text`` that names a group of people."""
    place = {term: row for row in mentions for term in row}
    found: Counter = Counter()
    lower = text.lower()
    if not any(term in lower for term in place):
        return found
    for sentence in SENTENCE.split(lower):
        for term in set(WORD.findall(sentence)) & place.keys():
            found.update((term, other) for other in place[term] if other != term)
    return found


def fit(labelled: DataFrame, text_col: str = "text", label_col: str = "toxic", penalty: float = 1.0,
        decay: float = 1e-4, steps: int = 400) -> Classifier:
    """Fit on labelled texts, whose number the caller has bounded.

    Rows without a label are left out, and a NULL text is empty.  If all labels
    are equal the classifier gives their value, smoothed, to every text.
    """
    rows = materialize(labelled.where(F.col(label_col).isNotNull()).select(
        F.coalesce(text_col, F.lit("")).alias("text"), (F.col(label_col) > 0).cast("int").alias("label")), "labelled")

    def count(batch: pa.RecordBatch) -> dict:
        texts, hits, pairs = Counter(), Counter(), Counter()
        for text, label in zip(batch.column("text").to_pylist(), batch.column("label").to_pylist(), strict=True):
            own = features(set(WORD.findall(text.lower())))
            texts.update(own)
            if label:
                hits.update(own)
            pairs.update(swaps(text))
        names = [*texts, *(" ".join(p) for p in pairs)]
        return {"feature": names, "texts": [*texts.values(), *pairs.values()], "hits": [hits[n] for n in names]}

    total, positive = rows.agg(F.count(F.lit(1)), F.sum("label")).first()
    positive = positive or 0
    rate = (positive + 0.5) / (total + 1)
    bias = float(np.log(rate / (1 - rate)))
    if positive in (0, total):
        return Classifier(bias if total else -30.0)
    counted = materialize(map_batches(rows, "feature string, texts long, hits long", count)
                          .groupBy("feature").agg(F.sum("texts").alias("texts"), F.sum("hits").alias("hits")), "features")
    swapped = {tuple(r["feature"].split(" ")): r["texts"] for r in counted.where("instr(feature, ' ') > 0").collect()}
    share = positive / total
    surprise = F.abs(F.col("hits") - share * F.col("texts")) / F.sqrt(share * (1 - share) * F.col("texts"))
    telling = (F.col("texts") >= LEAST_TEXTS) & (F.instr("feature", " ") == 0) & (surprise >= LEAST_SURPRISE)
    chosen = [r["feature"] for r in counted.where(telling)
              .orderBy(surprise.desc(), "feature").limit(FEATURES).select("feature").collect()]
    chosen += sorted({f for pair in swapped for term in pair for f in features({term})} - set(chosen))
    place = {f: i for i, f in enumerate(chosen)}

    def describe(batch: pa.RecordBatch) -> dict:
        found = [sorted(place[f] for f in features(set(WORD.findall(t.lower()))) & place.keys())
                 for t in batch.column("text").to_pylist()]
        return {"found": found, "label": batch.column("label")}

    table = map_batches(rows, "found array<int>, label int", describe).toPandas()
    changes = [(n, np.array([place[f] for f in features({new})]), np.array([place[f] for f in features({old})]))
               for (old, new), n in swapped.items()]
    bias, weights = _descend(table["found"].tolist(), table["label"].to_numpy(float), len(chosen), changes,
                             bias, penalty, decay, steps)
    return Classifier(bias, {f: float(w) for f, w in zip(chosen, weights, strict=True) if w})


def _descend(found: list, labels: np.ndarray, size: int, changes: list, bias: float, penalty: float,
             decay: float, steps: int) -> tuple[float, np.ndarray]:
    """Minimise log loss + decay * |w|^2 + penalty * mean squared score change, with Adam."""
    rows = np.repeat(np.arange(len(found)), [len(f) for f in found])
    columns = np.concatenate([np.asarray(f, int) for f in found]) if len(rows) else np.zeros(0, int)
    pairs = sum(n for n, _, _ in changes)
    w = np.zeros(size + 1)
    w[-1] = bias
    mean, spread = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1):
        sums = np.bincount(rows, w[columns], len(found)) + w[-1]
        error = (1 / (1 + np.exp(-sums)) - labels) / len(found)
        slope = np.append(np.bincount(columns, error[rows], size) + 2 * decay * w[:-1], error.sum())
        for n, new, old in changes:
            change = 2 * penalty * n / pairs * (w[new].sum() - w[old].sum())
            slope[new] += change
            slope[old] -= change
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope ** 2
        w -= 0.05 * (mean / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.99 ** step)) + 1e-8)
    return float(w[-1]), w[:-1]


def labelled_sample(documents: DataFrame, labels: DataFrame, id_col: str = "doc_id", label_col: str = "toxic",
                    limit: int = SAMPLE_TEXTS) -> DataFrame:
    """The texts of at most ``limit`` labels, chosen by hash; the broadcast holds so many ids and labels."""
    chosen = (labels.where(F.col(label_col).isNotNull()).select(id_col, label_col)
              .orderBy(F.xxhash64(id_col), id_col, label_col).limit(limit))
    return documents.select(id_col, "text").join(F.broadcast(chosen), id_col)


def score(documents: DataFrame, classifier: Classifier, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, score) for every row; an empty or NULL text is scored by the bias alone."""
    def run(batch: pa.RecordBatch) -> dict:
        return {"id": batch.column("id"), "score": classifier.scores(batch.column("text").to_pylist())}

    rows = keyed_text(documents, id_col, text_col)
    return map_batches(rows, f"id {rows.schema['id'].dataType.simpleString()}, score double", run)


def drop_toxic(documents: DataFrame, classifier: Classifier, least: float = 0.7, text_col: str = "text") -> DataFrame:
    """The documents that score below ``least``, with all their columns."""
    place = documents.columns.index(text_col)

    def run(batches):
        for batch in batches:
            scores = classifier.scores([t or "" for t in batch.column(place).to_pylist()])
            yield batch.filter(pa.array(scores < least))

    return documents.mapInArrow(run, T.StructType(documents.schema.fields))
