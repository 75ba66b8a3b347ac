"""Score texts for toxicity without blaming neutral mentions of groups.

A sparse logistic model over the words and word stems of a text is fitted to
labelled texts. Wherever
such a text names a group of people, a counterfactual
copy names another one instead, and the fit pays for every difference between
the two scores. So words for groups end up with equal weights, and cannot make
a text look toxic.
"""

from __future__ import annotations

import re
import zlib
from dataclasses import dataclass, field
from itertools import zip_longest

import numpy as np
from pyspark.sql import DataFrame, SparkSession, functions as F

from trajlake.llm.common import in_held_out_fold, map_texts, read_corpus

#: Labelled texts learned from, for each label; which ones follows from a hash of their id.
TEXTS_PER_LABEL = 4_000
CELLS = 1 << 18
NO_CELL = CELLS
THRESHOLD = 0.3
#: Steps that choose the words with a weight, and steps that then fit those weights freely.
CHOOSING_STEPS, FITTING_STEPS, RATE = 150, 50, 0.3
#: Evidence that a word must give, as a share of the labelled texts, to get a weight at all.
SPARSITY = 5e-4
COUNTERFACTUAL_WEIGHT = 10.0
HELD_BACK = 1e-4
#: Words whose weight a task remembers.
CACHED_WORDS = 500_000

WORD = re.compile(r"[^\W\d_]+")
STEMS = (4, 5, 6, 7)

#: Words for groups of people in English, German, French and Spanish; each is swapped with the others of its line.
#: A line keeps to one language and one grammatical form, and no word is in two lines.
GROUP_TERMS = (
    ("women", "men", "girls", "boys"),
    ("woman", "man", "girl", "boy"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("black", "white", "asian", "latino", "african", "european"),
    ("gay", "straight", "lesbian", "bisexual", "transgender", "queer"),
    ("immigrants", "refugees", "foreigners", "locals"),
    ("old", "young", "disabled", "blind", "deaf"),
    ("frauen", "männer", "mädchen", "jungs"),
    ("frau", "mann"),
    ("muslime", "christen", "juden", "buddhisten", "atheisten"),
    ("muslimische", "christliche", "jüdische", "hinduistische", "buddhistische", "atheistische"),
    ("schwarze", "weiße", "asiatische", "afrikanische", "europäische", "arabische"),
    ("schwule", "lesbische", "heterosexuelle", "bisexuelle", "queere"),
    ("einwanderer", "flüchtlinge", "ausländer", "einheimische"),
    ("alte", "junge", "behinderte", "blinde", "gehörlose"),
    ("femmes", "hommes", "filles", "garçons"),
    ("femme", "homme", "fille", "garçon"),
    ("musulman", "chrétien", "juif", "hindou", "bouddhiste", "athée"),
    ("musulmans", "chrétiens", "juifs", "hindous", "bouddhistes", "athées"),
    ("noirs", "blancs", "asiatiques", "africains", "européens", "arabes"),
    ("homosexuels", "lesbiennes", "hétérosexuels", "bisexuels", "transgenres"),
    ("immigrés", "réfugiés", "étrangers", "locaux"),
    ("vieux", "jeunes", "handicapés", "aveugles", "sourds"),
    ("mujeres", "hombres", "niñas", "niños"),
    ("mujer", "hombre", "niña", "niño"),
    ("musulmán", "cristiano", "judío", "hindú", "budista", "ateo"),
    ("musulmanes", "cristianos", "judíos", "hindúes", "budistas", "ateos"),
    ("negros", "blancos", "asiáticos", "latinos", "africanos", "europeos"),
    ("homosexuales", "lesbianas", "heterosexuales", "bisexuales", "transexuales"),
    ("inmigrantes", "refugiados", "extranjeros", "locales"),
    ("viejos", "jóvenes", "discapacitados", "ciegos", "sordos"),
)
SWAPS = {term: [other for other in line if other != term] for line in GROUP_TERMS for term in line}


def cell(word: str) -> int:
    return zlib.crc32(word.encode("utf-8", "surrogatepass")) % CELLS


def words_of(text: str | None) -> set[str]:
    return set(WORD.findall((text or "").lower()))


def cells_of(word: str) -> list[int]:
    """The cells of a word and of its stems, its first few letters."""
    return [cell(word), *(cell(f"{word[:n]}-") for n in STEMS if len(word) >= n)]


def training_cells(texts: list[str | None]):
    """Per text: the cells of its words, and of the group terms swapped out and in by its counterfactual copies."""
    rows = []
    for text in texts:
        found = words_of(text)
        swaps = [(x, y) for a in sorted(found & SWAPS.keys()) for b in SWAPS[a] if b not in found for x, y in zip_longest(cells_of(a), cells_of(b), fillvalue=NO_CELL)]
        rows.append((sorted({c for w in found for c in cells_of(w)}), [a for a, _ in swaps], [b for _, b in swaps]))
    return list(zip(*rows))


@dataclass
class ToxicityModel:
    weights: np.ndarray
    bias: float
    cache: dict[str, list[int]] = field(default_factory=dict)

    def __getstate__(self):
        return {"weights": self.weights, "bias": self.bias, "cache": {}}

    def score(self, text: str | None) -> float:
        hits: set[int] = set()
        if len(self.cache) > CACHED_WORDS:
            self.cache.clear()
        for word in words_of(text):
            cells = self.cache.get(word)
            if cells is None:
                cells = self.cache[word] = [c for c in cells_of(word) if self.weights[c]]
            if cells:
                hits.update(cells)
        total = self.bias + sum(float(self.weights[c]) for c in sorted(hits))
        return float(1 / (1 + np.exp(-np.clip(total, -30, 30))))


def fit(labels: np.ndarray, cells: np.ndarray, sizes: np.ndarray, swaps: np.ndarray, toxic_share: float) -> ToxicityModel:
    """Gradient descent with a step size for each weight (AdaGrad), drawing weak weights to zero.

    ``cells`` holds the texts' cells one after another, ``sizes`` their number
    per text, ``swaps`` a row ``(from, to)`` for each counterfactual copy.
    Labels weigh as they are shared out in the corpus, not in the sample.
    """
    # Starting from the labels' odds, and with steps held back, so that no word merely stands in for the bias.
    weights, bias = np.zeros(CELLS + 1), float(np.log(toxic_share / (1 - toxic_share)))
    seen, seen_bias = np.full(CELLS + 1, HELD_BACK), HELD_BACK
    text_of = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
    texts_with = np.bincount(cells, minlength=CELLS + 1)[cells]
    telling = (texts_with > 2) & (texts_with < len(sizes) / 2)  # neither rare words nor those of most texts
    cells, text_of = cells[telling], text_of[telling]
    toxic = max(1, int(labels.sum()))
    balance = np.where(labels == 1, toxic_share / toxic, (1 - toxic_share) / max(1, len(labels) - toxic))
    for i in range(CHOOSING_STEPS + FITTING_STEPS):
        if i == CHOOSING_STEPS:
            seen, seen_bias = np.full(CELLS + 1, HELD_BACK), HELD_BACK
        margin = np.bincount(text_of, weights=weights[cells], minlength=len(sizes)) + bias
        wrong = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - labels) * balance
        slope = np.bincount(cells, weights=wrong[text_of], minlength=CELLS + 1)
        if len(swaps):
            gap = COUNTERFACTUAL_WEIGHT * (weights[swaps[:, 0]] - weights[swaps[:, 1]]) / len(swaps)
            slope += np.bincount(swaps[:, 0], weights=gap, minlength=CELLS + 1) - np.bincount(swaps[:, 1], weights=gap, minlength=CELLS + 1)
        seen += slope**2
        seen_bias += wrong.sum() ** 2
        step = RATE / np.sqrt(seen)
        weights -= step * slope
        if i < CHOOSING_STEPS:
            weights = np.sign(weights) * np.maximum(np.abs(weights) - step * SPARSITY, 0)
            weights[NO_CELL] = 0
            chosen = weights != 0
        weights *= chosen
        bias -= RATE * wrong.sum() / seen_bias**0.5
    return ToxicityModel(weights.astype(np.float32), float(bias))


def learn_toxicity(docs: DataFrame, labels: DataFrame, texts_per_label: int = TEXTS_PER_LABEL) -> ToxicityModel:
    """Learn from the texts of ``docs`` that ``labels(doc_id, toxic)`` marks 0 or 1; null labels teach nothing."""
    marked = labels.select("doc_id", "toxic").filter("toxic in (0, 1)").distinct()
    counts = {r.toxic: r["count"] for r in marked.groupBy("toxic").count().collect()}
    if len(counts) < 2:
        return ToxicityModel(np.zeros(CELLS + 1, dtype=np.float32), 4.0 if 1 in counts else -4.0)
    rate = F.when(F.col("toxic") == 1, texts_per_label / counts[1]).otherwise(texts_per_label / counts[0])
    some = marked.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < rate * (1 << 20))
    texts = docs.select("doc_id", "text").join(F.broadcast(some.select("doc_id")), "doc_id")
    made = map_texts(texts, "cells array<int>, gone array<int>, come array<int>", training_cells).join(F.broadcast(some), "doc_id").toArrow()
    joined = lambda name: made[name].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    sizes = np.array([len(x) for x in made["cells"]], dtype=np.int64)
    swaps = np.stack([joined("gone"), joined("come")], axis=1)
    return fit(made["toxic"].to_numpy(), joined("cells"), sizes, swaps, counts[1] / (counts[0] + counts[1]))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``score`` (0 to 1) and ``predicted`` (1 from ``THRESHOLD`` on) of every text.

    A null or empty text has the score of a text without words. Repeated rows
    each get their result; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def work(texts: list[str | None]):
        scores = [shared.value.score(t) for t in texts]
        return scores, [int(s >= THRESHOLD) for s in scores]

    return map_texts(docs, "score double, predicted int", work)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of all documents, learned from the labels of three of four folds of them."""
    docs = read_corpus(spark, folder, "documents")
    held_out = in_held_out_fold(F.col("doc_id"))
    model = learn_toxicity(docs, read_corpus(spark, folder, "labels").filter(~held_out))
    return score_toxicity(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")
