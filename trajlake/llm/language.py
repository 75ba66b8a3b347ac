"""Label the languages of texts, word by word.

A word's letters are scored by how common each is between its two neighbours in
each language, as counted in labelled texts. The word's script first rules out
the languages that do not use it. A Viterbi search with a penalty for each
switch then labels the words, so a text that changes its language falls into
spans, while single odd words do not count.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F

from trajlake.llm.common import in_held_out_fold, map_texts, read_corpus
from trajlake.session import ship_package

#: Labelled texts learned from, for each language; which ones follows from a hash of their id.
TEXTS_PER_LANGUAGE = 5_000
#: A word's path is kept in two bytes per language.
MAX_LANGUAGES = 1 << 16
SWITCH_PENALTY = 12.0
#: The most that one word may speak against a language.
WORD_LIMIT = 6.0
#: Bytes looked at together, which bounds memory for long texts.
BLOCK = 1 << 20
UNKNOWN = "und"
#: A document's language counts as told from this score on.
MIN_SCORE = 0.3

CLASSES = 64
LETTER = np.zeros(256, dtype=np.uint8)
LETTER[ord("a") : ord("z") + 1] = np.arange(1, 27)
LETTER[0x80:] = 27 + np.arange(128) % 37

#: The first byte of a letter in UTF-8, and the script that it begins; the rest is Latin.
SCRIPTS = {
    "greek": (0xCD, 0xCF), "cyrillic": (0xD0, 0xD4), "hebrew": (0xD6, 0xD7), "arabic": (0xD8, 0xDD),
    "south_asian": (0xE0, 0xE1), "kana": (0xE3, 0xE3), "han": (0xE4, 0xE9), "hangul": (0xEA, 0xED),
}
SCRIPT = np.zeros(256, dtype=np.int64)
for number, (first, last) in enumerate(SCRIPTS.values(), 1):
    SCRIPT[first : last + 1] = number


def letter_cells(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For lower-cased bytes that begin and end with a separator: each letter's place, cell and word number."""
    classes = LETTER[data].astype(np.int32)
    at = np.flatnonzero(classes)
    cells = (classes[at - 1] * CLASSES + classes[at]) * CLASSES + classes[at + 1]
    return at, cells, np.cumsum(classes[at - 1] == 0) - 1


def blocks(text: str) -> Iterator[np.ndarray]:
    """The text's bytes in pieces that end between words where there is a space to end at."""
    data = text.lower().encode("utf-8", "surrogatepass")
    at = 0
    while at < len(data):
        end = len(data) if at + BLOCK >= len(data) else data.rfind(b" ", at, at + BLOCK) + 1 or at + BLOCK
        yield np.frombuffer(b" " + data[at:end] + b" ", dtype=np.uint8)
        at = end


@dataclass
class LanguageModel:
    languages: list[str]
    letters: np.ndarray  # log-likelihood by language and cell
    scripts: np.ndarray  # True where a language uses a script

    def word_scores(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Per word: a score for each language, the best one 0, and its number of bytes."""
        scores, sizes = [], []
        for data in blocks(text):
            at, cells, word = letter_cells(data)
            if not len(at):
                continue
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            score = np.stack([np.add.reduceat(own[cells], starts) for own in self.letters], axis=1)
            script = SCRIPT[data[at]]
            if script.any():
                fits = self.scripts[np.maximum.reduceat(script, starts)]
                # A word in a script that no language uses speaks for none.
                score = np.where(fits, score, np.where(fits.any(axis=1, keepdims=True), -1e9, 0))
            scores.append(np.maximum(score - score.max(axis=1, keepdims=True), -WORD_LIMIT))
            sizes.append(np.diff(starts, append=len(at)))
        if not scores:
            return np.zeros((0, len(self.languages)), dtype=np.float32), np.zeros(0, dtype=np.int64)
        return np.concatenate(scores), np.concatenate(sizes)

    def label(self, scores: np.ndarray) -> np.ndarray:
        """The language number of each word on the best path."""
        best = int(scores.sum(axis=0).argmax())
        gain = np.cumsum(scores - scores[:, [best]], axis=0, dtype=np.float64)
        lowest = np.minimum(np.minimum.accumulate(gain, axis=0), 0)
        if (gain - lowest).max() <= SWITCH_PENALTY / 2:  # no stretch gains enough to pay for a switch
            return np.full(len(scores), best)
        total, came = [0.0] * scores.shape[1], array("H")  # 'came': where each word's best paths came from
        for row in scores.tolist():
            top = max(total)
            switched, from_top = top - SWITCH_PENALTY, total.index(top)
            came.extend([i if t >= switched else from_top for i, t in enumerate(total)])
            total = [(t if t >= switched else switched) + s for t, s in zip(total, row)]
        state = total.index(max(total))
        path = np.empty(len(scores), dtype=np.int64)
        for i in range(len(scores) - 1, -1, -1):
            path[i] = state
            state = came[i * len(total) + state]
        return path

    def predict(self, text: str | None) -> tuple[str, float, str]:
        """The language of most letters, how sure it is, and spans ``language:first:end`` in words."""
        if not self.languages or not text or not (text.isascii() or any(map(str.isalpha, text))):
            return UNKNOWN, 0.0, ""
        scores, sizes = self.word_scores(text)
        if not len(scores):
            return UNKNOWN, 0.0, ""
        path = self.label(scores)
        found = int(np.bincount(path, weights=sizes, minlength=len(self.languages)).argmax())
        cuts = np.flatnonzero(np.diff(path, prepend=-1, append=-1))
        spans = ",".join(f"{self.languages[path[a]]}:{a}:{b}" for a, b in zip(cuts, cuts[1:]))
        own = scores[path == found].sum(axis=0, dtype=np.float64)
        return self.languages[found], float(1 / np.exp(own - own[found]).clip(max=1e300).sum()), spans


def count_letters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum a partition's labelled texts up to ``language, cell, n``; scripts take negative cells."""
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        for language, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            own = counts.setdefault(language, np.zeros(CLASSES**3 + len(SCRIPTS) + 1, dtype=np.int64))
            for data in blocks(text):
                at, cells, _ = letter_cells(data)
                own[: CLASSES**3] += np.bincount(cells, minlength=CLASSES**3)
                own[CLASSES**3 :] += np.bincount(SCRIPT[data[at]], minlength=len(SCRIPTS) + 1)
    for language, own in counts.items():
        cells = np.flatnonzero(own)
        yield pa.RecordBatch.from_arrays([pa.array([language] * len(cells)), pa.array(cells), pa.array(own[cells])], ["language", "cell", "n"])


def learn_languages(labelled: DataFrame, texts_per_language: int = TEXTS_PER_LANGUAGE) -> LanguageModel:
    """Learn from rows ``doc_id, lang, text``; rows with a null label or text teach nothing."""
    ship_package(labelled.sparkSession)
    rows = labelled.select("doc_id", "lang", "text").filter("lang is not null and text is not null")
    share = F.least(F.lit(1.0), texts_per_language / F.count(F.lit(1)))
    shares = {r.lang: r.share for r in rows.groupBy("lang").agg(share.alias("share")).collect()}
    if len(shares) > MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} languages")
    if not shares:
        return LanguageModel([], np.zeros((0, CLASSES**3)), np.zeros((len(SCRIPTS) + 1, 0), dtype=bool))
    rate = F.create_map(*[F.lit(x) for pair in shares.items() for x in pair])[F.col("lang")]
    some = rows.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < rate * (1 << 20)).select("lang", "text")
    summed = some.mapInArrow(count_letters, "language string, cell long, n long").groupBy("language", "cell").agg(F.sum("n").alias("n")).toArrow()
    languages = sorted(set(summed["language"].to_pylist()))
    counts = np.zeros((CLASSES**3 + len(SCRIPTS) + 1, len(languages)))
    column = np.array([languages.index(x) for x in summed["language"].to_pylist()], dtype=np.int64)
    counts[summed["cell"].to_numpy(), column] = summed["n"].to_numpy()
    letters, scripts = counts[: CLASSES**3], counts[CLASSES**3 :]
    smooth = letters + 0.5 * letters.sum(axis=1, keepdims=True) / max(1.0, letters.sum()) + 0.01
    return LanguageModel(languages, np.log(smooth / smooth.sum(axis=0)).T.astype(np.float32, order="C"), scripts > 0.01 * scripts.sum(axis=0))


def label_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``lang_pred``, ``score`` (0 to 1) and ``spans`` of every text.

    A null text or one without a letter is ``und`` with score 0, and so is every
    text if there was no labelled one to learn from. Repeated rows
    each get their result; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return map_texts(docs, "lang_pred string, score double, spans string", lambda texts: list(zip(*map(shared.value.predict, texts))))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of all documents, learned from three of four folds of them."""
    docs = read_corpus(spark, folder, "documents")
    held_out = in_held_out_fold(F.col("doc_id"))
    found = label_languages(docs, learn_languages(docs.filter(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "spans")


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents whose language can be told, which also becomes their ``lang`` where that was null.

    Those that go are null texts, texts without a letter, and texts of which the
    likeliest language has a score under ``MIN_SCORE``: their letters fit no
    language that the labelled documents taught, or fit many alike.
    """
    shared = spark.sparkContext.broadcast(learn_languages(docs))
    ship_package(spark)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.predict(t) for t in batch.column("text").to_pylist()]
            at = batch.schema.get_field_index("lang")
            lang = pc.coalesce(batch.column(at), pa.array([f[0] for f in found], batch.schema.field(at).type))
            told = pa.array([f[0] != UNKNOWN and f[1] >= MIN_SCORE for f in found], pa.bool_())
            yield batch.set_column(at, batch.schema.field(at), lang).filter(told)

    return docs.mapInArrow(run, docs.schema)
