"""Language identification in two steps: first the family, then the language within it.

Both steps use linear support vector machines that each separate one pair of classes, and the class
that wins most pairs is predicted. Close relatives thus get separators of their own, which distant
languages don't disturb. Texts are compared by the byte n-grams of their letters.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.functions import arrow_udf

from wardline.llm.common import label_sample

UNKNOWN = "und"
SIZE_BITS = 12
GRAMS = (2, 3, 4)
#: Training texts of each language; the models are fitted on this bounded sample.
TEXTS_PER_LANGUAGE = 300

#: Languages by family (ISO 639-1 codes). A language that isn't listed is a family of its own.
FAMILIES = {
    "germanic": "af da de en fy is lb nl no sv",
    "romance": "ca es fr gl it oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "baltic": "lt lv",
    "uralic": "et fi hu",
    "indic": "bn gu hi mr ne pa ur",
    "turkic": "az kk tr uz",
    "semitic": "ar he mt",
}

_FAMILY = {language: family for family, languages in FAMILIES.items() for language in languages.split()}
#: Bytes of letters in lower case; every other ASCII byte becomes a blank.
_FOLDED = np.array([b if b >= 128 or 97 <= b <= 122 else b + 32 if 65 <= b <= 90 else 32 for b in range(256)], np.uint32)


def features(text: str | None) -> np.ndarray | None:
    """Unit vector of the hashed n-gram counts of a whole text, or None if it has no letter."""
    if not text or not any(map(str.isalpha, text)):
        return None
    raw = np.frombuffer(b" " + text.encode() + b" ", np.uint8)
    counts = np.zeros(1 << SIZE_BITS)
    for at in range(0, len(raw) - 1, 1 << 20):
        part = _FOLDED[raw[at: at + (1 << 20) + max(GRAMS) - 1]]
        for width in GRAMS:
            many = min(1 << 20, len(part) - width + 1)
            if many > 0:
                code = np.full(many, width, np.uint32)
                for k in range(width):
                    code = code * np.uint32(257) + part[k: k + many]
                counts += np.bincount((code * np.uint32(2654435769)) >> np.uint32(32 - SIZE_BITS), minlength=len(counts))
    found = np.sqrt(counts)
    return (found / np.linalg.norm(found)).astype(np.float32)


def fit_separator(rows: np.ndarray, sign: np.ndarray, cost: float = 10.0, passes: int = 30) -> np.ndarray:
    """Weights of a linear SVM, the last one a constant, by coordinate descent on the dual problem."""
    rows = np.hstack([rows, np.ones((len(rows), 1), rows.dtype)])
    products = (rows @ rows.T) * np.outer(sign, sign)
    alpha, gradient = np.zeros(len(rows)), -np.ones(len(rows))
    order = np.random.default_rng(0)
    for _ in range(passes):
        for i in order.permutation(len(rows)):
            new = min(max(alpha[i] - gradient[i] / products[i, i], 0.0), cost)
            if new != alpha[i]:
                gradient += products[i] * (new - alpha[i])
                alpha[i] = new
    return (alpha * sign) @ rows


class Pairwise:
    """One linear separator for each pair of classes."""

    def __init__(self, rows: np.ndarray, labels: np.ndarray):
        self.classes = sorted(set(labels.tolist()))
        self.pairs = list(combinations(range(len(self.classes)), 2))
        weights = []
        for a, b in self.pairs:
            own = np.isin(labels, [self.classes[a], self.classes[b]])
            weights.append(fit_separator(rows[own], np.where(labels[own] == self.classes[a], 1.0, -1.0)))
        self.weights = np.array(weights).reshape(len(self.pairs), rows.shape[1] + 1)

    def predict(self, row: np.ndarray) -> tuple[str, float]:
        """The class that wins most pairs, ties broken by margin, and how surely it won its closest pair."""
        margins = self.weights[:, :-1] @ row + self.weights[:, -1]
        wins, total, least = (np.zeros(len(self.classes)) for _ in range(3))
        least += np.inf
        for (a, b), margin in zip(self.pairs, margins):
            wins[a if margin > 0 else b] += 1
            for one, own in ((a, margin), (b, -margin)):
                total[one] += own
                least[one] = min(least[one], own)
        best = max(range(len(self.classes)), key=lambda k: (wins[k], total[k]))
        return self.classes[best], float(1 / (1 + np.exp(-3 * least[best])))


class LanguageModel:
    """Family separators, and language separators within each family."""

    def __init__(self, rows: np.ndarray, languages: np.ndarray):
        families = np.array([_FAMILY.get(x.lower(), x) for x in languages])
        self.family = Pairwise(rows, families)
        self.within = {f: Pairwise(rows[families == f], languages[families == f]) for f in self.family.classes}

    def predict(self, text: str | None) -> tuple[str, float]:
        row = features(text)
        if row is None or not self.within:
            return UNKNOWN, 0.0
        family, sure = self.family.predict(row)
        language, surer = self.within[family].predict(row)
        return language, sure * surer


def fit(labelled: DataFrame, per_language: int = TEXTS_PER_LANGUAGE) -> LanguageModel:
    """A model from (lang, text) rows, fitted on at most ``per_language`` different texts of each language.

    Rows whose language is null, or whose text is null or has no letter, teach nothing. Without any
    other row, the model answers ``und``.
    """
    @arrow_udf("binary")
    def vector(texts: pa.Array) -> pa.Array:
        found = (features(t.as_py()) for t in texts)
        return pa.array([None if row is None else row.tobytes() for row in found], pa.binary())

    sample = label_sample(labelled, "lang", "text", per_language).select("label", vector("text").alias("row"))
    kept = sorted((row.label, bytes(row.row)) for row in sample.where("row is not null").collect())
    vectors = np.frombuffer(b"".join(row for _, row in kept), np.float32).reshape(len(kept), 1 << SIZE_BITS)
    return LanguageModel(vectors, np.array([label for label, _ in kept], object))


def identify(docs: DataFrame, model: LanguageModel, text: str = "text"):
    """Column with the predicted language of ``text``: a struct of ``lang_pred`` and ``score`` (0 to 1).

    The language is ``und`` and the score 0 where the text is null or has no letter.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @arrow_udf("lang_pred string, score double")
    def of(texts: pa.Array) -> pa.Array:
        found = [shared.value.predict(t.as_py()) for t in texts]
        return pa.StructArray.from_arrays(
            [pa.array([x for x, _ in found], pa.string()), pa.array([x for _, x in found], pa.float64())],
            ["lang_pred", "score"])

    return of(docs[text])


def predicted_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predicted language of every document, learnt from the two thirds that aren't held out."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    model = fit(docs.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), identify(docs, model).alias("found")).select(
        "doc_id", "held_out", "found.*")
