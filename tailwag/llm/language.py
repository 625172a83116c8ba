"""Language identification in two steps: the family first, then the languages within it."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LinearSVC
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tailwag.llm.rows import bound_batches
from tailwag.session import checkpoint_dir

#: Families of languages by ISO 639-1 code; any other language is a family of its own.
FAMILIES = {
    "germanic": "af da de en fo fy is lb nb nl nn no sv yi",
    "romance": "ca es fr gl it la oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "baltic": "lt lv",
    "celtic": "br cy ga gd",
    "uralic": "et fi hu",
    "turkic": "az kk ky tk tr tt ug uz",
    "indic": "as bn gu hi mr ne or pa si ur",
    "iranian": "fa ku ps tg",
    "dravidian": "kn ml ta te",
    "semitic": "am ar he mt",
    "malayic": "id jv ms su tl",
}
UNKNOWN = "und"
#: Holds for texts that have a letter.
LETTERS = r"text rlike r'\p{L}'"


def family(lang: str) -> str:
    return next((name for name, codes in FAMILIES.items() if lang.split("-")[0].lower() in codes.split()), lang)


def letter_profile(text: str, width: int) -> np.ndarray:
    """How often each hashed run of three bytes occurs in the whole text, as square roots of unit length."""
    b = np.frombuffer(text.lower().encode("utf-8", "surrogatepass"), np.uint8).astype(np.uint32)
    b = np.concatenate([[32], b, [32]]).astype(np.uint32)
    runs = (b[:-2] * np.uint32(0x9E3779B1)) ^ (b[1:-1] * np.uint32(0x85EBCA77)) ^ (b[2:] * np.uint32(0xC2B2AE3D))
    counts = np.sqrt(np.bincount((runs * np.uint32(0x27D4EB2F)) >> np.uint32(32 - width.bit_length() + 1), minlength=width))
    return (counts / np.linalg.norm(counts)).astype(np.float32)


def has_letter(text: str | None) -> bool:
    return bool(text) and any(map(str.isalpha, text))


class LanguageModel:
    """Separating planes between families, and between the languages of each family.

    ``planes`` holds (group, a, b, weights, intercept): within the group
    (None for the families), a positive margin speaks for b, else for a.  The planes
    pass through the origin, so that short texts lean to no side.
    """

    def __init__(self, langs: list[str], planes: list[tuple], width: int):
        self.langs, self.planes, self.width = langs, planes, width

    def _vote(self, group: str | None, names: list[str], margins: dict) -> tuple[np.ndarray, np.ndarray]:
        """The winner of each row's duels, and how sure its closest duel is (0 to 1)."""
        rows = len(next(iter(margins.values()))) if margins else 1
        wins, sure = np.zeros((rows, len(names))), np.ones((rows, len(names)))
        for i, j in combinations(range(len(names)), 2):
            for_j = 1 / (1 + np.exp(np.clip(-3 * margins[group, names[i], names[j]], -50, 50)))
            wins[:, i] += for_j <= 0.5
            wins[:, j] += for_j > 0.5
            sure[:, i], sure[:, j] = np.minimum(sure[:, i], 1 - for_j), np.minimum(sure[:, j], for_j)
        best = np.argmax(wins + sure / 2, axis=1)
        return best, sure[np.arange(rows), best]

    def predict(self, texts: list[str]) -> tuple[list[str], list[float]]:
        """The language of each text that has a letter, with a score from 0 to 1."""
        x = np.array([letter_profile(t, self.width) for t in texts])
        margins = {(g, a, b): x @ w + c for g, a, b, w, c in self.planes}
        families = sorted({family(l) for l in self.langs})
        top, sure = self._vote(None, families, margins)
        langs, scores = np.empty(len(x), object), np.zeros(len(x))
        for f, name in enumerate(families):
            within = [l for l in self.langs if family(l) == name]
            best, own = self._vote(name, within, margins)
            of = np.broadcast_to(top == f, len(x))
            langs[of] = np.array(within, object)[np.broadcast_to(best, len(x))][of]
            scores[of] = (sure * own * np.ones(len(x)))[of]
        return langs.tolist(), scores.tolist()


def train(labelled: DataFrame, per_language: int = 500, width: int = 2048) -> LanguageModel:
    """Fit the planes on the text and lang of ``labelled``, as linear support vector machines.

    At most about ``per_language`` different texts of each language are used,
    picked by a hash of the text; this bound keeps the profiles small.  Copies
    of a text count once, however many there are, so a language with fewer
    different texts is learnt from all of them.  Rows without a language or a
    letter are left out.  With no rows, nothing is learnt.
    """
    checkpoint_dir(labelled.sparkSession)
    bound_batches(labelled.sparkSession)
    known = labelled.where("lang is not null and lang != 'und'").where(LETTERS)
    sizes = dict(known.select("lang", F.xxhash64("text")).distinct().groupBy("lang").count().collect())
    pick = F.lit(False)
    for lang, n in sizes.items():
        pick |= (F.col("lang") == lang) & (F.pmod(F.xxhash64("text"), F.lit(n)) < per_language)

    @F.arrow_udf("array<double>")
    def profile(texts: pa.Array) -> pa.Array:
        return pa.array([letter_profile(t.as_py(), width).astype(float) if has_letter(t.as_py()) else None for t in texts],
                        pa.list_(pa.float64()))

    picked = known.where(pick).select("lang", "text").distinct()
    sample = picked.select("lang", profile.asNondeterministic()("text").alias("profile")).where("profile is not null").checkpoint()
    langs = sorted(r[0] for r in sample.select("lang").distinct().collect())
    families = sorted({family(l) for l in langs})
    duels = [(None, a, b, [l for l in langs if family(l) == a], [l for l in langs if family(l) == b])
             for a, b in combinations(families, 2)]
    duels += [(f, a, b, [a], [b]) for f in families for a, b in combinations([l for l in langs if family(l) == f], 2)]
    planes = []
    for group, a, b, left, right in duels:
        rows = sample.where(F.col("lang").isin(left + right)).select(
            F.col("lang").isin(right).cast("double").alias("label"), array_to_vector("profile").alias("features"))
        fit = LinearSVC(maxIter=10, regParam=0.001, standardization=False, fitIntercept=False).fit(rows)
        planes.append((group, a, b, fit.coefficients.toArray().astype(np.float32), float(fit.intercept)))
    return LanguageModel(langs, planes, width)


def language_of(text: Column, model: LanguageModel) -> Column:
    """struct(lang, score) of the whole text; ``und`` and 0 if it is null, has no letter or nothing was learnt.

    Declared non-deterministic, though it isn't: Spark would otherwise move a
    filter on the result below it and predict every text twice.
    """
    @F.arrow_udf("struct<lang: string, score: double>")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            langs, scores = [UNKNOWN] * len(texts), [0.0] * len(texts)
            for at in range(0, len(texts), 256):
                part = {i: t for i, t in enumerate(texts.slice(at, 256).to_pylist(), at) if has_letter(t)}
                if part and model.langs:
                    for i, lang, score in zip(part, *model.predict(list(part.values()))):
                        langs[i], scores[i] = lang, score
            yield pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])

    return predict.asNondeterministic()(text)
