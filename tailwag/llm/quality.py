"""Quality rules: counts of words, symbols and repeats, and bands of n-gram perplexity."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tailwag.llm.rows import ROW_KEY, bound_batches, row_key
from tailwag.session import checkpoint_dir

ORDER = 4
SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\v\f\r"


def grams(text: str, order: int = ORDER) -> np.ndarray:
    """Every run of ``order`` UTF-8 bytes in the text, each as one number."""
    b = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8).astype(np.uint32)
    codes = np.zeros(max(0, len(b) - order + 1), np.uint32)
    for i in range(order if len(codes) else 0):
        codes = (codes << np.uint32(8)) | b[i:len(codes) + i]
    return codes


def count_grams(docs: DataFrame) -> DataFrame:
    """How often each gram occurs in all texts: gram, n.  Tasks sum up what they have read before the shuffle."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams_, sums, waiting, size = np.empty(0, np.uint32), np.empty(0, np.int64), [], 0
        for batch in chain(batches, [None]):
            for text in batch["text"] if batch else []:
                waiting.append(grams(text.as_py() or ""))
                size += len(waiting[-1])
            if waiting and (size > 2_000_000 or not batch):
                new, n = np.unique(np.concatenate(waiting), return_counts=True)
                grams_, which = np.unique(np.concatenate([grams_, new]), return_inverse=True)
                sums = np.bincount(which, np.concatenate([sums, n]), len(grams_)).astype(np.int64)
                waiting, size = [], 0
            if len(grams_) > 4_000_000 or not batch:
                yield pa.RecordBatch.from_arrays([pa.array(grams_, pa.int64()), pa.array(sums)], names=["gram", "n"])
                grams_, sums = grams_[:0], sums[:0]

    return docs.select("text").mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))


def _hash(grams: np.ndarray) -> np.ndarray:
    """A hash that no two grams share: the factor is odd, so each product modulo 2^32 has one origin."""
    return grams * np.uint32(0x9E3779B1)


def _hash_column(gram: str) -> Column:
    """As :func:`_hash`; in two halves, since the whole product would not fit a long."""
    high, low = F.shiftright(gram, 16) * 0x9E3779B1, F.col(gram).bitwiseAND(F.lit(0xFFFF)) * 0x9E3779B1
    product = high.bitwiseAND(F.lit(0xFFFF)) * 0x10000 + low
    return product.bitwiseAND(F.lit(0xFFFFFFFF))


class GramModel:
    """Log-probabilities in arrays sorted by the hash of the gram, one set of arrays per order."""

    def __init__(self, levels: list[tuple[np.ndarray, np.ndarray, np.ndarray]]):
        """For each order from 1: hashes, log-probabilities of the grams, log-weights of what is shorter after them."""
        self.levels = levels

    @staticmethod
    def _find(hashes: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if not len(hashes):
            return np.zeros(len(wanted), np.float32), np.zeros(len(wanted), bool)
        at = np.minimum(np.searchsorted(hashes, wanted), len(hashes) - 1)
        return values[at], hashes[at] == wanted

    def log_probability(self, codes: np.ndarray, order: int = ORDER) -> np.ndarray:
        """Of the last byte of each gram, given the ``order`` - 1 bytes before it."""
        hashes, log_p, _ = self.levels[order - 1]
        value, seen = self._find(hashes, log_p, _hash(codes & np.uint32((1 << 8 * order) - 1)))
        if seen.all():
            return value
        rest = codes[~seen]
        if order == 1:
            value[~seen] = np.log(1 / 65536)
            return value
        hashes, _, weights = self.levels[order - 2]
        weight, known = self._find(hashes, weights, _hash((rest >> np.uint32(8)) & np.uint32((1 << 8 * (order - 1)) - 1)))
        value[~seen] = self.log_probability(rest, order - 1) + np.where(known, weight, 0)
        return value

    def surprise(self, text: str) -> float | None:
        """Mean bits per byte, the logarithm of the text's perplexity; none for texts shorter than a gram."""
        codes = grams(text)
        return float(-self.log_probability(codes).mean() / np.log(2)) if len(codes) else None


def kneser_ney(counts: DataFrame) -> GramModel:
    """The modified Kneser-Ney model of the grams that :func:`count_grams` counted.

    The longest grams count as often as they occur, shorter ones once for
    each byte found before them.  Counts of 1, 2 and more are discounted by
    amounts that follow from the counts of counts, and what this frees in a
    context is shared out as the next shorter grams have it.
    """
    tail = lambda order: F.col("gram").bitwiseAND(F.lit((1 << 8 * order) - 1))
    tables = [counts]
    for order in range(ORDER - 1, 0, -1):
        tables.insert(0, tables[0].groupBy(tail(order).alias("gram")).agg(F.count("*").alias("n")).checkpoint())

    probabilities, contexts = [], []
    for order, table in enumerate(tables, 1):
        of = dict(table.where("n <= 4").groupBy("n").count().collect())
        once = of.get(1, 0) / max(1, of.get(1, 0) + 2 * of.get(2, 0))
        cuts = [max(0.05, i - (i + 1) * once * of.get(i + 1, 0) / of[i]) if i in of else 0.5 for i in (1, 2, 3)]
        cut = F.when(F.col("n") == 1, cuts[0]).when(F.col("n") == 2, cuts[1]).otherwise(cuts[2])
        rows = table.select("gram", "n", cut.alias("cut"), F.shiftright("gram", 8).alias("context"), tail(order - 1).alias("tail"))
        contexts.append(rows.groupBy("context").agg(F.sum("n").alias("total"), (F.sum("cut") / F.sum("n")).alias("freed")))
        shorter = (probabilities[-1].select(F.col("gram").alias("tail"), F.col("p").alias("tail_p")) if order > 1
                   else rows.select("tail").distinct().withColumn("tail_p", F.lit(1 / 256)))
        p = (F.col("n") - F.col("cut")) / F.col("total") + F.col("freed") * F.col("tail_p")
        probabilities.append(rows.join(contexts[-1], "context").join(shorter, "tail").select("gram", p.alias("p")).checkpoint())

    levels = []
    for order, table in enumerate(probabilities, 1):
        freed = (contexts[order].select(F.col("context").alias("gram"), "freed") if order < ORDER
                 else table.select("gram", F.lit(1.0).alias("freed")))
        entries = table.join(freed, "gram", "left").groupBy(_hash_column("gram").alias("hash")).agg(
            F.max(F.log("p")).cast("float").alias("p"), F.max(F.log(F.coalesce("freed", F.lit(1.0)))).cast("float").alias("weight"))
        found = entries.toArrow().sort_by("hash")
        levels.append((found["hash"].to_numpy().astype(np.uint32), found["p"].to_numpy(), found["weight"].to_numpy()))
    return GramModel(levels)


def repeated_words(words: list[bytes], window: int = 5) -> int:
    """Words inside runs of ``window`` words that the text holds more than once, first occurrences included."""
    n = len(words) - window + 1
    if n < 2:
        return 0
    names: dict[bytes, int] = {}
    ids = np.array([names.setdefault(w, len(names)) for w in words], np.uint64)
    runs = np.zeros(n, np.uint64)
    for i in range(window):
        runs = runs * np.uint64(0x9E3779B97F4A7C15) + ids[i:i + n] + np.uint64(1)
    _, which, times = np.unique(runs, return_inverse=True, return_counts=True)
    starts = np.flatnonzero(times[which] > 1)
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + window, -1)
    return int((np.cumsum(change) > 0).sum())


def text_counts(text: str) -> tuple[int, int, int, int, int]:
    """Words, their characters, symbols, lines that repeat an earlier one, and words in repeated runs."""
    words = text.encode("utf-8", "surrogatepass").split()
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    return (len(words), len(text) - sum(map(text.count, SPACES)), sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)), repeated_words(words))


def measure(text: Column, model: GramModel, spark: SparkSession) -> Column:
    """struct of :func:`text_counts` and the text's surprise in bits per byte; null texts have no words."""
    shared = spark.sparkContext.broadcast(model.levels)
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    @F.arrow_udf("struct<" + ", ".join(f"{n}: long" for n in names) + ", surprise: double>")
    def of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scorer = GramModel(shared.value)
        for texts in batches:
            texts = [t.as_py() or "" for t in texts]
            counts = [pa.array(c, pa.int64()) for c in zip(*map(text_counts, texts))] or [pa.array([], pa.int64())] * 5
            yield pa.StructArray.from_arrays([*counts, pa.array(map(scorer.surprise, texts), pa.float64())], [*names, "surprise"])

    return of(text)


def judge_quality(docs: DataFrame, reach: float = 2.0, least_words: int = 10, most_repeated: int = 20) -> DataFrame:
    """Decide which documents read like their language.

    A document fails the base rules if it has fewer than ``least_words``
    words, or over ``most_repeated`` percent of them in repeated runs of
    five.  Others are kept if their perplexity under a model of all texts
    lies between the bounds of their ``lang`` (rows without one form a group
    too), both per byte and per word.  Per byte, lists of rare words stand
    out; per word, ordinary words with marks tied to them, which the model
    expects once it has seen the first mark.  The bounds are the middle of the
    group's log-perplexities plus or minus ``reach`` times the distance
    between their quartiles, wider for short texts, whose perplexity varies
    more.

    Returns one row per input row: its key columns, doc_id, the counts of
    :func:`text_counts`, surprise and word_surprise (bits per byte and per
    word; null for texts too short for either) with their bounds low, high,
    word_low and word_high, base_failed and kept.  Null texts have no words
    and fail.
    """
    checkpoint_dir(docs.sparkSession)
    bound_batches(docs.sparkSession)
    model = kneser_ney(count_grams(docs).checkpoint())
    measured = docs.select(
        *row_key("doc_id", "lang", "text"), "doc_id", F.col("lang").cast("string").alias("lang"),
        F.octet_length("text").alias("bytes"), measure(F.col("text"), model, docs.sparkSession).alias("m"),
    ).select("*", "m.*").drop("m").withColumn("word_surprise", F.try_divide(F.col("surprise") * F.col("bytes"), "n_words")).checkpoint()

    quartiles = lambda bits: F.percentile_approx(bits, F.array(*map(F.lit, (0.25, 0.5, 0.75))), F.lit(10_000))
    bands = measured.where("surprise is not null").groupBy(F.col("lang").alias("_lang")).agg(
        quartiles("surprise").alias("q"), quartiles("word_surprise").alias("word_q"))
    width = reach * F.sqrt(1 + 2000 / F.greatest("bytes", F.lit(1)))
    bounds = {}
    for q, least, low, high in (("q", 0.01, "low", "high"), ("word_q", 0.05, "word_low", "word_high")):
        spread = F.greatest(F.col(q)[2] - F.col(q)[0], F.lit(least)) * width
        bounds |= {low: F.col(q)[1] - spread, high: F.col(q)[1] + spread}
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    within = (F.coalesce(F.col("surprise").between(F.col("low"), F.col("high")), F.lit(True))
              & F.coalesce(F.col("word_surprise").between(F.col("word_low"), F.col("word_high")), F.lit(True)))
    return (
        measured.join(bands, F.col("lang").eqNullSafe(F.col("_lang")), "left")
        .withColumns({**bounds, "base_failed": failed})
        .select(*ROW_KEY, "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "surprise", "low", "high",
                "word_surprise", "word_low", "word_high", "base_failed", (~F.col("base_failed") & within).alias("kept"))
    )
