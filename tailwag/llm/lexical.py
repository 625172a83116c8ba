"""Ranked lexical search: the best documents for each item, by a dual-tree search over items and documents."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tailwag.llm.rows import bound_batches
from tailwag.session import checkpoint_dir

#: ASCII letters and digits and all bytes above ASCII make up terms, in lower case; anything else parts them.
TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
#: Items that share one tree, documents in a leaf, and nodes below a node.
GROUP, LEAF, FAN = 256, 16, 8
#: An unknown doc_id ranks after all others.
NO_ID = (1 << 63) - 1


def terms(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(TERM_BYTES).split()


def maxima(level: np.ndarray) -> np.ndarray:
    """The coordinate maxima of each ``FAN`` rows."""
    short = -len(level) % FAN
    return np.pad(level, ((0, short), (0, 0))).reshape(-1, FAN, level.shape[1]).max(axis=1)


class Matches:
    """The ``k`` best documents of each item so far; ties go to the smaller id."""

    def __init__(self, items: int, k: int):
        self.k = k
        self.rows = np.empty((0, 3), np.int64)  # item, document, score
        self.least = np.ones(items)  # what a new document must score

    def add(self, new: np.ndarray) -> None:
        rows = np.vstack([self.rows, new])
        rows = rows[np.lexsort((rows[:, 1], -rows[:, 2], rows[:, 0]))]
        rank = np.arange(len(rows)) - np.searchsorted(rows[:, 0], rows[:, 0])
        self.rows, last = rows[rank < self.k], rows[rank == self.k - 1]
        self.least[last[:, 0]] = last[:, 2]


def search_trees(items: list[np.ndarray], ids: np.ndarray, rows: np.ndarray, columns: np.ndarray, values: np.ndarray,
                 best: Matches) -> tuple[int, int]:
    """Offer a batch of documents to ``best``; returns how many pairs were scored, and of how many.

    An item is an array of its terms.  Documents come as entries (row,
    column, value), the value being what the term adds to a score; similar
    documents should follow one another.  Both trees store the coordinate
    maxima of what lies below a node, so the product of two nodes bounds
    every score between them.  Pairs of nodes whose bound is below the
    weakest k-th score of their items are dropped with all they hold.
    """
    scored = 0
    for first in range(0, len(items), GROUP):
        group = items[first:first + GROUP]
        used = np.unique(np.concatenate(group))
        at = np.minimum(np.searchsorted(used, columns), len(used) - 1)
        mine = used[at] == columns
        row, column, value = rows[mine], at[mine], values[mine]
        if not len(row):
            continue
        wants = np.zeros((len(group), len(used)))
        for i, own in enumerate(group):
            wants[i, np.searchsorted(used, own)] = 1
        leaves = np.zeros((-(-len(ids) // LEAF), len(used)))
        order = np.lexsort((value, column, row // LEAF))  # the largest value of a leaf and column is written last
        leaves[row[order] // LEAF, column[order]] = value[order]

        above, below = [wants], [leaves]
        while len(above[-1]) > 1 or len(below[-1]) > 1:
            above.append(maxima(above[-1]) if len(above[-1]) > 1 else above[-1])
            below.append(maxima(below[-1]) if len(below[-1]) > 1 else below[-1])
        least = [best.least[first:first + GROUP]]
        for level in above[1:]:
            least.append(least[-1] if len(level) == len(least[-1]) else
                         np.pad(least[-1], (0, -len(least[-1]) % FAN), constant_values=np.inf).reshape(-1, FAN).min(axis=1))
        alive = np.ones((1, 1), bool)
        for depth in range(len(above) - 1, -1, -1):
            high, low = above[depth], below[depth]
            if len(alive) < len(high):
                alive = np.repeat(alive, FAN, axis=0)[:len(high)]
            if alive.shape[1] < len(low):
                alive = np.repeat(alive, FAN, axis=1)[:, :len(low)]
            i, j = np.flatnonzero(alive.any(axis=1)), np.flatnonzero(alive.any(axis=0))
            bound = np.zeros(alive.shape)
            bound[np.ix_(i, j)] = high[i] @ low[j].T * (1 + 1e-9)  # sums past 2^53 are rounded
            alive &= bound >= least[depth][:, None]

        starts = np.searchsorted(row, np.arange(len(ids) + 1))
        exact = np.int64 if values.max() * wants.sum(axis=1).max() >= 1 << 53 else float
        for leaf in np.argsort(-bound.max(axis=0)):  # promising documents first, so that the rest must beat them
            asking = np.flatnonzero(alive[:, leaf] & (bound[:, leaf] >= best.least[first:first + GROUP]))
            if len(asking):
                a, b = leaf * LEAF, min(len(ids), (leaf + 1) * LEAF)
                part = slice(starts[a], starts[b])
                documents = np.zeros((b - a, len(used)), exact)
                documents[row[part] - a, column[part]] = value[part]
                held = np.unique(column[part])
                scores = (wants[np.ix_(asking, held)].astype(exact) @ documents[:, held].T).astype(np.int64)
                scored += scores.size
                i, j = np.nonzero(scores >= best.least[first + asking][:, None])
                if len(i):
                    best.add(np.column_stack([first + asking[i], ids[a + j], scores[i, j]]))
    return scored, len(items) * len(ids)


def _index(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """Length in terms, and the numbered terms with their occurrences, of every document that has a term."""
    shared = docs.sparkSession.sparkContext.broadcast(numbers)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            out = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                words = terms(text.as_py())
                if words:
                    held = Counter(filter(known.__contains__, words))
                    out.append((doc_id, len(words), [known[t] for t in held], list(held.values())))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(list(zip(*out)) or [[]] * 4, (pa.int64(), pa.int64(), pa.list_(pa.int32()), pa.list_(pa.int32())))],
                names=["doc_id", "n", "terms", "times"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        read, "doc_id long, n long, terms array<int>, times array<int>")


def _search_block(docs: DataFrame, asked: list, k: int) -> DataFrame:
    """(item, doc_id, score) of the best documents in each task, for items given as rows (item_id, text)."""
    spark, held = docs.sparkSession, [sorted(set(terms(row.text))) for row in asked]
    numbers = {t: i for i, t in enumerate(sorted(set().union(*held)))}
    index = _index(docs, numbers).checkpoint()
    total, length = index.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = np.zeros(len(numbers), np.int64)
    for term, n in index.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holding[term] = n
    weights = np.array([math.floor(1000 * math.log((2 * total + 2) / (2 * n + 1))) for n in holding.tolist()], np.int64)
    # Items and documents with the same common terms, which tell their language and subject, stand together.
    common = np.argsort(np.argsort(-holding, kind="stable"))
    items = [np.array([numbers[t] for t in own], np.int64) for own in held]
    order = sorted((i for i in range(len(items)) if len(items[i])), key=lambda i: sorted(common[items[i]])[:8])
    shared = spark.sparkContext.broadcast((np.array(order, np.int64), [items[i] for i in order], weights, common))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places, items, weights, common = shared.value
        best = Matches(len(items), k)
        for batch in batches:
            for at in range(0, batch.num_rows, 2048):
                part = batch.slice(at, 2048)
                n = part["n"].to_numpy()
                lists = part["terms"]
                rows = np.repeat(np.arange(len(n)), np.diff(lists.offsets.to_numpy()))
                columns, times = lists.flatten().to_numpy().astype(np.int64), part["times"].flatten().to_numpy().astype(np.int64)
                long = 10 + 90 * n * total // length
                values = weights[columns] * (1_000_000_000 * times // (1000 * times + 8 * long[rows]))
                by_rank = np.lexsort((common[columns], rows))
                keys = np.full((len(n), 8), len(weights))
                nth = np.arange(len(rows)) - np.searchsorted(rows, rows)
                keys[rows[nth < 8], nth[nth < 8]] = common[columns[by_rank]][nth < 8]
                place = np.empty(len(n), np.int64)
                place[np.lexsort(keys.T[::-1])] = np.arange(len(n))
                ids = np.empty(len(n), np.int64)
                ids[place] = part["doc_id"].fill_null(NO_ID).to_numpy()
                rows = place[rows]
                sort = np.argsort(rows, kind="stable")
                if len(sort):
                    search_trees(items, ids, rows[sort], columns[sort], values[sort], best)
        item, doc_id, score = best.rows.T
        yield pa.RecordBatch.from_arrays([pa.array(places[item]), pa.array(doc_id), pa.array(score)], names=["item", "doc_id", "score"])

    if not order:
        return spark.createDataFrame([], "item long, doc_id long, score long")
    return index.where(F.size("terms") > 0).select("doc_id", "n", "terms", "times").mapInArrow(search, "item long, doc_id long, score long")


def best_documents(docs: DataFrame, items: DataFrame, k: int = 10, block_items: int = 4096, block_bytes: int = 4 << 20) -> DataFrame:
    """The ``k`` documents that score highest for each item, by the terms they share.

    Takes doc_id and text of the documents, item_id and text of the items.
    A rare term weighs more than a common one, repeats in a document count
    ever less, and long documents must repeat a term more often.  Each term
    of an item counts once.  Returns item_id, rank (from 1), doc_id and
    score; equal scores rank by doc_id, unknown ids last.  Documents that
    share no term with an item aren't returned.  Null texts have no terms;
    every row is a document of its own, also if its id repeats; equal items
    are asked once.

    Items are taken in blocks of about ``block_items`` and ``block_bytes``
    of text, the only ones that reach Spark's driver and every task at once.
    For each block the texts are read once, into a narrow table of the
    block's terms.  Tasks search it with trees over their documents and the
    items, and hand on k rows per item.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    bound_batches(spark)
    kind = items.schema["item_id"].dataType.simpleString()
    asked = items.select("item_id", "text").where("text is not null").distinct()
    count, size = asked.agg(F.count("*"), F.sum(F.octet_length("text"))).first()
    blocks = max(-(-count // block_items), -(-(size or 0) // block_bytes))
    result = spark.createDataFrame([], f"item_id {kind}, rank int, doc_id long, score long")
    for number in range(blocks):
        rows = asked.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == number).collect()
        order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
        found = _search_block(docs, rows, k).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        names = spark.createDataFrame([(i, row.item_id) for i, row in enumerate(rows)], f"item long, item_id {kind}")
        found = found.join(names, "item").select("item_id", "rank", F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "score")
        result = found if number == 0 else result.union(found)
    return result
