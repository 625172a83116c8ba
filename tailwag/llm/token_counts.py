"""Exact token counts at the prefixes of each text."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tailwag.llm.rows import bound_batches
from tailwag.llm.token_memo import shared_memo, tokenizer_path

_KIND = "struct<n_tokens: long, prefix_chars: array<int>, prefix_tokens: array<int>>"


def prefix_counts(text: Column, tokenizer: str) -> Column:
    """Token counts of a text and of its prefixes, without special tokens around them.

    The count at the end of each word follows from the count at the end of
    the word before it: count[i] = count[i - 1] + tokens(word i).  One pass
    over the words thus gives the count of every prefix that ends at a word,
    and the last is the count of the text.  Long runs without white space,
    as Chinese or Thai texts are, have prefixes that end within them too.

    Returns a struct: ``n_tokens`` and the ends of the prefixes
    (``prefix_chars``, in characters) with their counts (``prefix_tokens``),
    from which :func:`longest_prefix` and :func:`tokens_until` answer
    questions.  Null texts count as empty.
    """
    vocabulary = tokenizer_path(tokenizer).read_text(encoding="utf-8")

    @F.arrow_udf(_KIND)
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        memo = shared_memo(vocabulary)
        for texts in batches:
            found = [memo.prefixes(text.as_py() or "") for text in texts]
            yield pa.StructArray.from_arrays(
                [pa.array([int(tokens[-1]) if len(tokens) else 0 for _, tokens in found], pa.int64()),
                 pa.array([chars for chars, _ in found], pa.list_(pa.int32())),
                 pa.array([tokens for _, tokens in found], pa.list_(pa.int32()))],
                ["n_tokens", "prefix_chars", "prefix_tokens"])

    return count(text)


def longest_prefix(counts: str, budget: int) -> Column:
    """Characters of the longest stored prefix with at most ``budget`` tokens (0 if none)."""
    within = F.size(F.filter(f"{counts}.prefix_tokens", lambda n: n <= budget))
    return F.coalesce(F.try_element_at(f"{counts}.prefix_chars", F.nullif(within, F.lit(0))), F.lit(0))


def tokens_until(counts: str, chars: int) -> Column:
    """Tokens of the longest stored prefix within the first ``chars`` characters."""
    within = F.size(F.filter(f"{counts}.prefix_chars", lambda n: n <= chars))
    return F.coalesce(F.try_element_at(f"{counts}.prefix_tokens", F.nullif(within, F.lit(0))), F.lit(0))


def count_tokens(docs: DataFrame, tokenizer: str = "word_bpe_49k.json", limit: int = 2048) -> DataFrame:
    """Per document: UTF-8 bytes, tokens, whether these exceed ``limit``, and where to cut the text so they don't.

    Keeps one row per input row, whatever its id; null texts give zeros.
    Other columns are not read.
    """
    bound_batches(docs.sparkSession)
    counted = docs.select("doc_id", F.octet_length("text").cast("long").alias("bytes"),
                          prefix_counts(F.col("text"), tokenizer).alias("c"))
    return counted.select(
        "doc_id", F.coalesce("bytes", F.lit(0)).cast("long").alias("n_bytes"), F.col("c.n_tokens").alias("n_tokens"),
        (F.col("c.n_tokens") > limit).alias("over_limit"), longest_prefix("c", limit).cast("long").alias("limit_chars"))
