"""Bootstrap intervals: every resample's sums in one pass over the rows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Chance that a unit is drawn at most 0, 1, 2, ... times: the Poisson law with mean 1.
DRAWN = np.cumsum([np.exp(-1.0)] + [np.exp(-1.0) / np.prod(np.arange(1.0, k + 1)) for k in range(1, 20)])


def draws(units: np.ndarray, resamples: int, seed: int) -> np.ndarray:
    """How often each resample draws each unit (named by a 64-bit hash): resamples x units.

    A counter is mixed with the unit's hash (SplitMix64), so a unit is drawn
    alike wherever its row lies.
    """
    with np.errstate(over="ignore"):
        at = np.arange(1, resamples + 1, dtype=np.uint64)[:, None] * np.uint64(0x9E3779B97F4A7C15)
        z = units.view(np.uint64)[None, :] + at + np.uint64(seed) * np.uint64(0xD1342543DE82EF95)
        z = (z ^ (z >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        z = (z ^ (z >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        z ^= z >> np.uint64(31)
    return np.searchsorted(DRAWN, (z >> np.uint64(11)) * 2.0 ** -53, side="right").astype(np.float64)


def resampled_sums(rows: DataFrame, unit: Column, values: list[Column], resamples: int = 1000, seed: int = 7) -> DataFrame:
    """The sum of each value over each of ``resamples`` resamples: resample, drawn (rows), sums (array).

    Each row is drawn a Poisson(1) number of times, together with the other
    rows of its unit.  A task adds up its rows for all resamples at once and
    passes on one row per resample.  Values are rounded to multiples of 2^-20
    and added as whole numbers, so the partitioning changes nothing.  Null
    values count as 0.
    """
    names = [f"s{i}" for i in range(len(values) + 1)]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((resamples, len(names)), dtype=object)
        for batch in batches:
            for start in range(0, batch.num_rows, 4096):
                part = batch.slice(start, 4096)
                whole = np.column_stack([np.ones(part.num_rows)] + [np.round(c.to_numpy(zero_copy_only=False) * 2.0 ** 20) for c in part.columns[1:]])
                high = np.floor(whole / 2.0 ** 26)  # halves whose sums stay exact in doubles
                times = draws(part.column(0).to_numpy(), resamples, seed)
                sums += (times @ high).astype(object) * (1 << 26) + (times @ (whole - high * 2.0 ** 26)).astype(object)
        if sums.any():
            columns = [pa.array([int(x) for x in c], pa.decimal128(38, 0)) for c in sums.T]
            yield pa.RecordBatch.from_arrays([pa.array(range(resamples), pa.int32()), *columns], names=["resample", *names])

    shaped = rows.select(F.xxhash64(unit).alias("unit"), *(F.coalesce(v.cast("double"), F.lit(0.0)).alias(f"v{i}") for i, v in enumerate(values)))
    sums = shaped.mapInArrow(add, "resample int, " + ", ".join(f"{n} decimal(38,0)" for n in names)).groupBy("resample").agg(
        *(F.sum(n).alias(n) for n in names))
    return sums.select("resample", F.col("s0").cast("long").alias("drawn"), F.array(*(F.col(n).cast("double") / 2.0 ** 20 for n in names[1:])).alias("sums"))


def interval(resampled: DataFrame, measures: dict[str, Column], level: float = 0.95) -> dict[str, tuple[float | None, float | None]]:
    """The middle ``level`` of each measure over the resamples; a resample in which it is undefined is left out."""
    ends = [(1 - level) / 2, (1 + level) / 2]
    row = resampled.agg(*(F.percentile(m, F.array(*map(F.lit, ends))).alias(name) for name, m in measures.items())).first()
    return {name: tuple(row[name]) if row[name] else (None, None) for name in measures}
