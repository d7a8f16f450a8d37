"""Corrects class probabilities by isotonic regression on rows whose outcome is known.

Rows are counted per class and probability. Each task pools neighbouring probabilities that break the
order within its own range; pooled blocks pool again when ranges meet, and give the fit over all rows
whatever the ranges were. Only these blocks, few even for many rows, leave the tasks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldvalue import config
from fieldvalue.functions.columns import class_index
from fieldvalue.session import ship_library

#: (class, least probability, greatest probability, rows, rows of the class)
Block = tuple[int, float, float, int, int]
BLOCK_COLUMNS = "class_index int, low double, high double, n long, hits long"


def pooled(blocks: Iterable[Block]) -> Iterator[Block]:
    """Merges neighbours of a class until the share of hits never falls; `blocks` come by class and probability."""
    done: list[Block] = []
    for block in blocks:
        if done and done[-1][0] != block[0]:
            yield from done
            done = []
        while done and done[-1][4] * block[3] >= block[4] * done[-1][3]:  # the share before is no smaller
            kind, low, _, n, hits = done.pop()
            block = (kind, low, block[2], n + block[3], hits + block[4])
        done.append(block)
    yield from done


def _pool_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
    found = list(pooled((kind, p, p, n, hits) for kind, p, n, hits in rows))
    kinds = (pa.int32(), pa.float64(), pa.float64(), pa.int64(), pa.int64())
    yield pa.record_batch([pa.array(v, k) for v, k in zip(zip(*found) if found else [[]] * 5, kinds)],
                          ["class_index", "low", "high", "n", "hits"])


def fit_corrections(scored: DataFrame) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Per class the corners (probability, share of rows of the class) of its correction on rows with `probs` and `label`."""
    ship_library(scored.sparkSession)
    each = scored.select(class_index("label").alias("own"), F.posexplode("probs").alias("class_index", "p"))
    counts = each.groupBy("class_index", "p").agg(F.count("*").alias("n"), F.count_if(F.col("own") == F.col("class_index")).alias("hits"))
    blocks = counts.repartitionByRange("class_index", "p").sortWithinPartitions("class_index", "p").mapInArrow(_pool_batches, BLOCK_COLUMNS)
    corners: dict[int, dict[float, float]] = {}
    for kind, low, high, n, hits in pooled(map(tuple, blocks.orderBy("class_index", "low").collect())):
        corners.setdefault(kind, {}).update({low: hits / n, high: hits / n})
    return {kind: (np.array(list(c)), np.array(list(c.values()))) for kind, c in corners.items()}


def corrected(probs: Column, corrections: dict[int, tuple[np.ndarray, np.ndarray]]) -> Column:
    """`probs` corrected class by class and brought back to a sum of 1; as they were where nothing is left of them.

    Between the probabilities that the fit has seen a correction runs straight, and beyond them it stays level.
    """
    if not corrections:
        return probs

    @F.pandas_udf("array<double>")
    def correct(rows: pd.Series) -> pd.Series:
        before = np.stack(rows.to_list()) if len(rows) else np.zeros((0, config.BoostParams.num_classes))
        after = np.stack([np.interp(before[:, k], *corrections[k]) for k in range(before.shape[1])], 1)
        total = after.sum(1, keepdims=True)
        return pd.Series(list(np.where(total > 0, after / np.where(total > 0, total, 1), before)))

    return correct(probs)
