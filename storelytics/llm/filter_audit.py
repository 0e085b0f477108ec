"""How document filters interact: what each removes, in every order they could run in.

A document either fails a filter or passes it, whatever ran before, so documents
that fail the same filters are alike. They are counted in cells, one for each mask
of failed filters: at most 32 cells a part of the corpus, for five filters.

The subsets of filters are then walked in Gray-code order, which switches one
filter on or off at a time. Each cell counts how many active filters it fails, and
leaves or rejoins the survivors when that count leaves or returns to zero. The
survivors of every subset are stored; any step of any order is the difference of two.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelytics.llm.words import WORD, text_of
from storelytics.session import materialize

MOST_FILTERS = 6
#: Parts of the corpus that are walked at once; each gives a row for every order and step.
PARTS_AT_ONCE = 64


def audit_filters(docs: DataFrame, part: Column, failures: Mapping[str, Column], losses: Mapping[str, Column]) -> DataFrame:
    """What every filter removes from every part, for all orders: a row per part, order and step.

    ``failures`` says per one-letter filter name which documents fail it, ``losses``
    names kinds of documents whose removal is counted apart. Null counts as false
    in both; a null part is the part ''. Every row of ``docs`` is one document,
    repeated or not. Without rows there are no parts.

    Columns: part, filter_order, step (from 1), filter; kept (after the step),
    removed (in it), redundant (failing the filter, but removed earlier),
    unique_fails (failing this filter only), shapley (removed by the filter, summed
    over all orders), and ``<name>_lost`` per loss (removed in the step).
    """
    names, lost = list(failures), list(losses)
    if not 1 <= len(names) <= MOST_FILTERS:
        raise ValueError(f"Give 1 to {MOST_FILTERS} filters: every order of them is reported.")
    bits = [F.when(failed, 1 << i).otherwise(0) for i, failed in enumerate(failures.values())]
    counts = [F.count(F.lit(1)).alias("n")] + [F.count_if(kind).alias(f"n{i}") for i, kind in enumerate(losses.values())]
    cells = docs.groupBy(F.coalesce(part, F.lit("")).alias("part"), sum(bits, F.lit(0)).alias("mask")).agg(*counts)
    measures = F.array(*[F.col("n")] + [F.col(f"n{i}") for i in range(len(lost))])
    parts = cells.groupBy("part").agg(F.collect_list(F.struct("mask", measures.alias("counts"))).alias("cells"))

    def walk(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for at in range(0, len(frame), PARTS_AT_ONCE):
                some = frame.iloc[at : at + PARTS_AT_ONCE]
                table = np.zeros((1 << len(names), len(some), 1 + len(lost)), np.int64)
                for i, cells in enumerate(some["cells"]):
                    for cell in cells:
                        table[cell["mask"], i] = cell["counts"]
                yield _steps(some["part"].tolist(), names, lost, table)

    columns = ["kept", "removed", "redundant", "unique_fails", "shapley", *(f"{name}_lost" for name in lost)]
    schema = "part string, filter_order string, step int, filter string, " + ", ".join(f"{c} long" for c in columns)
    return parts.mapInPandas(walk, schema)


def surviving(cells: np.ndarray) -> np.ndarray:
    """What survives every subset of filters, given the counts of the documents per mask of failed filters."""
    subsets = len(cells)
    masks = np.arange(subsets)
    fails = np.zeros(subsets, np.int64)  # active filters that a cell fails
    survivors = cells.sum(axis=0)
    states = np.empty_like(cells)
    states[0] = survivors
    active = 0
    for step in range(1, subsets):
        toggled = step & -step
        active ^= toggled
        failing = masks & toggled > 0
        if active & toggled:
            survivors = survivors - cells[failing & (fails == 0)].sum(axis=0)
            fails[failing] += 1
        else:
            fails[failing] -= 1
            survivors = survivors + cells[failing & (fails == 0)].sum(axis=0)
        states[active] = survivors
    return states


def _steps(parts: list[str], names: Sequence[str], lost: Sequence[str], cells: np.ndarray) -> pd.DataFrame:
    """The rows of ``parts``, whose counts are ``cells``: (mask, part, measure)."""
    orders = np.array(list(permutations(range(len(names)))))
    applied = np.cumsum(1 << orders, axis=1)
    states = surviving(cells)
    kept = states[applied]  # (order, step, part, measure)
    removed = states[applied - (1 << orders)] - kept

    masks = np.arange(len(cells))
    failing = np.array([cells[masks >> i & 1 == 1, :, 0].sum(axis=0) for i in range(len(names))])
    unique = cells[1 << np.arange(len(names)), :, 0]
    shapley = np.array([removed[orders == i, :, 0].sum(axis=0) for i in range(len(names))])

    def column(values: np.ndarray) -> np.ndarray:
        return np.moveaxis(values, -1, 0).ravel()

    each = orders.size
    return pd.DataFrame(
        {
            "part": np.repeat(np.array(parts, object), each),
            "filter_order": np.tile(np.repeat(["".join(names[i] for i in order) for order in orders], len(names)), len(parts)),
            "step": np.tile(np.arange(1, len(names) + 1), len(orders) * len(parts)),
            "filter": np.tile(np.array(names, object)[orders.ravel()], len(parts)),
            "kept": column(kept[..., 0]),
            "removed": column(removed[..., 0]),
            "redundant": column(failing[orders] - removed[..., 0]),
            "unique_fails": column(unique[orders]),
            "shapley": column(shapley[orders]),
            **{f"{name}_lost": column(removed[..., 1 + i]) for i, name in enumerate(lost)},
        }
    )


def measure_documents(docs: DataFrame) -> DataFrame:
    """(doc_id, source) of every document with what filters look at.

    n_words, n_distinct_words, n_capitals (A-Z), n_chars (code points), symbols (holds
    one of ``#$%&*|``) and copy: whether a row with a smaller doc_id has the same
    text. A null text is an empty one. Rows without a doc_id are never copies.
    """
    text = text_of()
    measured = materialize(
        docs.select("doc_id", "source", text.alias("text"), F.regexp_extract_all(text, F.lit(WORD), F.lit(0)).alias("words"))
        .select(
            "doc_id",
            "source",
            F.size("words").alias("n_words"),
            F.size(F.array_distinct("words")).alias("n_distinct_words"),
            (F.length("text") - F.length(F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))).alias("n_capitals"),
            F.length("text").alias("n_chars"),
            F.col("text").rlike(r"[#$%&*|]").alias("symbols"),
            F.unhex(F.sha2("text", 256)).alias("digest"),
        )
    )
    # Joined by text and id together, so that a text with many copies is spread over all tasks.
    firsts = measured.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    copy = F.col("first").isNull() & F.col("doc_id").isNotNull()
    return measured.join(firsts, ["digest", "doc_id"], "left").withColumn("copy", copy).drop("digest", "first")
