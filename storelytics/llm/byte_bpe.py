"""Byte-level BPE: texts to token ids, and ids back to bytes.

A text is split into words by a pattern, and each word is encoded on its own by
merging, again and again, the neighbouring pair of tokens whose merged token has
the lowest rank. Spark's higher-order functions do the merging: an ``aggregate``
folds over the word's byte array and looks pairs up in a table of merges that is
a literal of the plan.

The same words come again and again. Those frequent in a sample are merged once
and known to every task; a document's other words are merged with the document,
each distinct one once. What is known ahead changes the speed, never the result.

Each merge of a fold copies the word, which takes too long for words of thousands of
bytes, such as a text without spaces. Those are merged by a queue in Python instead.
"""

from __future__ import annotations

import base64
import heapq
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

#: Splits a text into words that are encoded separately. White space is Unicode's.
SPLIT = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
#: The words known to every task are the most frequent ones of about so many documents.
SAMPLE_DOCUMENTS = 20_000
KNOWN_WORDS = 200_000
#: Characters of a word from which on it isn't folded.
LONG = 256

#: Cells of the table of merges. Each first token has a place in it, and a pair's cell lies as
#: many cells behind that as the second token's id: (first + 1) << TAG | merged. Free cells are 0.
CELLS, TAG = 1 << 18, 17
#: Bits for a place in a word.
PLACE = 20


def read_ranks(path: str) -> list[bytes]:
    """The tokens of a rank file (base64 token and rank a line), in order of rank."""
    with open(path, "rb") as lines:
        ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines)}
    return [ranks[i] for i in range(len(ranks))]


def encode(docs: DataFrame, tokens: list[bytes]) -> DataFrame:
    """(doc_id, ids array<int>): the token ids of each whole text.

    ``tokens`` holds every single byte and fewer than 65,536 tokens, each at its
    rank, which is its id. One row per input row; null and empty texts have no
    ids. Other columns are ignored. Words may have any length: the time that one
    takes grows hardly faster than its length.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    merges = merge_table(tokens)
    known = spark.sparkContext.broadcast(_known_words(texts, tokens, merges))

    def split(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words_of, ids_of = regex.compile(SPLIT).findall, known.value
        rank = {token: i for i, token in enumerate(tokens)}
        for part in _slices(parts):
            layouts, rare = [], []
            for text in part.column(1).to_pylist():
                new: dict[str, int] = {}
                layout = []
                for word in words_of(text):
                    ids = ids_of.get(word)
                    if ids is None and len(word) >= LONG:
                        ids = np.array(merge_long(word.encode(), rank), np.int32).tobytes()
                    elif ids is None:  # the k-th new word stands as -k
                        ids = np.int32(-new.setdefault(word, len(new) + 1)).tobytes()
                    layout.append(ids)
                layouts.append(b"".join(layout))
                rare.append([w.encode() for w in new])
            runs, new_words = _runs(layouts)
            yield pa.RecordBatch.from_arrays(
                [part.column(0), runs, new_words, pa.array(rare, pa.list_(pa.binary()))], ["doc_id", "runs", "new", "words"]
            )

    def joined(merged: Column) -> Column:
        """Each run of known ids with the ids of the new word behind it; the last run has none."""
        none = F.array().cast("array<int>")
        pieces = F.zip_with("runs", "new", lambda run, k: F.array(run, F.coalesce(F.get(merged, k), none)))
        return F.flatten(F.flatten(pieces))

    merged = merge_words(F.col("words"), tokens, merges)
    return texts.mapInArrow(
        split, f"doc_id {id_type}, runs array<array<int>>, new array<int>, words array<binary>"
    ).select("doc_id", F.transform(F.array(merged), joined)[0].alias("ids"))  # merged once, for all runs


def decode(encoded: DataFrame, tokens: list[bytes]) -> DataFrame:
    """Add ``decoded`` to rows with ``ids``: the tokens' bytes, one after the other; none for null ids."""

    at = encoded.columns.index("ids")

    def join(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = pa.array(tokens, pa.binary())
        for part in _slices(parts):
            ids = part.column(at)
            taken = pieces.take(ids.flatten())  # its bytes lie in one buffer
            _, starts, data = taken.buffers()
            ends = np.cumsum([0, *ids.value_lengths().fill_null(0).to_numpy()])
            cuts = np.frombuffer(starts, np.int32)[ends] if len(taken) else np.zeros(len(ends), np.int32)
            decoded = pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(cuts), data])
            yield pa.RecordBatch.from_arrays([*part.columns, decoded], [*part.schema.names, "decoded"])

    return encoded.mapInArrow(join, StructType([*encoded.schema.fields, StructField("decoded", BinaryType())]))


def _slices(parts: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, since lists of words take many times the room of a text."""
    for part in parts:
        for at in range(0, part.num_rows, rows):
            yield part.slice(at, rows)


def merge_table(tokens: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of tokens that merge to a token: the cells, and each first token's place."""
    rank = {token: i for i, token in enumerate(tokens)}
    pairs: dict[int, list[tuple[int, int]]] = {}
    for token, merged in rank.items():
        for cut in range(1, len(token)):
            first, second = rank.get(token[:cut]), rank.get(token[cut:])
            if first is not None and second is not None:
                pairs.setdefault(first, []).append((second, merged))
    size = max(CELLS, len(tokens) + 3 * sum(map(len, pairs.values())))
    cells, places = np.zeros(size, np.int64), np.full(len(tokens) + 1, size, np.int64)
    random = np.random.default_rng(1)
    for first, row in sorted(pairs.items(), key=lambda item: -len(item[1])):
        seconds, merged = np.array(row).T
        fits = np.empty(0, np.int64)
        while not len(fits):
            tried = random.integers(0, size - len(tokens), 64)
            fits = tried[(cells[tried[:, None] + seconds] == 0).all(axis=1)]
        places[first] = fits[0]
        cells[fits[0] + seconds] = first + 1 << TAG | merged
    return cells, places


def merge_long(word: bytes, rank: dict[bytes, int]) -> list[int]:
    """The ids of one word, whose neighbouring pairs wait in a queue in order of rank."""
    parts = [word[i : i + 1] for i in range(len(word))]
    following = list(range(1, len(word) + 1))
    preceding = list(range(-1, len(word) - 1))
    queue: list[tuple[int, int, bytes]] = []

    def offer(at: int) -> None:
        if at >= 0 and following[at] < len(word):
            merged = parts[at] + parts[following[at]]
            if merged in rank:
                heapq.heappush(queue, (rank[merged], at, merged))

    for at in range(len(word)):
        offer(at)
    while queue:
        _, at, merged = heapq.heappop(queue)
        after = following[at]
        # A pair may have changed since it was offered; a part taken by its neighbour is empty.
        if not parts[at] or after >= len(word) or parts[at] + parts[after] != merged:
            continue
        parts[at], parts[after] = merged, b""
        following[at] = following[after]
        if following[at] < len(word):
            preceding[following[at]] = at
        offer(preceding[at])
        offer(at)
    return [rank[part] for part in parts if part]


def merge_words(words: Column, tokens: list[bytes], merges: tuple[np.ndarray, np.ndarray]) -> Column:
    """The ids of each word of an array of binaries, as an array of arrays."""
    rank = {token: i for i, token in enumerate(tokens)}

    def numbers(values: Iterable[int], kind: str) -> Column:
        return F.split(F.lit(",".join(map(str, values))), ",").cast(f"array<{kind}>")

    literal = F.struct(
        numbers(merges[0], "bigint").alias("cells"),
        numbers(merges[1], "int").alias("places"),
        numbers((rank[bytes([i])] for i in range(256)), "int").alias("bytes"),
    )
    # The one-element array names the literal, so that the plan holds it once.
    return F.transform(F.array(literal), lambda t: F.transform(words, lambda word: _merge(word, t, len(tokens))))[0]


def _merge(word: Column, table: Column, edge: int) -> Column:
    """Fold the merges over one word. ``edge``, which merges with nothing, stands at both its ends."""

    def named(value: Column, use) -> Column:
        """``use(value)``, with the value worked out once."""
        return F.transform(F.array(value), use)[0]

    def merged(a: Column, b: Column) -> Column:
        """The token that two others merge to; null or at least 1 << TAG if there is none."""
        cell = F.get(table["cells"], F.get(table["places"], a) + b)
        return cell.bitwiseXOR(F.shiftleft(a.cast("long") + 1, TAG))

    def state_of(ids: Column, ranks: Column) -> Column:
        # The lowest rank, the leftmost where it comes again, with its place in the bits below PLACE.
        placed = F.transform(ranks, lambda rank, at: F.shiftleft(rank, PLACE) + at)
        return F.struct(ids.alias("ids"), ranks.alias("ranks"), F.array_min(placed).alias("best"))

    def step(state: Column, _: Column) -> Column:
        best = F.struct(
            (state["best"].bitwiseAND(F.lit((1 << PLACE) - 1)) + 1).cast("int").alias("at"),
            F.shiftright(state["best"], PLACE).cast("int").alias("id"),
        )
        return F.when(state["best"] < 1 << TAG + PLACE, named(best, lambda x: replaced(state, x["at"], x["id"]))).otherwise(state)

    def replaced(state: Column, at: Column, best: Column) -> Column:
        """Put ``best`` in place of the ids at ``at`` and after it, and rank its new pairs."""
        ids, ranks = state["ids"], state["ranks"]
        pairs = F.array(merged(F.get(ids, at - 2), best), merged(best, F.get(ids, at + 1)))
        new_ranks = F.flatten(F.array(F.slice(ranks, F.lit(1), at - 2), pairs, F.slice(ranks, at + 2, F.size(ranks))))
        new_ids = F.flatten(F.array(F.slice(ids, F.lit(1), at - 1), F.array(best), F.slice(ids, at + 2, F.size(ids))))
        return named(new_ranks, lambda ranks: state_of(new_ids, ranks))

    octets = F.split(F.decode(word, "ISO-8859-1"), "")
    ids = F.transform(octets, lambda c: F.get(table["bytes"], F.ascii(c)))
    ends = F.array(F.lit(edge))

    def fold(ids: Column) -> Column:
        pairs = F.zip_with(ids, F.slice(ids, F.lit(2), F.size(ids)), merged)
        first = named(pairs, lambda ranks: state_of(ids, ranks))
        return F.aggregate(ids, first, step, lambda state: F.slice(state["ids"], F.lit(2), F.size(state["ids"]) - 2))

    return named(F.concat(ends, ids, ends), fold)


def _known_words(texts: DataFrame, tokens: list[bytes], merges: tuple[np.ndarray, np.ndarray]) -> dict[str, bytes]:
    """Ids of the tokens that are words themselves, and of words frequent in a sample."""
    known = {}
    for i, token in enumerate(tokens):
        try:
            known[token.decode()] = np.int32(i).tobytes()
        except UnicodeDecodeError:  # part of a character, so never a word
            continue
    vocabulary = frozenset(known)

    def count(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words_of = regex.compile(SPLIT).findall
        for part in _slices(parts):
            counts = Counter()
            for text in part.column(0).to_pylist():
                counts.update(words_of(text))
            rows = [(w, n) for w, n in counts.items() if w not in vocabulary and len(w) <= 64]
            yield pa.RecordBatch.from_arrays(
                [pa.array([w for w, _ in rows], pa.string()), pa.array([n for _, n in rows], pa.int64())], ["word", "n"]
            )

    share = min(1.0, SAMPLE_DOCUMENTS / max(1, texts.count()))
    frequent = (
        texts.select("text")
        .sample(fraction=share, seed=1)
        .mapInArrow(count, "word string, n long")
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
        .where("n > 1")
        .orderBy(F.desc("n"), "word")
        .limit(KNOWN_WORDS)
        .repartition("word")
        .select("word", merge_words(F.array(F.encode("word", "UTF-8")), tokens, merges)[0].alias("ids"))
    )
    for part in frequent.toArrow().to_batches():
        ids = part.column(1)
        ends, data = 4 * ids.offsets.to_numpy(), ids.values.to_numpy().tobytes()
        known.update(zip(part.column(0).to_pylist(), (data[a:b] for a, b in zip(ends, ends[1:]))))
    return known


def _runs(layouts: list[bytes]) -> tuple[pa.Array, pa.Array]:
    """Each layout's runs of ids between new words, and which new word follows each run but the last."""
    flat = np.frombuffer(b"".join(layouts), np.int32)
    ends = np.cumsum([len(layout) // 4 for layout in layouts])
    gaps = np.nonzero(flat < 0)[0]
    gaps_before = np.searchsorted(gaps, ends)  # in all layouts up to each
    # A run ends at a gap or with its layout, which comes before a gap at the next one's start.
    order = np.argsort(np.concatenate([2 * gaps + 1, 2 * ends]), kind="stable")
    run_ends = np.concatenate([gaps - np.arange(len(gaps)), ends - gaps_before])[order]

    def lists(ends: np.ndarray, values: pa.Array) -> pa.Array:
        return pa.ListArray.from_arrays(np.append(0, ends).astype(np.int32), values)

    runs = lists(run_ends, pa.array(flat[flat >= 0]))
    return lists(gaps_before + np.arange(1, len(layouts) + 1), runs), lists(gaps_before, pa.array(-flat[gaps] - 1))
