"""A Katz backoff model of word pairs: train it on a corpus, keep it in tables, score texts with it.

A word's probability after another is its discounted share of the pairs seen
there; a pair never seen gets the word's own probability times the context's
backoff weight, and a word never seen the mass that discounting left for all
unknown words together. Weights are exact: each context's probabilities sum to 1.

Words are 64-bit hashes. The counts of the most frequent words are known to every
task. A pair is kept in the part of its second word or, where that is frequent
and would make a part too large, of both words; so a part knows all that the
probability of its pairs needs, but for the context's weight.
"""

from __future__ import annotations

from collections.abc import Iterator
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The frequent words; a table of 2 MB.
FREQUENT = 1 << 17
#: Counts up to this one are discounted.
DISCOUNTED = 5
#: Tasks work on so many bytes of text at once, or on one text.
STEP_BYTES = 4 << 20
START, END = np.uint64((1 << 63) + 1), np.uint64((1 << 63) + 2)
TOP = np.uint64(1 << 63)


class KatzModel:
    """A trained model: tables of pairs and contexts below ``path``, and what all tasks need."""

    def __init__(self, docs: DataFrame, path: str, parts: int | None = None) -> None:
        """Count ``docs`` (text; null counts as empty) and write the tables below ``path``."""
        self.spark, self.path = docs.sparkSession, path
        self.parts = parts or int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        texts = docs.select(F.lit(0).alias("doc_id"), F.col("text").cast("binary").alias("text"))

        texts.mapInArrow(_count_words, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).write.parquet(
            f"{path}/words"
        )
        words = self.spark.read.parquet(f"{path}/words")
        self.tokens, self.vocabulary = (x or 0 for x in words.agg(F.sum("n"), F.count("*")).first())
        top = words.orderBy(F.desc("n"), "word").limit(FREQUENT).toPandas().sort_values("word", key=_unsigned)
        self.frequent = _unsigned(top["word"]).to_numpy(), top["n"].to_numpy(np.int64)
        self.word_discounts = _discounts(dict(words.where(f"n <= {DISCOUNTED + 1}").groupBy("n").count().collect()))
        kept = F.element_at(F.array(*map(F.lit, self.word_discounts[1:].tolist())), F.least("n", F.lit(DISCOUNTED + 1)).cast("int"))
        used = words.agg(F.sum(F.col("n") * kept)).first()[0] or 0.0
        self.unknown = 1 - used / self.tokens if self.tokens else 1.0

        _packed_pairs(texts, self.frequent, self.parts, False).groupBy("part").applyInPandas(
            _merge_pairs, "part int, size long, first binary, second binary, n binary, counts array<long>"
        ).write.parquet(f"{path}/pairs")
        pairs = self.spark.read.parquet(f"{path}/pairs")
        rows = pairs.select(F.posexplode("counts").alias("n", "words")).groupBy("n").agg(F.sum("words")).collect()
        self.pair_discounts = _discounts({n + 1: words for n, words in rows})
        self._write_contexts(pairs)

    def _write_contexts(self, pairs: DataFrame) -> None:
        """Per first word, log10 of count * backoff weight."""
        model = self._shared()

        def sums(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for frame in frames:
                for row in frame.itertuples():
                    first, second, n = _unpack_pairs(row)
                    words, at = np.unique(first, return_inverse=True)
                    chance = _word_chance(model, _word_counts(model, _rare_counts(second, n), second))
                    left = n * (1 - model["pair_discounts"][np.minimum(n, DISCOUNTED + 1)])
                    yield pd.DataFrame(
                        {
                            "word": words.view(np.int64),
                            "left": np.bincount(at, left),
                            "seen": np.bincount(at, chance),
                        }
                    )

        (
            pairs.mapInPandas(sums, "word long, left double, seen double")
            .groupBy("word")
            .agg(F.sum("left").alias("left"), F.sum("seen").alias("seen"))
            # Rounding may bring a sum of chances to 1; some mass always stays for unknown words.
            .select("word", F.log10(F.col("left") / F.greatest(1 - F.col("seen"), F.lit(1e-12))).alias("weight"))
            .write.parquet(f"{self.path}/contexts")
        )

    def _shared(self) -> dict:
        names = ("tokens", "vocabulary", "frequent", "word_discounts", "pair_discounts", "unknown")
        return {name: getattr(self, name) for name in names}

    def score(self, docs: DataFrame) -> DataFrame:
        """Log10 probabilities of whole texts, a row per input row.

        Returns doc_id (long), n_tokens, n_known, base_score and score. Every text
        ends with an end token, so empty and null texts have a score, too. The base
        score is that of single words with 0.1 added to every count.
        """
        model = self._shared()
        found = self._by_part(docs).mapInArrow(
            lambda batches: _look_up(model, batches),
            "row long, doc_id long, context long, n_tokens long, n_known long, base_score double, score double",
        )
        weights = self.spark.read.parquet(f"{self.path}/contexts")
        joined = found.join(weights, found["context"] == weights["word"], "left")
        own = F.col("context").isNull()
        starts = np.log10(max(1, int(self._count_of(END))))
        return (
            joined.groupBy("row", "doc_id")
            .agg(
                F.sum(F.when(own, F.col("n_tokens")).otherwise(0)).alias("n_tokens"),
                F.sum("n_known").alias("n_known"),
                F.sum("base_score").alias("base_score"),
                (
                    F.sum(F.col("score") + F.coalesce(F.col("weight") * F.col("n_tokens"), F.lit(0.0))) - F.lit(float(starts))
                ).alias("score"),
            )
            .drop("row")
        )

    def _by_part(self, docs: DataFrame) -> DataFrame:
        """Of each part its trained pairs, and behind them the pairs of ``docs`` in blocks of texts."""
        texts = docs.select(
            F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"), F.monotonically_increasing_id().alias("row")
        )
        asked = _packed_pairs(texts, self.frequent, self.parts, True)
        pairs = self.spark.read.parquet(f"{self.path}/pairs").drop("counts")
        both = pairs.unionByName(asked, allowMissingColumns=True)
        return both.repartition("part").sortWithinPartitions("part", F.isnotnull("docs"))

    def _count_of(self, word: np.uint64) -> int:
        return int(_frequent_counts(self.frequent, _code(self.frequent, np.array([word])))[0])


def _look_up(model: dict, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Scores by document; of unseen pairs also the context whose weight is missing.

    Holds the trained pairs of one part, and yields the scores of each block of
    texts before it turns to the next, so memory does not grow with the texts.
    """
    end = _code(model["frequent"], np.array([END]))[0]
    no_pairs = np.empty(0, np.uint64), np.empty(0, np.uint64), np.empty(0, np.int64)
    part = None
    for batch in batches:
        for i in range(batch.num_rows):
            row = SimpleNamespace(**{name: batch.column(name)[i].as_py() for name in ("part", "size", "first", "second", "n", "docs")})
            if row.part != part:
                part = row.part
                first, second, n = no_pairs if row.docs else _unpack_pairs(row)
                keys = _mix(first, second)
                order = np.argsort(keys)
                keys, counts, rare = keys[order], n[order], _rare_counts(second, n)
            if not row.docs:
                continue
            q_first, q_second, times = _unpack_pairs(row)
            doc = _unpack(row.docs, np.int32, row.size)
            rows, ids = batch.column("rows")[i].values, batch.column("doc_ids")[i].values
            wanted = _mix(q_first, q_second)
            at = np.minimum(np.searchsorted(keys, wanted), max(len(keys) - 1, 0))
            pair = np.where(keys[at] == wanted, counts[at], 0) if len(keys) else np.zeros(len(wanted), np.int64)
            word = _word_counts(model, rare, q_second)
            base = np.log10((word + 0.1) / (model["tokens"] + 0.1 * (model["vocabulary"] + 1)))
            discounted = pair * model["pair_discounts"][np.minimum(pair, DISCOUNTED + 1)]
            score = np.log10(np.where(pair > 0, discounted, _word_chance(model, word)))
            # Each word but the end is the context of the token after it: its count divides that token's share.
            divides = (word > 0) & (q_second != end)
            score -= np.where(divides, np.log10(np.maximum(word, 1)), 0)
            missing = np.nonzero(pair == 0)[0]
            size, none = len(rows), np.zeros(len(missing))
            whose = pa.array(np.append(np.arange(size), doc[missing]))
            contexts = [pa.nulls(size, pa.int64()), pa.array(q_first[missing].view(np.int64))]
            columns = {
                "row": rows.take(whose),
                "doc_id": ids.take(whose),
                "context": pa.concat_arrays(contexts),
                "n_tokens": np.append(np.bincount(doc, times, size), times[missing]).astype(np.int64),
                "n_known": np.append(np.bincount(doc, times * (word > 0), size), none).astype(np.int64),
                "base_score": np.append(np.bincount(doc, times * base, size), none),
                "score": np.append(np.bincount(doc, times * score, size), none),
            }
            yield pa.RecordBatch.from_arrays([pa.array(x) if isinstance(x, np.ndarray) else x for x in columns.values()], list(columns))


def _unsigned(column: pd.Series) -> pd.Series:
    return column.astype(np.int64).astype(np.uint64) if len(column) else column.astype(np.uint64)


def _discounts(words_with: dict[int, int]) -> np.ndarray:
    """What share of a count remains, by count; by Good-Turing where its formula gives shares below 1.

    Few counts can defeat the formula. Then a constant, which it tends to, is taken off each count.
    """
    of = [0] + [words_with.get(r, 0) for r in range(1, DISCOUNTED + 2)]
    shares = np.ones(DISCOUNTED + 2)
    counts = np.arange(1, DISCOUNTED + 1)
    if all(of[1:]):
        rest = (DISCOUNTED + 1) * of[DISCOUNTED + 1] / of[1]
        adjusted = np.array([(r + 1) * of[r + 1] / of[r] / r for r in counts])
        if rest < 1 and (((adjusted - rest) / (1 - rest) > 0) & (adjusted < 1)).all():
            shares[1:-1] = (adjusted - rest) / (1 - rest)
            return shares
    constant = of[1] / (of[1] + 2 * of[2]) if of[1] and of[2] else 0.5
    shares[1:] = 1 - constant / np.arange(1, DISCOUNTED + 2)
    return shares


def _tokens(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The hashed words of each text and an end token; and whose token each is."""
    hashes, owners = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
    for i, text in enumerate(texts):
        data = np.frombuffer(text, np.uint8)
        at = 0
        while at < len(data):
            stop = at + STEP_BYTES
            while stop < len(data) and not _IS_SPACE[data[stop]]:
                stop += 1  # never inside a word
            hashes.append(_hash_words(data[at:stop]))
            owners.append(np.full(len(hashes[-1]), i))
            at = stop
    words, owner = np.concatenate(hashes), np.concatenate(owners)
    tokens = np.full(len(words) + len(texts), END)
    tokens[np.arange(len(words)) + owner] = words
    counts = np.bincount(owner, minlength=len(texts)) + 1
    return tokens, np.repeat(np.arange(len(texts)), counts)


_IS_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
_LETTERS = np.random.default_rng(1).integers(0, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_LETTERS[65:91] = _LETTERS[97:123]  # A-Z count as a-z
_LETTERS[_IS_SPACE] = 0
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def _hash_words(data: np.ndarray) -> np.ndarray:
    """A hash with the top bit set of each run of bytes other than white space."""
    inside = ~_IS_SPACE[data]
    starts = np.nonzero(inside & ~np.concatenate([[False], inside[:-1]]))[0]
    if not len(starts):
        return np.empty(0, np.uint64)
    spans = np.diff(np.append(starts, len(data)))
    place = np.arange(starts[0], len(data)) - np.repeat(starts, spans)
    powers = np.cumprod(np.full(int(spans.max()), _FACTOR))
    values = _LETTERS[data[starts[0] :]] * powers[place]
    return _spread(np.add.reduceat(values, starts - starts[0])) | TOP


def _spread(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(29))


def _mix(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return _spread(first * _FACTOR + _spread(second))


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Rows and their texts in groups of about STEP_BYTES."""
    for batch in batches:
        texts = [text.as_py() or b"" for text in batch.column(1)]
        ends = np.cumsum([len(t) for t in texts])
        cuts = np.unique(np.append(np.searchsorted(ends, np.arange(STEP_BYTES, ends[-1] if len(ends) else 0, STEP_BYTES)), len(texts)))
        at = 0
        for cut in cuts.tolist():
            if cut > at:
                yield batch.slice(at, cut - at), texts[at:cut]
                at = cut


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, texts in _groups(batches):
        words, n = np.unique(_tokens(texts)[0], return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n)], ["word", "n"])


def _code(frequent: tuple[np.ndarray, np.ndarray], words: np.ndarray) -> np.ndarray:
    """A frequent word's place in the table; other words keep their hash."""
    hashes = frequent[0]
    if not len(hashes):
        return words
    at = np.minimum(np.searchsorted(hashes, words), len(hashes) - 1)
    return np.where(hashes[at] == words, at.astype(np.uint64), words)


def _frequent_counts(frequent: tuple[np.ndarray, np.ndarray], codes: np.ndarray) -> np.ndarray:
    """Counts of frequent words, 0 for others."""
    return np.append(frequent[1], 0)[np.minimum(codes, np.uint64(len(frequent[1]))).astype(np.int64)]


def _rare_counts(second: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words of a part that are not frequent, and their counts, from the part's own pairs."""
    rare = second >= TOP
    words, at = np.unique(second[rare], return_inverse=True)
    return words, np.bincount(at, n[rare], len(words)).astype(np.int64)


def _word_counts(model: dict, rare: tuple[np.ndarray, np.ndarray], codes: np.ndarray) -> np.ndarray:
    """Counts of words: of frequent ones from the table, of others from ``rare``."""
    counts = _frequent_counts(model["frequent"], codes)
    words, totals = rare
    if len(words):
        place = np.minimum(np.searchsorted(words, codes), len(words) - 1)
        counts = np.where(words[place] == codes, totals[place], counts)
    return counts


def _word_chance(model: dict, counts: np.ndarray) -> np.ndarray:
    share = counts * model["word_discounts"][np.minimum(counts, DISCOUNTED + 1)] / max(1, model["tokens"])
    return np.where(counts > 0, share, model["unknown"])


def _packed_pairs(texts: DataFrame, frequent, parts: int, by_text: bool) -> DataFrame:
    """Pairs of neighbouring tokens and how often they occur, packed by part; with ``by_text``, in each text."""
    shared = texts.sparkSession.sparkContext.broadcast(frequent)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, of_group in _groups(batches):
            tokens, owner = _tokens(of_group)
            before = np.roll(tokens, 1)
            before[np.append(0, np.nonzero(np.diff(owner))[0] + 1)] = START
            second, first = _code(shared.value, tokens), _code(shared.value, before)
            part = np.where(second < TOP, _mix(first, second), _spread(second)) % np.uint64(parts)
            order = np.lexsort((owner, first, second, part) if by_text else (first, second, part))  # packs well
            first, second, part, owner = first[order], second[order], part[order], owner[order]
            new = (np.diff(first) != 0) | (np.diff(second) != 0)
            if by_text:
                new |= np.diff(owner) != 0
            at = np.append(0, np.nonzero(new)[0] + 1)
            n = np.diff(np.append(at, len(first)))
            first, second, part, owner = first[at], second[at], part[at], owner[at]
            edges = np.searchsorted(part, np.arange(parts + 1))
            rows = []
            for p in range(parts):
                a, b = edges[p], edges[p + 1]
                if a == b:
                    continue
                row = {"part": p, "size": b - a, "first": _pack(first[a:b]), "second": _pack(second[a:b]), "n": _pack(n[a:b])}
                if by_text:
                    texts_here, doc = np.unique(owner[a:b], return_inverse=True)
                    taken = batch.take(pa.array(texts_here))
                    row |= {"docs": _pack(doc.astype(np.int32)), "rows": taken.column(2), "doc_ids": taken.column(0)}
                    row |= {name: row[name].to_pylist() for name in ("rows", "doc_ids")}
                rows.append(row)
            yield pa.RecordBatch.from_pylist(rows, schema)

    fields = {"part": pa.int32(), "size": pa.int64(), "first": pa.binary(), "second": pa.binary(), "n": pa.binary()}
    types = "part int, size long, first binary, second binary, n binary"
    if by_text:
        fields |= {"docs": pa.binary(), "rows": pa.list_(pa.int64()), "doc_ids": pa.list_(pa.int64())}
        types += ", docs binary, rows array<long>, doc_ids array<long>"
    schema = pa.schema(fields)
    return texts.mapInArrow(pack, types)


def _merge_pairs(frame: pd.DataFrame) -> pd.DataFrame:
    """One row with all pairs of a part, and how many have each small count."""
    first, second, n = (np.concatenate(x) for x in zip(*map(_unpack_pairs, frame.itertuples())))
    keys, at, where = np.unique(_mix(first, second), return_index=True, return_inverse=True)
    order = np.lexsort((first[at], second[at]))
    n, at = np.bincount(where, n).astype(np.int64)[order], at[order]
    counts = np.bincount(np.minimum(n, DISCOUNTED + 2), minlength=DISCOUNTED + 3)[1 : DISCOUNTED + 2]
    return pd.DataFrame(
        {
            "part": [frame["part"].iloc[0]],
            "size": [len(keys)],
            "first": [_pack(first[at])],
            "second": [_pack(second[at])],
            "n": [_pack(n)],
            "counts": [counts.tolist()],
        }
    )


def _pack(values: np.ndarray) -> bytes:
    """Compress an array byte by byte of its numbers, the equal high bytes together."""
    planes = values.view(np.uint8).reshape(len(values), -1).T.tobytes()
    return pa.compress(planes, codec="zstd", asbytes=True)


def _unpack(data: bytes, kind: type, size: int) -> np.ndarray:
    width = np.dtype(kind).itemsize
    planes = pa.decompress(data, decompressed_size=size * width, codec="zstd", asbytes=True)
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(width, size).T).view(kind)[:, 0]


def _unpack_pairs(row) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return (
        _unpack(row.first, np.uint64, row.size),
        _unpack(row.second, np.uint64, row.size),
        _unpack(row.n, np.int64, row.size),
    )
