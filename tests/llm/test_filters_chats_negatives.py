"""Filter audit, chat formatting and hard negatives against plain versions, on rows made up for these tests."""

import hashlib
import itertools
import re
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from storelytics.llm import chat_format, filter_audit, hard_negatives
from storelytics.session import new_run_dir

# Made-up texts: plain ones, shouted ones, one-word ones, and some without any word.
TEXTS = ["a b c d", "a a a a b", "SHOUT it", "price is $5", "", None, " \n ", "a b c d", "x", "a b c d", "é É ü b", "w " * 3_000]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, None if i % 4 == 0 else f"s{i % 3}", "clash") for i, text in enumerate(TEXTS * 3)]
    rows += [rows[2], (None, "a b c d", "s1", None), (None, "only without an id", "", None)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, n_words string")


def plain_measures(rows):
    first = {}
    for row in rows:
        if row.doc_id is not None:
            first[row.text or ""] = min(first.get(row.text or "", row.doc_id), row.doc_id)
    for row in rows:
        text = row.text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        copy = row.doc_id is not None and first[text] < row.doc_id
        yield (row.doc_id, row.source, len(words), len(set(words)), len(re.findall("[A-Z]", text)), len(text),
               bool(re.search(r"[#$%&*|]", text)), copy)


def test_document_measures_equal_a_plain_count(docs):
    columns = ["doc_id", "source", "n_words", "n_distinct_words", "n_capitals", "n_chars", "symbols", "copy"]
    got = [tuple(row) for row in filter_audit.measure_documents(docs).select(columns).collect()]
    assert sorted(got, key=str) == sorted(plain_measures(docs.collect()), key=str)
    assert filter_audit.measure_documents(docs.limit(0)).count() == 0


def test_every_order_of_filters_equals_applying_them_one_by_one(spark):
    rng = np.random.default_rng(5)
    rows = [(["x", "y", None][i % 3], *map(bool, rng.random(5) < 0.3)) for i in range(200)] + [("z", None, True, None, None, None)]
    table = spark.createDataFrame(rows, "part string, a boolean, b boolean, c boolean, good boolean, kept boolean")
    failures = {"A": F.col("a"), "B": F.col("b"), "C": F.col("c")}
    got = filter_audit.audit_filters(table, F.col("part"), failures, {"good": F.col("good")}).collect()

    want = {}
    for part in {"x", "y", "", "z"}:
        mine = [dict(zip("ABCg", row[1:5])) for row in rows if (row[0] or "") == part]
        removals = defaultdict(int)
        for order in itertools.permutations("ABC"):
            left = mine
            for step, name in enumerate(order, 1):
                gone = [d for d in left if d[name]]
                left = [d for d in left if not d[name]]
                removals[name] += len(gone)
                failing = [d for d in mine if d[name]]
                alone = [d for d in failing if sum(bool(d[other]) for other in "ABC") == 1]
                good = sum(bool(d["g"]) for d in gone)
                want[part, "".join(order), step] = [name, len(left), len(gone), len(failing) - len(gone), len(alone), good]
        for key, values in want.items():
            if key[0] == part:
                values.append(removals[values[0]])
    assert len(got) == len(want)
    for row in got:
        values = [row["filter"], row.kept, row.removed, row.redundant, row.unique_fails, row.good_lost, row.shapley]
        assert values == want[row.part, row.filter_order, row.step]
    assert filter_audit.audit_filters(table.limit(0), F.col("part"), failures, {}).count() == 0
    with pytest.raises(ValueError):
        filter_audit.audit_filters(table, F.col("part"), {}, {})


# Strings made of pieces of markers, so that they conflict with the grammar in many ways.
pieces = st.sampled_from(["[INST]", "[/INST]", "<s>", "</s>", "<", "[", "\\", "/s>", "<SYS>>", "<</SYS>>", "[TURN]", "TEXT]", "a", " ", "\n", "é"])
contents = st.lists(pieces, max_size=6).map("".join)
roles = st.sampled_from(["user", "assistant", "system", "", "tool", "[TEXT]"])


@given(st.lists(st.tuples(roles, contents), max_size=5))
def test_any_turns_come_back_from_their_format(turns):
    text, spans = chat_format.render(turns)
    assert chat_format.parse(text) == turns
    said = [content for role, content in turns if role == "assistant"]
    assert [chat_format.unescape(text[start:end]) for start, end in spans] == said


def test_texts_without_markers_stay_as_they_are_and_broken_formats_are_refused():
    text, spans = chat_format.render([("user", "a < b \\ [x]"), ("assistant", "yes")])
    assert text == "[INST]a < b \\ [x][/INST]<s>yes</s>" and spans == [(27, 30)]
    for broken in ("text", "<s>open", "[TURN]tool[/TURN]"):
        with pytest.raises(ValueError):
            chat_format.parse(broken)


def test_chats_are_read_back_from_files(spark, monkeypatch):
    monkeypatch.setattr(chat_format, "PIECE", 50)
    # Made-up turns: one chat holds a third of all rows, others lack ids, roles, texts or turn numbers.
    rows = [(1, i, ("user", "assistant")[i % 2], f"line {i} </s> [INST]", 0) for i in range(100)]
    rows += [(chat, turn, role, text, 0) for chat in range(2, 40) for turn, role, text in
             [(0, "system", "be kind"), (1, "user", None), (1, "user", None), (None, None, "x"), (2, "assistant", "y" * chat)]]
    rows += [(None, 0, "assistant", "no id", 0), (None, 1, "user", "", 0)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, piece int")
    path = new_run_dir(spark, "test_chats")
    chat_format.write_chats(table.repartition(7), path)
    got = {row.conv_id: tuple(row)[1:] for row in chat_format.read_chats(spark, path).collect()}

    chats = defaultdict(list)
    for chat, turn, role, text, _ in rows:
        chats[chat].append((-1 if turn is None else turn, role or "", text or ""))
    assert got.keys() == chats.keys()
    for chat, turns in chats.items():
        turns.sort()
        said = "".join(f"{role}\n{text}\n" for _, role, text in turns)
        loss = "".join(text for _, role, text in turns if role == "assistant")
        digests = [hashlib.sha256(s.encode()).hexdigest() for s in (said, loss)]
        assert got[chat][:4] == (len(turns), digests[0], len(loss), digests[1])
        assert got[chat][4] >= len(loss)
    assert spark.read.parquet(path).where("conv_id = 1").count() > 10

    empty = new_run_dir(spark, "test_chats")
    chat_format.write_chats(table.limit(0), empty)
    assert chat_format.read_chats(spark, empty).count() == 0


def plain_negatives(rows, anchors, percent=80):
    rows = list({(i, label, tuple(v)): None for i, label, v, _ in rows if None not in (i, label, v) and None not in v})
    width = max(len(v) for _, _, v in rows)
    matrix = np.array([v + (0,) * (width - len(v)) for _, _, v in rows])
    ids, labels = np.array([r[0] for r in rows]), np.array([r[1] for r in rows])
    found = []
    for a in np.flatnonzero(np.isin(ids, anchors)):
        scores = matrix @ matrix[a]
        order = np.lexsort((ids, -scores))
        for p in [i for i in order if labels[i] == labels[a] and ids[i] != ids[a]][:5]:
            near = [i for i in order if labels[i] != labels[a] and percent * scores[p] <= 100 * scores[i] <= 100 * scores[p]]
            found += [(ids[a], ids[p], rank, ids[i], scores[p], scores[i]) for rank, i in enumerate(near[:5], 1)]
    return sorted(found)


@pytest.mark.parametrize("block", [30, 4_096])
def test_hard_negatives_equal_a_full_comparison(spark, monkeypatch, block):
    monkeypatch.setattr(hard_negatives, "CANDIDATE_BLOCK", block)
    monkeypatch.setattr(hard_negatives, "ANCHOR_BLOCK", 4)
    rng = np.random.default_rng(1)
    centre = rng.integers(-5, 20, 20)
    rows = [(i, i % 3, (centre + rng.integers(-9, 9, 20)).tolist(), 0) for i in range(300)]
    # A third of the rows are one vector; others are short, opposite, repeated or unusable.
    rows += [(i, i % 2, centre.tolist(), 0) for i in range(300, 450)]
    rows += [(500, 1, centre[:5].tolist(), 0), (501, 7, centre.tolist(), 0), (502, 1, (-centre).tolist(), 0), rows[0], rows[1]]
    rows += [(503, None, [1], 0), (504, 1, None, 0), (505, 1, [1, None], 0), (None, 1, [1], 0), (506, 1, [], 0)]
    table = spark.createDataFrame(rows, "vec_id long, label int, vector array<long>, block int")
    got = hard_negatives.mine_negatives(table.where("vec_id % 25 = 0 or vec_id > 500"), table, strides=3)
    anchors = [i for i in range(507) if i % 25 == 0 or i > 500]
    assert sorted(map(tuple, got.collect())) == plain_negatives(rows, anchors)


def test_hard_negatives_of_nothing(spark):
    empty = spark.createDataFrame([], "vec_id long, label int, vector array<long>")
    one = spark.createDataFrame([(0, 1, [1, 2])], empty.schema)
    assert hard_negatives.mine_negatives(empty, empty).count() == 0
    assert hard_negatives.mine_negatives(one, one).count() == 0
    assert hard_negatives.mine_negatives(one, empty).count() == 0
