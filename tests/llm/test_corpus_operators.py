"""Each corpus operator against a plain version of itself, on rows made up for these tests."""

import hashlib
import math
import os
import re
import time
import zlib
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from storelytics.llm import (
    byte_bpe,
    katz,
    mixing,
    quality_network,
    quality_rules,
    simhash,
    token_blocks,
    url_templates,
    vector_topk,
    web_archive,
)
from storelytics.session import new_run_dir

SCHEMA = "doc_id long, text string, source string, size string, kept string"
WORDS = "it's The cat sat on 12 mats and  café 你好\ttoday\n".split(" ")


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(3)
    texts = [" ".join(rng.choice(WORDS, n)) for n in (1, 5, 30, 200, 3_000)] + [None, "", " \n ", "a" * 300, "語" * 2_000]
    texts += [texts[3], texts[3] + " more", "x y " * 40]
    rows = [(i, text, None if i % 5 == 0 else f"s{i % 3}", "clash", "clash") for i, text in enumerate(texts)]
    return [*rows, rows[3], (None, "no id", "s1", None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_byte_bpe_equals_tiktoken_and_decodes(docs, empty, rows):
    tokens = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    pattern = byte_bpe.SPLIT.replace(r"\P{White_Space}", r"\S").replace(r"\p{White_Space}", r"\s")
    ranks = {token: i for i, token in enumerate(tokens)}
    plain = tiktoken.Encoding("plain", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    got = byte_bpe.decode(byte_bpe.encode(docs, tokens), tokens).collect()
    found = Counter((r.doc_id, tuple(r.ids), bytes(r.decoded)) for r in got)
    assert found == Counter((r[0], tuple(plain.encode_ordinary(r[1] or "")), (r[1] or "").encode()) for r in rows)
    assert byte_bpe.encode(empty, tokens).count() == 0


def test_texts_pass_through_python_once_to_be_encoded(docs):
    tokens = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    plan = byte_bpe.encode(docs, tokens)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("MapInArrow") == 1  # each such step keeps processes of its own beside every task


def test_long_words_are_merged_like_short_ones():
    tokens = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    ranks = {token: i for i, token in enumerate(tokens)}
    plain = tiktoken.Encoding("plain", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={})
    rng = np.random.default_rng(6)
    for text in ["", "a", "a" * 999, "中文沒有空格" * 300, *("".join(rng.choice(list("theanis é"), 400)) for _ in range(20))]:
        assert byte_bpe.merge_long(text.encode(), ranks) == plain.encode_ordinary(text)
    start = time.monotonic()
    assert b"".join(tokens[i] for i in byte_bpe.merge_long(b"thequickbrownfox" * 6_250, ranks)) == b"thequickbrownfox" * 6_250
    assert time.monotonic() - start < 60


def test_token_files_give_back_all_ids_in_order(spark, docs, empty, rows):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    path = new_run_dir(spark, "test_tokens")
    token_blocks.write_tokens(docs, file, 2, path)
    got = sorted(token_blocks.token_index(spark, path).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in got] == sorted((r[0] for r in rows), key=lambda i: -1 if i is None else i)
    assert [r.start for r in got] == [sum(x.n_tokens for x in got[:i]) for i in range(len(got))]
    plain, texts = Tokenizer.from_file(file), {r[0]: r[1] for r in rows}
    for r in got:
        ids = np.array([*plain.encode(texts[r.doc_id] or "", add_special_tokens=False).ids, 2], "<u4")
        assert (r.n_tokens, r.ids_crc32) == (len(ids), zlib.crc32(ids.tobytes()))
    token_blocks.write_tokens(empty, file, 2, path + "-empty")
    assert token_blocks.token_index(spark, path + "-empty").count() == 0


def test_words_without_ids_may_come_again(spark):
    # Made-up texts: blank lines that end in \r\n, and lone tabs and wide spaces.
    texts = ["The cat\r\n\r\n \r\nsat \t on \u3000 mats \u00a0 ."] * 40
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    path = new_run_dir(spark, "test_blank_words")
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    token_blocks.write_tokens(docs, file, 2, path)
    plain = Tokenizer.from_file(file).encode(texts[0], add_special_tokens=False).ids
    got = token_blocks.read_tokens(spark, path).collect()
    assert [np.frombuffer(r.ids, "<u4").tolist() for r in got] == [[*plain, 2]] * 40


@pytest.mark.parametrize("size", [1, 256, 1_000])
def test_blocks_keep_outliers(size):
    values = np.arange(size, dtype=np.uint32) % 70 + 9
    values[::37] = 2**32 - 1
    blocks = token_blocks.pack_blocks(values)
    starts = np.cumsum([0, *map(len, blocks)])[:-1]
    assert (token_blocks.unpack_blocks(np.frombuffer(b"".join(blocks), np.uint8), starts)[:size] == values).all()


def test_near_duplicate_groups_equal_brute_force(docs, empty, rows):
    got = simhash.near_duplicate_groups(docs).collect()
    prints = [(r[0], simhash.simhash((r[1] or "").encode(), 4)) for r in rows]
    assert Counter((r.doc_id, r.fingerprint) for r in got) == Counter(prints)
    group = {p: {p} for _, p in prints}
    for _, a in prints:
        for _, b in prints:
            if ((a ^ b) & (2**64 - 1)).bit_count() <= 4 and group[a] is not group[b]:
                group[a] |= group[b]
                group.update(dict.fromkeys(group[a], group[a]))
    first = {p: min(i for i, q in prints if q in group[p] and i is not None) for _, p in prints if any(i is not None and q in group[p] for i, q in prints)}
    assert all(r.component_id == first.get(r.fingerprint) for r in got)
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} >= set(first.values())
    assert simhash.near_duplicate_groups(empty).count() == 0


def test_documents_that_share_an_id_or_have_none_stay_apart(spark):
    def text(i):
        return " ".join(f"w{i}x{k}" for k in range(40))

    made = [(None, text(i)) for i in range(6)] + [(7, text(i)) for i in range(10, 14)]
    repeated = [made[0], made[8], (8, text(10)), (None, text(11)), (None, None), (None, "")]
    docs = spark.createDataFrame(made + repeated, "doc_id long, text string")
    kept = Counter((r.doc_id, r.text or "") for r in simhash.drop_near_duplicates(docs).collect())
    assert kept == Counter([*made, (None, "")])


def test_every_pair_within_the_distance_is_found(spark):
    flips = [0, 0b1111, 1 << 63 | 1 << 42 | 1 << 21 | 1, 0b11 << 20 | 0b11 << 41, 0b11111]
    prints = spark.createDataFrame([(f - 2**64 if f >> 63 else f,) for f in flips], "fingerprint long")
    got = {frozenset(x % 2**64 for x in row) for row in simhash.links(prints, 4, 3).collect()}
    assert got == {frozenset((a, b)) for a in flips for b in flips if a != b and (a ^ b).bit_count() <= 4}


def test_rules_count_words_in_repeated_windows(docs, empty, rows):
    def repeated(text):
        of = words(text)
        places = {}
        for i in range(len(of) - 7):
            places.setdefault(tuple(of[i : i + 8]), []).append(i)
        return len({k for at in places.values() if len(at) > 1 for i in at for k in range(i, i + 8)})

    got = quality_rules.judge_documents(docs).collect()
    assert Counter((r.doc_id, r.n_words, r.n_repeat_words) for r in got) == Counter(
        (r[0], len(words(r[1])), repeated(r[1])) for r in rows
    )
    assert quality_rules.judge_documents(empty).count() == quality_rules.apply_rules(empty).count() == 0


def test_lines_of_many_documents_go_and_copies_stay(spark):
    def own(i, n):
        letters = str.maketrans("0123456789", "qrstuvwxyz")  # digits make no difference between lines
        return " ".join(f"{i} {k}" for k in range(n // 2)).translate(letters)

    shared = "one line that stands on far too many pages of this site"
    made = [(i, f"{shared}\n{own(i, 40)}", "a") for i in range(40)] + [(100, f"{shared}\n{own(100, 4)}\n{shared} ", "a")]
    made += [(200 + i, own(7_777, 60), "a") for i in range(60)]
    kept = {r.doc_id: r.text for r in quality_rules.apply_rules(spark.createDataFrame(made, "doc_id long, text string, source string")).collect()}
    assert kept == {i: own(i, 40) for i in range(40)} | {200 + i: own(7_777, 60) for i in range(60)}


def test_pages_of_mostly_shared_lines_are_rejected(spark):
    letters = str.maketrans("0123456789", "qrstuvwxyz")  # digits make no difference between lines
    shared = "\n".join(" ".join(f"menu{line}x{k}" for k in range(30)) for line in range(3)).translate(letters)
    made = [(i, f"{shared}\n" + " ".join(f"{i}x{k}" for k in range(10)).translate(letters), "a") for i in range(40)]
    # Many copies of one of the pages do not hide that the others differ.
    made += [(100 + i, made[0][1], "a") for i in range(200)]
    got = quality_rules.judge_documents(spark.createDataFrame(made, "doc_id long, text string, source string")).collect()
    assert {(r.removed_words, r.kept) for r in got} == {(90, False)} and len(got) == len(made)


def test_mix_meets_targets_and_repeats_itself(spark, docs, empty):
    made = spark.range(3_000).select(
        F.col("id").alias("doc_id"), F.repeat(F.lit("w "), (F.col("id") % 9).cast("int")).alias("text"),
        F.when(F.col("id") % 3 > 0, F.lit("b")).when(F.col("id") % 2 == 0, F.lit("a")).alias("source"),
    )
    taken = mixing.mix_sources(made).groupBy("source").agg(F.sum(F.col("size") * F.col("copies")).alias("got"), F.first("target").alias("target"), F.max("copies").alias("most"))
    assert all(abs(r.got - r.target) <= 9 and r.most <= 2 for r in taken.collect())
    runs = [sorted(mixing.mix_sources(docs).select("doc_id", "copies").collect(), key=str) for _ in range(2)]
    assert runs[0] == runs[1] and len(runs[0]) == docs.count()
    assert mixing.take_mix(docs).columns == docs.columns
    assert mixing.mix_sources(empty).count() == 0


def test_network_learns_and_scores_every_text(spark, docs, rows):
    made = [(f"the cat {i} sat down and " * 9, 1) for i in range(60)] + [(f"#!{i} %% ** $$ " * 9, 0) for i in range(20)]
    texts = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(made)], "doc_id long, text string")
    marks = [(i, label) for i, (_, label) in enumerate(made)] + [(3, 1), (4, None), (None, 0), (-1, 1)]
    marks = spark.createDataFrame(marks, "doc_id long, label int")
    network = quality_network.fit(texts.union(texts.limit(9)), marks, steps=150)
    scores = quality_network.score_texts(network, iter([b"the cat 77 sat down and " * 200, b"#!99 %% ** $$ " * 200]))
    assert scores[0] > 0.7 > 0.3 > scores[1]
    got = quality_network.score(docs, network).collect()
    assert len(got) == len(rows) and all(0 <= r.score <= 1 for r in got)
    assert quality_network.score(docs.limit(0), quality_network.fit(texts.limit(0), marks.limit(0))).count() == 0


def test_network_equals_a_plain_convolution():
    rng = np.random.default_rng(2)
    q = quality_network
    shapes = (q.WIDTH, 256, q.FILTERS), (3 * q.FILTERS, q.HIDDEN), (q.HIDDEN,), (q.HIDDEN,), (1,)
    network = q.Network(*(rng.normal(0, 0.3, shape).astype(np.float32) for shape in shapes))
    texts = [b"", b"x", bytes(range(256)) * 3, b"a b " * 64, b"long " * 9_000]
    for text, got in zip(texts, q.score_texts(network, iter(texts))):
        cells = (len(text) + q.WIDTH - 2) // q.CELL + 1
        padded = np.frombuffer((bytes(q.WIDTH - 1) + text).ljust(cells * q.CELL + q.WIDTH - 1, b"\0"), np.uint8)
        found = sum(network.tables[i][padded[i : i + cells * q.CELL]] for i in range(q.WIDTH))
        peaks = found.reshape(cells, q.CELL, q.FILTERS).max(axis=1)
        chunks = np.array([peaks[i : i + 2].max(axis=0) for i in range(cells)])
        features = np.tanh(np.concatenate([chunks.mean(axis=0), chunks.min(axis=0), chunks.max(axis=0)]) / 2)
        hidden = np.maximum(features @ network.w1 + network.b1, 0)
        assert got == pytest.approx(1 / (1 + np.exp(-(hidden @ network.w2 + network.b2)[0])), rel=1e-3)


def test_top_matches_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    vectors = [(i, rng.integers(-9, 9, 7).tolist()) for i in range(90)]
    vectors += [(100 + i, vectors[0][1]) for i in range(40)] + [(999, None), vectors[3]]
    df = spark.createDataFrame(vectors, "vec_id long, vector array<long>")
    got = vector_topk.top_matches(df.where("vec_id % 20 = 0"), df, k=5).collect()
    real = {i: v for i, v in vectors if v}
    want = {
        (q, rank + 1, i, -score)
        for q in real if q % 20 == 0
        for rank, (score, i) in enumerate(sorted((-int(np.dot(real[q], v)), i) for i, v in real.items() if i != q)[:5])
    }
    assert {tuple(r) for r in got} == want and len(got) == len(want)
    assert vector_topk.top_matches(df.limit(0), df.limit(0)).count() == 0


def test_archives_give_back_each_payload_or_its_original(spark):
    page = "<p>WARC/1.1\r\n\r\ncafé</p>" * 9
    pages = [(5, "http://a/1", page), (3, None, page), (8, "http://a/\r\n2", page), (4, "u", "short"), (9, "u", "short"), (7, "v", None)]
    path = new_run_dir(spark, "test_archive")
    web_archive.write_captures(spark.createDataFrame(pages, "page_id long, url string, html string"), path)
    got = web_archive.assemble_captures(web_archive.read_records(spark, path)).collect()
    assert len(got) == len(pages)
    for r in got:
        page_id, html = next((i, h or "") for i, _, h in pages if r.id == f"<urn:capture:{i}>")
        revisit = page_id in (5, 8)
        assert r.response.type == ("revisit" if revisit else "response") and r.request and r.metadata
        assert bytes(r.response.payload) == (b"" if revisit else html.encode())
        assert r.response.payload_bytes == len(html.encode())
        assert r.response.headers["warc-payload-digest"] == "sha256:" + hashlib.sha256(html.encode()).hexdigest()
        assert r.response.headers.get("warc-refers-to") == ("<urn:capture:3>" if revisit else None)


def test_urls_follow_the_longest_rule_then_their_template(spark):
    urls = {
        1: ("HTTP://X.Example.NET/en/1?q", "x.example.net", "/en/1", "example.net/en/", "allow"),
        2: ("http://example.net/de/", "example.net", "/de/", "net/", "block"),
        3: ("http://internet/x", "internet", "/x", None, "allow"),
        4: ("no scheme", "", "", None, "allow"),
        5: (None, "", "", None, "allow"),
        6: ("http://a.org#/fr/", "a.org", "", None, "allow"),
    }
    pages = [(i, u[0]) for i, u in urls.items()] + [(100 + i, f"http://s.com/{'bad' if i % 2 else 'good'}/{i}") for i in range(200)]
    df = spark.createDataFrame(pages, "page_id long, url string")
    labels = spark.createDataFrame([(100 + i, 1 - i % 2) for i in range(120)], "page_id long, good int")
    got = {r.page_id: r for r in url_templates.judge_urls(df, labels).collect()}
    assert {i: (df_url[0], *[got[i][c] for c in ("host", "path", "rule", "verdict")]) for i, df_url in urls.items()} == urls
    assert all(got[100 + i].verdict == ("block" if i % 2 else "allow") for i in range(200))
    assert url_templates.judge_urls(df.limit(0)).count() == 0


def test_deep_branches_are_told_apart(spark):
    urls = [f"http://s.com/a/b/c/d/{'bad' if i % 2 else 'good'}/{i}" for i in range(200)] + ["http://s.com/" + "x/" * 300]
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(120)], "page_id long, good int")
    judged = url_templates.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), labels)
    got = {r.page_id: (r.template, r.verdict) for r in judged.collect()}
    assert got.pop(200) == ("/*" * 300, "allow")
    assert set(got.values()) == {("/a/b/c/d/bad/*", "block"), ("/a/b/c/d/good/*", "allow")} and len(got) == 200


def test_a_bad_host_blocks_no_other(spark):
    pages = [(i, f"http://bad.net/x/{i}") for i in range(300)] + [(1_000 + i, f"http://other.com/y/{i}") for i in range(20)]
    judged = url_templates.judge_urls(spark.createDataFrame(pages, "page_id long, url string")).collect()
    assert {(r.host, r.verdict) for r in judged} == {("bad.net", "block"), ("other.com", "allow")}


def test_scores_equal_a_plain_model_whose_chances_sum_to_one(spark, docs, rows):
    made = [f"a b c{i % 7} D{i % 5} a" * (i % 3) for i in range(50)] + [r[1] for r in rows[:5]]
    training = spark.createDataFrame([(text,) for text in made], "text string")
    model = katz.KatzModel(training, new_run_dir(spark, "test_katz"), parts=3)

    def tokens(text):
        return [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in words(text)] + ["<end>"]

    def pairs(text):
        return list(zip(["<start>", *tokens(text)[:-1]], tokens(text)))

    single, double = Counter(w for t in made for w in tokens(t)), Counter(p for t in made for p in pairs(t))
    of_single, of_double = katz._discounts(Counter(single.values())), katz._discounts(Counter(double.values()))
    total = sum(single.values())
    known = {w: n * of_single[min(n, 6)] / total for w, n in single.items()}

    def chance(before, word):
        seen = {w: n for (h, w), n in double.items() if h == before}
        if word in seen:
            return seen[word] * of_double[min(seen[word], 6)] / sum(seen.values())
        alone = known.get(word, 1 - sum(known.values()))
        if not seen:
            return alone
        left = 1 - sum(n * of_double[min(n, 6)] for n in seen.values()) / sum(seen.values())
        return alone * left / (1 - sum(known[w] for w in seen))

    for before in ("a", "b", "<start>", "never seen"):
        assert sum(chance(before, w) for w in [*known, "unknown"]) == pytest.approx(1)
    got = model.score(docs).collect()
    assert Counter((r.doc_id, r.n_tokens) for r in got) == Counter((r[0], len(tokens(r[1]))) for r in rows)
    want = {r[0]: sum(math.log10(chance(*pair)) for pair in pairs(r[1])) for r in rows if len(words(r[1])) < 500}
    assert all(r.score == pytest.approx(want[r.doc_id]) for r in got if r.doc_id in want)


def test_scores_come_block_by_block(spark):
    docs = spark.range(40).select(F.col("id").alias("doc_id"), F.lit("a b c a b").alias("text")).repartition(4)
    model = katz.KatzModel(docs, new_run_dir(spark, "test_katz_blocks"), parts=1)
    pairs, *blocks = model._by_part(docs).toArrow().combine_chunks().to_batches(max_chunksize=1)
    read = []
    scores = katz._look_up(model._shared(), (read.append(x) or x for x in [pairs, *blocks]))
    assert next(scores).num_rows < 40 and len(read) == 2
    assert len(blocks) == 4 == 1 + len(list(scores))
