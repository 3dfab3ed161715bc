"""Corpus operators against brute-force versions, round trips and held-out rows, on invented text with odd rows."""

import hashlib
import os
import pickle
import re
import time
import tracemalloc
import zlib
from collections import Counter
from types import SimpleNamespace

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from streamlens.llm import (
    common,
    components,
    exact_dedup,
    hamming_search,
    jaccard_join,
    language,
    main_text,
    packing,
    quality,
    repeats,
    subwords,
    url_filter,
)
from streamlens.llm.pieces import PieceTable, read_model

SCHEMA = "doc_id long, text string, source string, lang string, score string, row string, key string"


@pytest.fixture(scope="module")
def texts():
    """Invented sentences, near copies, repeats, a very long text, ties, nulls and empty texts."""
    rng = np.random.default_rng(3)
    words = ["ka", "lo", "Mira", "tune", "össe", "vald", "pek", "rimo", "sut", "ny", "dor", "elb"]
    rows = []
    for i in range(60):
        rows.append((i, " ".join(rng.choice(words, rng.integers(1, 160)))))
    base = rows[5][1] + " " + " ".join(rng.choice(words, 150))
    rows += [(100 + i, base + f" end{i // 2}") for i in range(8)] + [(120, base.upper())]
    rows += [(200, None), (201, ""), (202, " \n\t "), (203, "a" * 3000), (204, "long " * 30000), (None, "no id here"), (7, rows[7][1])]
    return rows


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None if i == 3 else f"s{(i or 0) % 3}", "xx", "own", "r", "k") for i, t in texts]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def ordered(rows):
    return sorted((tuple(r) for r in rows), key=str)


def test_exact_copies_equal_sql(docs, none):
    documents = docs.select("doc_id", "text").toPandas().astype({"doc_id": "Int64"})
    want = duckdb.sql(exact_dedup.COPIES_SQL.replace("FROM documents", "FROM documents WHERE doc_id IS NOT NULL")).fetchall()
    assert len(documents) == docs.count()
    got = exact_dedup.exact_copies(docs.where("doc_id IS NOT NULL")).collect()
    assert ordered(got) == ordered(want)
    assert exact_dedup.exact_copies(docs).count() == docs.count()
    assert exact_dedup.exact_copies(none).count() == 0


def sets_of(texts, size):
    for _, t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        yield {tuple(w[k : k + size]) for k in range(max(1, len(w) - size + 1))} if w else set()


@pytest.mark.parametrize("size, percent", [(4, 85), (1, 60)])
def test_similar_groups_equal_all_pairs(docs, none, texts, size, percent):
    sets, root = list(sets_of(texts, size)), list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= percent * len(a | b):
                old, new = root[i], root[j]
                root = [new if r == old else r for r in root]
    first = {r: min((texts[i][0] for i in range(len(texts)) if root[i] == r and texts[i][0] is not None), default=None) for r in root}
    want = [(texts[i][0], len(sets[i]), first[root[i]]) for i in range(len(texts))]
    assert ordered(jaccard_join.similar_groups(docs, size, percent).collect()) == ordered(want)
    assert jaccard_join.similar_groups(none, size, percent).count() == 0


def test_similar_groups_of_very_few_words(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, "A b"), (3, "c"), (4, None)], "doc_id long, text string").coalesce(1)
    assert ordered(jaccard_join.similar_groups(docs).collect()) == [(1, 1, 1), (2, 1, 1), (3, 1, 3), (4, 0, 4)]


def test_sketches_of_many_small_sets_need_little_memory():
    values, starts = np.arange(10_000, dtype=np.uint64), np.arange(10_001)
    tracemalloc.start()
    try:
        sketch = jaccard_join.parity(values, starts, 64)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert np.bitwise_count(sketch.view(np.uint64)).sum(1).tolist() == [1] * 10_000
    assert peak < 10 * sketch.nbytes


def test_packing_a_vector_takes_no_copy_of_it():
    vector = np.zeros(2**22, np.uint32)
    common.packed_rows("counts", [vector[:1]])  # loads modules
    tracemalloc.start()
    try:
        common.packed_rows("counts", [vector])
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < vector.nbytes / 4


def test_filters_of_many_partitions_take_few_vectors(spark, monkeypatch):
    merged, partitions = common.merged, []
    monkeypatch.setattr(common, "merged", lambda rows, *how: partitions.append(rows.rdd.getNumPartitions()) or merged(rows, *how))
    packed = common.id_filter(spark.range(0, 1000, 1, 200))
    assert partitions[0] <= common.LEAST_TASKS
    assert common.may_pass(packed, np.arange(1000)).all()
    assert common.may_pass(packed, np.arange(1000, 100_000)).mean() < 0.01


def test_a_node_at_the_edge_of_a_group_meets_several_members(spark):
    # Node 0 shares ten lists with a group of 200 nodes.
    lists = spark.range(2010).selectExpr("id % 10 AS key", "id div 10 AS node")
    sketch = [f"0L AS s{k}" for k in range(jaccard_join.SKETCH)]
    details = spark.range(201).selectExpr("id AS node", "100L AS n", *sketch)
    labels = spark.range(1, 201).selectExpr("id AS node", "1L AS component")
    pairs = jaccard_join.candidates(lists, details, labels, 2, 85).where("a = 0").collect()
    assert 2 <= len({b for _, b in pairs}) == len(pairs) <= jaccard_join.PARTNERS


@pytest.mark.parametrize("lot", [7, 10_000])
def test_components_in_one_lot_and_in_many(spark, monkeypatch, lot):
    monkeypatch.setattr(components, "LINKS", lot)
    # A chain of 40 nodes, a star and a pair; some links occur twice or lead to their own node.
    links = [(i, i + 1) for i in range(40)] + [(199, i) for i in range(100, 120)] + [(301, 300), (300, 301), (5, 5), (3, 2)]
    got = components.components(spark.createDataFrame(links, "a long, b long").repartition(3)).collect()
    assert ordered(got) == ordered([(i, 0) for i in range(41)] + [(i, 100) for i in [*range(100, 120), 199]] + [(300, 300), (301, 300)])


def test_lists_of_repeated_rows_stay_apart(spark):
    # Two lists with the same ends and another member between them; every row occurs twice.
    rows = [(1, 1, [10, 20]), (2, 2, [10]), (3, 3, [20]), (9, 9, [10, 20])] * 2
    lists = jaccard_join.shared_lists(spark.createDataFrame(rows, "doc_id long, node long, keys array<long>")).collect()
    assert ordered(lists) == [(10, 1), (10, 2), (10, 9), (20, 1), (20, 3), (20, 9)]


@pytest.mark.parametrize("length", [64, 400])
def test_repeats_equal_a_count_of_all_strings(docs, none, texts, length):
    raw, seen = [(t or "").encode() for _, t in texts], {}
    for t in raw:
        for i in range(len(t) - length + 1):
            h = zlib.crc32(t[i : i + length]), zlib.adler32(t[i : i + length])
            seen[h] = seen.get(h, 0) + 1
    want = []
    for (doc_id, _), t in zip(texts, raw, strict=True):
        cut = np.zeros(len(t), bool)
        for i in range(len(t) - length + 1):
            if seen[zlib.crc32(t[i : i + length]), zlib.adler32(t[i : i + length])] > 1:
                cut[i : i + length] = True
        left = np.frombuffer(t, np.uint8)[~cut].tobytes()
        want.append((doc_id, int(cut.sum()), int((np.diff(cut.astype(int), prepend=0) == 1).sum()), hashlib.md5(left).hexdigest()))
    got = repeats.without_repeats(docs, length).selectExpr("doc.doc_id", "n_removed", "n_spans", "md5(kept)").collect()
    assert ordered(got) == ordered(want)
    assert repeats.without_repeats(none, length).count() == 0


def test_repeats_do_not_depend_on_filters_or_on_what_counts_as_common(docs, monkeypatch):
    columns = ["doc.doc_id", "n_removed", "n_spans", "md5(kept)"]
    want = ordered(repeats.without_repeats(docs, 64).selectExpr(*columns).collect())
    monkeypatch.setattr(repeats, "TOGETHER", 1)
    assert ordered(repeats.without_repeats(docs, 64).selectExpr(*columns).collect()) == want
    # As in a corpus so large that every place of a filter is taken.
    monkeypatch.setattr(repeats, "id_filter", lambda ids: np.full(2**22, 255, np.uint8))
    assert ordered(repeats.without_repeats(docs, 64).selectExpr(*columns).collect()) == want


def test_repeated_passages_of_over_50_words_are_cut_from_the_corpus(spark):
    corpus_pipeline = pytest.importorskip("corpus_pipeline")
    # Words made up for the test.
    word = ("".join(letters) for letters in np.random.default_rng(4).choice(list("abcdefghij"), (900, 5)))
    long, short, *others = (" ".join(next(word) for _ in range(n)) for n in (51, 45, 90, 90, 90, 90))
    assert len(long) < 400
    rows = [(1, f"{others[0]} {long}. {others[1]}"), (2, f"{others[2]} {long}, {short}"), (3, f"{short}! {others[3]}"), (4, None)]
    found = dict(corpus_pipeline.unrepeated_text(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect())
    assert found == {1: f"{others[0]}. {others[1]}", 2: f"{others[2]}, {short}", 3: rows[2][1]}


def test_a_filter_for_few_ids_is_sent_in_few_bytes(spark):
    sent = pickle.dumps(common.id_filter(spark.range(1000)), protocol=5)
    assert len(sent) < 50_000
    assert common.may_pass(pickle.loads(sent), np.arange(1000)).all()
    assert common.may_pass(pickle.loads(sent), np.arange(1000, 11_000)).sum() < 100


def test_a_task_needs_one_python_worker_at_a_time(docs, monkeypatch, capsys):
    plans, checkpointed, threshold = [], common.checkpointed, "spark.sql.autoBroadcastJoinThreshold"

    def noted(df):
        df.explain()
        plans.append(capsys.readouterr().out)
        return checkpointed(df)

    for module in (common, jaccard_join, repeats):
        monkeypatch.setattr(module, "checkpointed", noted)
    docs.sparkSession.conf.set(threshold, "-1")
    try:
        jaccard_join.similar_groups(docs)
        repeats.without_repeats(docs, 64)
    finally:
        docs.sparkSession.conf.unset(threshold)
    # What lies between shuffles and scans runs in one task.
    steps = [part.count("MapInArrow") for plan in plans for part in re.split(r"\n.*(?:Exchange|Scan)", plan)]
    assert max(steps) == 1


def test_memory_for_phrases_does_not_grow_with_a_batch():
    rng, n = np.random.default_rng(8), 1000
    batch = pa.RecordBatch.from_arrays([pa.array(range(n)), pa.array([rng.bytes(1000).hex() for _ in range(n)])], names=["row", "text"])
    parse = repeats.parsed(SimpleNamespace(mapInArrow=lambda step, schema: step), 400, 256)
    tracemalloc.start()
    try:
        assert sum(len(found) for found in parse(iter([batch]))) > n
        assert tracemalloc.get_traced_memory()[1] < 30e6
    finally:
        tracemalloc.stop()


def test_places_of_a_common_passage_are_spread_over_tasks(spark):
    rng, n = np.random.default_rng(5), 1500
    passage = rng.bytes(100).hex()
    rows = [(i, rng.bytes(60).hex() + " " + passage + " " + rng.bytes(60).hex()) for i in range(n)]
    docs = spark.createDataFrame(rows, "row long, text string").repartition(4).cache()
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        spans = repeats.repeated_spans(docs, 64).withColumn("task", F.spark_partition_id()).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    seen = Counter(t[k : k + 64] for _, t in rows for k in range(len(t) - 63))
    want = {i: [k for k in range(len(t) - 63) if seen[t[k : k + 64]] > 1] for i, t in rows}
    got = {i: [] for i in want}
    for s in spans:
        got[s.row] += [s.start, s.end]
    assert {i: (min(g), max(g)) for i, g in got.items()} == {i: (w[0], w[-1] + 64) for i, w in want.items()}
    # Every copy ends in other text, after the same last words.
    ends = [s.task for s in spans if s.end >= 322]
    assert len(ends) >= n and max(ends.count(t) for t in set(ends)) < n / 2


def test_ends_of_a_common_passage_are_found_without_all_of_their_windows(spark, monkeypatch):
    rng, n, kept = np.random.default_rng(6), 100, []
    passage = rng.bytes(500).hex()
    docs = spark.createDataFrame([(i, rng.bytes(300).hex() + passage + rng.bytes(300).hex()) for i in range(n)], "row long, text string")

    def counted(df):
        df = df.checkpoint()
        lists = [F.size(c) for c, kind in df.dtypes if kind.startswith("array")]
        kept.append(df.select(sum(lists, F.lit(1)).alias("n")).agg(F.sum("n")).first()[0] or 0)
        return df

    monkeypatch.setattr(repeats, "TOGETHER", 10)
    monkeypatch.setattr(repeats, "checkpointed", counted)
    spans = repeats.repeated_spans(docs, 400).groupBy("row").agg(F.min("start"), F.max("end")).collect()
    # Neighbouring text may start or end alike by chance.
    assert len(spans) == n and all(590 < s[1] <= 600 and 1600 <= s[2] < 1610 for s in spans)
    assert sum(kept) < 150 * n


@pytest.mark.parametrize("targets", [None, {"s0": 3.0, "s1": 1.0}])
def test_packed_pieces_cover_every_token_once(docs, none, texts, targets):
    from tokenizers import Tokenizer

    spec = packing.read_tokenizer()
    pieces = packing.pack(docs.where("doc_id != 7"), spec, length=64, window=4, targets=targets).toPandas()
    pieces = pieces.sort_values(["sequence_id", "offset"])
    sizes = pieces.ids.str.len() // 4
    assert (pieces.sequence_id * 64 + pieces.offset).tolist() == (sizes.cumsum() - sizes).tolist()
    assert (pieces.offset + sizes).max() <= 64
    tokenizer, text = Tokenizer.from_str(spec), dict(texts)
    for doc_id, own in pieces.groupby("doc_id"):
        ids = np.frombuffer(b"".join(own.sort_values("start").ids), "<u4").tolist()
        assert ids == [*tokenizer.encode(text[doc_id] or "", add_special_tokens=False).ids, 0]
    assert packing.pack(none, spec).count() == 0


def test_pieces_restore_texts_and_equal_the_library(docs, none, texts):
    import sentencepiece
    from sentencepiece import sentencepiece_model_pb2

    proto = sentencepiece_model_pb2.ModelProto()
    proto.ParseFromString(read_model())
    proto.trainer_spec.model_type = 1
    for piece, score in zip(proto.pieces, PieceTable(read_model()).score, strict=True):
        piece.score = score
    library = sentencepiece.SentencePieceProcessor(model_proto=proto.SerializeToString())
    encoded = subwords.encode(docs, read_model())
    got = subwords.decode(encoded, read_model()).select("doc_id", "text", "piece_ids").collect()
    assert ordered((r.doc_id, r.text) for r in got) == ordered(texts)
    text = dict(texts)
    for r in got:
        if r.doc_id is not None and r.doc_id < 60:
            assert r.piece_ids == library.encode(text[r.doc_id])
    spaced = ["if a:\n    return b", "def f(x):\n        y  =  x\n   return   y", "  two before", "two after  ", "a   |  b\t  c", " ", "   ", "\n  \n"]
    rows = subwords.encode(docs.sparkSession.createDataFrame([*enumerate(spaced)], "doc_id long, text string"), read_model())
    assert {r.doc_id: r.piece_ids for r in rows.collect()} == {i: library.encode(t) for i, t in enumerate(spaced)}
    back = subwords.decode(rows, read_model()).collect()
    assert {r.doc_id: r.text for r in back} == dict(enumerate(spaced))
    assert subwords.encode(none, read_model()).count() == 0


def test_languages_of_held_out_documents(spark, data_root, docs, none):
    model, table = read_model(), spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    found = language.document_languages(spark, os.path.join(data_root, "sf0.01")).join(table, "doc_id").where("held_out")
    assert found.where("lang = lang_pred").count() >= 0.98 * found.count()
    learned = language.fit(table, model)
    odd = {r.doc_id: r.lang_pred for r in language.identify(docs, learned, model).where("doc_id >= 200").collect()}
    assert odd[200] == odd[201] == odd[202] == "und"
    assert language.identify(none, language.fit(none, model), model).count() == 0


def test_quality_of_held_out_documents(spark, data_root, none):
    base = os.path.join(data_root, "sf0.1")
    scored = quality.document_quality(spark, base).join(spark.read.parquet(os.path.join(base, "labels.parquet")), "doc_id")
    held = scored.where("held_out AND quality IS NOT NULL")
    assert held.where("predicted = quality").count() >= 0.95 * held.count()
    assert quality.with_statistics(none).count() == 0


def test_nearest_codes_equal_a_full_scan(spark):
    rng = np.random.default_rng(5)
    codes = [*(int(c) for c in rng.integers(-(2**62), 2**62, 300)), *[12345] * 40]
    rows = [*enumerate(codes), (0, codes[0]), (None, 5), (999, None)]
    table = spark.createDataFrame(rows, "id long, code long")
    got = hamming_search.nearest(table, table.where("id % 50 = 0"), k=5).collect()
    for q in range(0, len(codes), 50):
        want = sorted((bin((codes[q] ^ c) & (2**64 - 1)).count("1"), i) for i, c in enumerate(codes) if i != q)[:5]
        assert sorted((r.distance, r.id) for r in got if r.query_id == q) == want
    assert hamming_search.nearest(table.limit(0), table.limit(0)).count() == 0


def test_nearest_code_with_bits_in_all_segments(spark):
    rng = np.random.default_rng(7)
    far = [c for c in (int(c) for c in rng.integers(0, 2**62, 200)) if c.bit_count() > 20][:117]
    # 16 bits, two in each byte, and 17 bits with none in the last byte.
    codes = [0, 0x0303030303030303, 0x0707070303030300, *far]
    table = spark.createDataFrame([*enumerate(codes)], "id long, code long")
    got = hamming_search.nearest(table, table.where("id = 0"), k=1).collect()
    assert [(r.id, r.distance) for r in got] == [(1, 16)]


def test_url_rules_equal_sql(spark, data_root):
    for folder in ("odd", "sf0.01"):
        base = os.path.join(data_root, folder)
        pages = spark.read.parquet(os.path.join(base, "pages.parquet")).select("page_id", "url").toPandas()
        assert len(pages)
        want = duckdb.sql(url_filter.RULE_VERDICTS_SQL.replace("ELSE '' END AS rest", "ELSE '' END AS rest")).fetchall()
        assert ordered(url_filter.page_verdicts(spark, base).select("page_id", "host", "path", "rule").collect()) == ordered(want)


def test_templates_follow_the_labels_of_their_host(spark):
    urls = [f"http://h.example/{part}/{n}" for part in ("a", "b", "c", "d") for n in range(20)] + [None, "no url"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rules = [("h.example", f"/{part}/", "block") for part in "abc"]
    got = {r.page_id: r.verdict for r in url_filter.judge_urls(pages, rules).collect()}
    assert got[65] == "block" and got[80] == got[81] == "allow"


def test_main_text_drops_what_is_no_article(spark):
    page = (
        "<html><head><title>t</title></head><body><nav>menu</nav><div>Site name</div><p>one  &amp;\n two<p>three {n}"
        "<script>var a='</p>'</script><div class='ad'>buy</div><footer>foot</footer>"
    )
    rows = [(n, "http://h.example/x", page.replace("{n}", str(n))) for n in range(9)]
    rows += [(50, None, None), (51, "http://h.example/y", "<article><h1>A</h1>b<br>c<div class=comments>no</div></article>rest")]
    got = {r.page_id: r.text for r in main_text.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[4] == "three 4"  # what all pages of the host share is template
    assert got[50] == "" and got[51] == "A\nb c"


def test_main_text_keeps_copied_pages(spark):
    pages = ["<html><body><div><article><p>same news</p></article></div></body></html>", "<html><body><p>same note</p></body></html>"]
    rows = [(n, f"http://h{n % 2}.example/{n}", pages[n % 2]) for n in range(20)]
    # One article in changing surroundings.
    rows += [(n, f"http://h2.example/{n}", f"<html><body><div>{n}</div><div>{pages[0]}</div></body></html>") for n in range(20, 30)]
    got = {r.page_id: r.text for r in main_text.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {n: "same note" if n < 20 and n % 2 else "same news" for n in range(30)}


PAGES = [
    ('<body class="has-sidebar"><article><p>one</p></article></body>', "one"),
    ('<body class="page nav-open"><p>one</p></body>', "one"),
    ('<article class="post social-science" data-comments="3"><p>one</p></article>', "one"),
    ('<main id="search-results"><p>one</p></main>', "one"),
    ('<p>Hello <span class="share">Tweet</span> world</p>', "Hello world"),
    ("<p>a<script>x</script>b</p><p>c", "ab\nc"),
    ("<form id=page><h1>T</h1><p>x</p><input></form>", "T\nx"),
    ('<div class="site-footer">f</div><div id=cookie-notice>c</div>text', "text"),
    ('<article>t<ol class="comment-list"><li><article class="comment-body">no</article></ol></article>', "t"),
    ("a < b &amp; c <p", "a < b & c <p"),
    (None, ""),
    ("", ""),
]


def test_main_text_of_single_pages(spark):
    rows = [(n, f"http://h{n}.example/", page, "x", 1) for n, (page, _) in enumerate(PAGES)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string, page long")
    for most in (10, 0):
        got = {r.page_id: r.text for r in main_text.extract(pages, most=most).collect()}
        assert got == {n: text for n, (_, text) in enumerate(PAGES)}
    assert main_text.extract(pages.limit(0)).count() == 0


@pytest.mark.parametrize("most", [10**6, 0])
def test_boxes_inside_articles_are_template_but_copied_ones_are_not(spark, most):
    box = "<div><b>About the author</b> writes here</div>"
    rows = [(n, f"http://h.example/{n}", f"<article><p>A text of its own, number {n}</p>{box}</article>", "") for n in range(8)]
    copied = "<article><p>The same news on many pages</p><div>with a part of its own</div></article>"
    rows += [(n, f"http://h.example/{n}", f"<div>{n}</div>{copied}", "") for n in range(20, 30)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, host string")
    got = {r.page_id: r.text for r in main_text.extract(pages, most=most).collect()}
    assert got == {
        n: f"A text of its own, number {n}" if n < 20 else "The same news on many pages\nwith a part of its own" for n, *_ in rows
    }


@pytest.mark.parametrize("page", ["<div><a href=x>" * 20000, '<p title="' * 20000, "<p a=\"'>" * 20001, "<b></i>" * 40000, "<div>" * 40000 + "x"])
def test_broken_pages_take_no_longer(page):
    start = time.perf_counter()
    main_text.main_text(page, "h", lambda key: False)
    assert time.perf_counter() - start < 3


def test_pipeline_keeps_columns_and_one_of_each_group(spark, docs, data_root):
    corpus_pipeline = pytest.importorskip("corpus_pipeline")
    left = docs.drop("source").withColumnRenamed("row", "source")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        columns, before = left.columns, left.count()
        left = stage(spark, left, data_root).cache()
        assert left.columns == columns and left.count() <= before
    assert left.groupBy("text").count().where("count > 1").count() == 0
