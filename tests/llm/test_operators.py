"""Each operator against a plain statement of its rules, on small made-up
documents: copies, near copies, shared lines, nulls and empty texts."""

import hashlib
import os
import random
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from reelmart.llm import (embedding_dedup, line_dedup, mixing, ngram_join, packing, quality, token_files,
                          url_rules, warc)
from reelmart.llm.components import connected_components
from reelmart.llm.cuckoo import CuckooFilter
from reelmart.llm.tables import ship_package

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_texts():
    draw = random.Random(3)
    words = ["".join(draw.choices("abcdeé", k=draw.randint(2, 8))) for _ in range(400)]

    def text(n):
        return " ".join(draw.choices(words, k=n))

    line = "A line that many of these documents share, " + text(6)
    base = text(120)
    near = [base.replace(base.split()[k], "changed", 1) for k in (5, 50, 90)]
    texts = [text(60) + "\n" + line + "\n" + text(30) for _ in range(7)]
    return texts + [base, base, *near, None, "", " \n\t", "one two", "one two", "x" * 700, text(3000), text(40) + "\u00a0 é."]


@pytest.fixture(scope="module")
def docs(spark):
    ship_package(spark)
    rows = [(i, t, f"s{i % 3}" if i % 4 else None, 1) for i, t in enumerate(made_up_texts())]
    rows += [rows[0], (None, "no id here", "s1", 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size int").repartition(3)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.limit(0)


def texts_of(docs):
    return [(r.doc_id, r.text or "") for r in docs.collect()]


def rows_of(df):
    return sorted(map(repr, map(tuple, df.collect())))


def test_mix_meets_targets(docs, empty):
    sized = docs.select("doc_id", "source", mixing.word_count("text").alias("size"))
    mix = mixing.mix_sources(sized).collect()
    assert sum(r["size"] for r in mix) == sum(len(WORD.findall(t)) for _, t in texts_of(docs))
    sources = defaultdict(list)
    for r in mix:
        assert 0 <= r.copies <= 3
        sources[r.source, r.target].append((r["size"], r.copies))
    for (_, target), rows in sources.items():
        gap = round(target) - sum(size * copies for size, copies in rows)
        # No document that was left out would still fit.
        left_out = [size for size, copies in rows if size and copies == min(c for _, c in rows)]
        assert 0 <= gap < min(left_out)
    assert rows_of(mixing.mix_sources(sized)) == sorted(map(repr, map(tuple, mix)))
    assert mixing.repeat_documents(docs).columns == docs.columns and mixing.mix_sources(sized.limit(0)).count() == 0


def test_budget_fits_exactly():
    lengths, counts = np.array([7, 11, 500]), np.array([900, 900, 40])
    for budget in (0, 18, 9_001, 20_000, 36_200):
        taken = mixing.fit_budget(lengths, counts, budget)
        assert (taken <= counts).all() and (taken * lengths).sum() == budget


def cleaned(docs, index):
    return rows_of(line_dedup.drop_repeated_lines(docs, index).select("doc_id", "text", "n_lines", "n_dropped"))


def test_line_dedup_is_reversible(docs, empty):
    index = line_dedup.insert_documents(None, docs)
    found = line_dedup.drop_repeated_lines(docs, index).where("n_dropped > 0").collect()
    assert sorted(r.doc_id for r in found) == [0, 0, 1, 2, 3, 4, 5] and all(r.n_dropped == 1 for r in found)
    first, second = docs.where("doc_id < 4 or doc_id is null"), docs.where("doc_id >= 4")
    both = line_dedup.insert_documents(line_dedup.insert_documents(None, first), second)
    assert cleaned(docs, both) == cleaned(docs, index)
    back = line_dedup.delete_documents(both, second.select("doc_id"))
    assert rows_of(back.counts.drop("shard")) == rows_of(line_dedup.insert_documents(None, first).counts.drop("shard"))
    assert line_dedup.drop_repeated_lines(empty, line_dedup.insert_documents(None, empty)).count() == 0


def long_line(k):
    return f"One of many numbered lines that are long enough: {k}"


def lines_with_one_fingerprint():
    """Two lines that share their shard, fingerprint and bucket in an index of few lines."""
    met = {}
    for k in range(2_000_000):
        high, low = np.frombuffer(line_dedup.line_key(long_line(k), 40), "<i8").tolist()
        place = high % line_dedup.LEAST_SHARDS, (low >> 48) & 0xFFFF, low & 0xFFF
        if place in met:
            return long_line(met[place]), long_line(k)
        met[place] = k


def test_line_that_a_filter_takes_for_another(spark, docs):
    one, two = lines_with_one_fingerprint()

    def holding(line, ids):
        return spark.createDataFrame([(i, line) for i in ids], "doc_id long, text string")

    index = line_dedup.insert_documents(None, holding(one, range(4)))
    index = line_dedup.insert_documents(index, holding(two, range(10, 14)))
    index = line_dedup.delete_documents(index, holding(one, range(4)))
    index = line_dedup.insert_documents(index, holding(two, range(20, 24)))
    assert [(r.n_docs, r.last_doc) for r in index.counts.collect()] == [(8, 23)]
    index = line_dedup.delete_documents(index, holding(two, range(10, 24)))
    assert not index.counts.count() and not any(any(r["filter"]) for r in index.filters.collect())


def test_line_index_grows(spark, docs, monkeypatch):
    monkeypatch.setattr(line_dedup, "LEAST_SHARDS", 1)

    def numbered(doc_id, numbers):
        return spark.createDataFrame([(doc_id, "\n".join(map(long_line, numbers)))], "doc_id long, text string")

    index = line_dedup.insert_documents(None, numbered(0, range(10)))
    index = line_dedup.insert_documents(index, numbered(1, range(5, 10_000)))
    assert index.shards == 1
    monkeypatch.setattr(line_dedup, "LINES_PER_SHARD", 6_000)
    index = line_dedup.insert_documents(index, numbered(2, range(9_000, 20_000)))
    assert index.shards == index.filters.count() == 4
    assert index.counts.count() == 20_000 and index.counts.where("n_docs = 2").count() == 1_005
    index = line_dedup.delete_documents(index, spark.createDataFrame([(0,), (1,), (2,)], "doc_id long"))
    assert not index.counts.count() and not any(any(r["filter"]) for r in index.filters.collect())


def test_cuckoo_filter():
    keys = np.random.default_rng(1).integers(0, 2**64, 50_000, dtype=np.uint64)
    table = CuckooFilter.sized(20_000)
    table.add(keys[:20_000])
    assert table.contains(keys[:20_000]).all() and table.contains(keys[20_000:]).mean() < 0.001
    table.remove(keys[:10_000])
    assert table.contains(keys[10_000:20_000]).all() and table.contains(keys[:10_000]).mean() < 0.001


def test_packing_and_token_files_keep_all_ids(spark, docs, empty, tmp_path):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encode = Tokenizer.from_file(path).encode
    lengths = sorted(len(encode(t, add_special_tokens=False).ids) + 1 for _, t in texts_of(docs))
    pieces = packing.pack_documents(docs, path, end_id=1, size=512).collect()
    assert sum(p.length for p in pieces) == sum(lengths)
    sequences = defaultdict(list)
    for p in pieces:
        sequences[p.sequence_id].append((p.offset, p.length))
    for parts in sequences.values():
        ends = [0] + [a + n for a, n in sorted(parts)]
        assert ends[:-1] == [a for a, _ in sorted(parts)] and ends[-1] <= 512
    assert packing.pack_documents(empty, path, end_id=1).count() == 0
    token_files.write_token_files(docs, str(tmp_path / "ids"), path, end_id=2)
    rows = token_files.read_token_digests(spark, str(tmp_path / "ids")).orderBy("start").collect()
    assert sorted(r.n_tokens for r in rows) == lengths
    assert [r.doc_id for r in rows] == [None, 0, *range(len(rows) - 2)]
    assert [r.start for r in rows] == np.cumsum([0] + [r.n_tokens for r in rows])[:-1].tolist()


@pytest.mark.parametrize("n", [0, 1, 1023, 1024, 1025, 5000])
def test_coded_ids_round_trip(n):
    draw = np.random.default_rng(n)
    ids = (draw.integers(0, 2**32, n, dtype=np.uint64) >> draw.integers(0, 32, n, dtype=np.uint64)).astype(np.uint32)
    assert (token_files.unpack_ids(*token_files.pack_ids(ids), n) == ids).all()


def test_similar_documents(docs, empty):
    sets, least = {}, {}
    for i, t in texts_of(docs):
        words = [w.encode().lower().decode() for w in WORD.findall(t)]
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    least = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if None not in (a, b) and both and 100 * both >= 75 * len(sets[a] | sets[b]):
                    least[a] = least[b] = min(least[a], least[b])
    want = [(i, len(sets[i]), least[i]) for i, _ in texts_of(docs)]
    assert rows_of(ngram_join.similar_documents(docs)) == sorted(map(repr, want))
    assert ngram_join.similar_documents(empty).count() == 0


def test_connected_components(spark):
    """A path in mixed order, a star, a ring, repeated edges and a loop."""
    path = random.Random(5).sample(range(100, 140), 40)
    edges = [*zip(path, path[1:]), (1, 5), (1, 6), (7, 1), (20, 21), (21, 22), (22, 20), (20, 21), (50, 50)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert len(found) == 40 + 4 + 3
    assert {r.id: r.component for r in found} == {
        **dict.fromkeys(path, 100), **dict.fromkeys([1, 5, 6, 7], 1), **dict.fromkeys([20, 21, 22], 20)}
    assert not connected_components(spark.createDataFrame([], "a long, b long")).collect()


def test_quality_measures(docs):
    for r in quality.judge_quality(docs, None).select("text", "quality.*").collect():
        words = WORD.findall(r.text or "")
        windows = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
        repeated = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(5)}
        lines = [x for x in (r.text or "").split("\n") if WORD.search(x)]
        assert (r.n_words, r.word_chars, r.n_repeat_words, r.n_dup_lines) == (
            len(words), sum(map(len, words)), len(repeated), len(lines) - len(set(lines)))
        assert r.kept == (not r.base_failed) == (len(words) >= 10 and 100 * len(repeated) <= 20 * len(words))


def test_classifier_on_held_out_texts():
    draw = random.Random(5)
    good = [" ".join(draw.choices(["the", "house", "stands", "near", "old", "river"], k=40)) for _ in range(300)]
    texts = [t if i % 3 else " ".join(w.upper() + "!!" for w in t.split()) for i, t in enumerate(good)]
    labels = np.array([float(i % 3 > 0) for i in range(300)])
    model = quality.fit_model(pa.array(texts[:200]), labels[:200])
    found = model.probabilities(quality.TextBlock(pa.array(texts[200:]))) >= 0.5
    assert (found == labels[200:]).mean() > 0.95


def test_archives(spark, tmp_path):
    ship_package(spark)
    page = "<p>é\r\n\r\n WARC/1.1 \n" + "x" * 100
    rows = [(3, "http://a/\n", page), (1, None, page), (2, "u", page), (4, "v", None), (5, "w", ""), (6, "x", "short"),
            (7, "y", "short"), (None, "z", page), (8, "q", "y" * 100)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    warc.write_archives(warc.mark_revisits(pages), str(tmp_path / "w"), "2026-01-01T00:00:00Z",
                        warc.records_per_file(pages))
    found = warc.resolve_revisits(warc.read_headers(spark, str(tmp_path / "w")))
    want = []
    for i, _, html in rows:
        raw, again = (html or "").encode(), html == page and i != 1
        want.append((i, len(raw), hashlib.sha256(raw).hexdigest(), "revisit" if again else "response", 1 if again else None))
    assert rows_of(found.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")) == sorted(
        map(repr, want))


@pytest.mark.parametrize("rows", [[], [(5, None, "<p>one page</p>")]])
def test_archives_of_few_pages(spark, tmp_path, rows):
    ship_package(spark)
    # Without coalescing, most tasks write files that hold no record.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        pages = spark.createDataFrame(rows, "page_id long, url string, html string")
        warc.write_archives(warc.mark_revisits(pages), str(tmp_path / "w"), "2026-01-01T00:00:00Z", warc.records_per_file(pages))
        found = warc.resolve_revisits(warc.read_headers(spark, str(tmp_path / "w"))).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert [(r.page_id, r.record_type) for r in found] == [(5, "response") for _ in rows]


def test_url_rules(spark):
    urls = ["http://www.example.org/es/1", "https://EXAMPLE.org/en/12?x#y", "http://example.org/en/2", "http://org/",
            "http://notexample.com/de/", "http://a.b.com/fr/x", "http://com", "no url", None, "x://y.com/de/1", "http://a.b.com/fr/x"]
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(urls)], "page_id int, url string, key string")
    found = {r.page_id: (r.rule, r.verdict) for r in url_rules.judge_urls(pages, url_rules.RULES).collect()}
    assert found == dict(enumerate([
        ("example.org/es/", "block"), ("example.org/en/1", "block"), ("org/", "allow"), ("org/", "allow"),
        ("com/de/", "block"), ("com/fr/", "allow"), (None, "allow"), (None, "allow"), (None, "allow"), ("com/de/", "block"),
        ("com/fr/", "allow")]))


def test_linked_embeddings(spark):
    ship_package(spark)
    draw = np.random.default_rng(2)
    base = draw.standard_normal((40, 16))
    vectors = np.concatenate([base, base[:10] + 0.05 * draw.standard_normal((10, 16)), base[:3], np.zeros((1, 16))])
    rows = [(i, v.tolist()) for i, v in enumerate(vectors.astype(np.float32))] + [(60, None), (61, [float("nan")] * 16)]
    found = embedding_dedup.link_embeddings(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in found.collect()}
    for i in range(40):
        assert found[i] == ((i < 10) + (i < 3), i, True)
    assert all(found[40 + k] == (1 + (k < 3), k, False) for k in range(10))
    assert all(found[k] == (0, k, True) for k in (53, 60, 61))
