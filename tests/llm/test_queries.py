"""Every query over a data folder, and every stage of the corpus pipeline, against plain versions.

All texts, labels and pages are made up for the tests.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from fleetpulse.llm import queries
from fleetpulse.llm.tokens import tokenizer_file

WORD = re.compile(r"[^\x20\x09-\x0D]+")
COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def _sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _crc32(value):
    return zlib.crc32(str(value).encode())


@pytest.fixture(scope="module")
def texts():
    rng = np.random.default_rng(11)
    make = lambda n, bad="": " ".join(f"w{k}{bad}" for k in rng.integers(0, 500, n))
    shared, long = make(60), make(3000)
    found = [None, "", " \n", "one", "漢字🙂" * 9, shared, shared.replace(" ", "\t"), make(20) + " " + shared, long, long + " end"]
    return found + [make(int(n), "$$$" if i % 4 == 0 else "") for i, n in enumerate(rng.integers(30, 900, 110))]


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    rows = [(i, t, "en", ["a", "b", None, "a"][i % 4], len(t or "")) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, COLUMNS).repartition(4).write.parquet(f"{path}/documents.parquet")
    labels = [(i, int("$$$" not in (t or "$$$")), 0) for i, t in enumerate(texts) if i >= 10]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    pages = [(i, f"http://h{i % 3}.example/{i}", h) for i, h in enumerate([None, "", "<p>é", "<p>é", "<b>x</b>"])]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{path}/pages.parquet")
    return path


@pytest.fixture(scope="module")
def ids(texts):
    plain = Tokenizer.from_file(tokenizer_file())
    return [plain.encode(t or "", add_special_tokens=False).ids for t in texts]


def _by_id(df, key="doc_id"):
    rows = df.collect()
    found = {r[key]: r for r in rows}
    assert len(found) == len(rows)
    return found


def test_exact_duplicates(spark, folder, texts):
    same = defaultdict(list)
    for i, t in enumerate(texts):
        same[re.sub(r"[\x20\x09-\x0D]+", " ", t or "")].append(i)
    found = _by_id(queries.exact_duplicates(spark, folder))
    expected = {i: (i, g[0], len(g), i == g[0], _sha256(t)) for t, g in same.items() for i in g}
    assert {i: tuple(r) for i, r in found.items()} == expected


def test_quality_scores(spark, folder, texts):
    found = _by_id(queries.quality_scores(spark, folder))
    assert len(found) == len(texts)
    for i, r in found.items():
        assert 0 <= r.score <= 1 and r.held_out == (_crc32(i) % 5 == 0) and r.predicted == int(r.score >= 0.3)
    held_out = [r.predicted == int("$$$" not in texts[i]) for i, r in found.items() if r.held_out and i >= 10]
    assert np.mean(held_out) > 0.9


def test_packed_sequences(spark, folder, ids):
    expected = {}
    for i, document in enumerate(ids):
        document = [*document, 0]
        for piece, start in enumerate(range(0, len(document), 2048)):
            part = document[start : start + 2048]
            expected[i, piece] = (start, len(part), zlib.crc32(np.array(part, "<u4").tobytes()))
    packed = queries.packed_sequences(spark, folder).collect()
    assert len(packed) == len(expected)
    assert {(r.doc_id, r.piece): (r.start, r.length, r.ids_crc32) for r in packed} == expected

    bins = []  # plain first fit, longest pieces first
    for length in sorted((v[1] for v in expected.values()), reverse=True):
        fits = next((k for k, used in enumerate(bins) if used + length <= 2048), None)
        if fits is None:
            bins.append(length)
        else:
            bins[fits] += length
    sequences = defaultdict(list)
    for r in packed:
        sequences[r.sequence_id].append((r.offset, r.length))
    for parts in sequences.values():
        ends = [0, *(a + n for a, n in sorted(parts))]
        assert [a for a, _ in sorted(parts)] == ends[:-1] and ends[-1] <= 2048
    assert len(sequences) <= len(bins) + 1


def test_token_file_index(spark, folder, ids):
    found, start = _by_id(queries.token_file_index(spark, folder)), 0
    for i, document in enumerate(ids):
        document = [*document, 2]
        assert tuple(found[i]) == (i, start, len(document), zlib.crc32(np.array(document, "<u4").tobytes()))
        start += len(document)


def test_language_model_scores(spark, folder, texts):
    found = _by_id(queries.language_model_scores(spark, folder))
    for i, text in enumerate(texts):
        r = found[i]
        assert r.held_out == (_crc32(i) % 7 == 2) and r.n_tokens == len(WORD.findall(text or "")) + 1
        assert 0 < r.n_known <= r.n_tokens and r.score < 0 and r.base_score < 0
    assert len({r.train_tokens for r in found.values()}) == 1


def test_source_mix(spark, folder, texts):
    names, sizes = ["a", "b", None], defaultdict(int)
    source = [["a", "b", None, "a"][i % 4] for i in range(len(texts))]
    size = [len(WORD.findall(t or "")) for t in texts]
    for s, n in zip(source, size, strict=True):
        sizes[s] += n
    # the common unit of the weights at which targets, each cut at its limit, share out all that is wanted
    weight, wanted = dict(zip(names, (3, 1, 2), strict=True)), 1.5 * sum(size)
    low, high = 0.0, wanted
    for _ in range(200):
        unit = (low + high) / 2
        low, high = (unit, high) if sum(min(2 * sizes[s], unit * weight[s]) for s in names) < wanted else (low, unit)
    found, taken = _by_id(queries.source_mix(spark, folder)), defaultdict(int)
    for i, r in found.items():
        assert (r["size"], r.source_size) == (size[i], sizes[source[i]]) and 0 <= r.taken <= 2 * size[i]
        assert r.target == pytest.approx(min(2 * sizes[source[i]], high * weight[source[i]]))
        taken[source[i]] += r.taken
    assert all(taken[source[i]] == pytest.approx(r.target, abs=1) for i, r in found.items())


def test_order_fingerprints(spark, folder, texts):
    found = _by_id(queries.order_fingerprints(spark, folder))
    for i, text in enumerate(texts):
        text, following = text or "", texts[(i + 1) % len(texts)] or ""
        cut = len(text) // 4
        r = found[i]
        assert (r.n_chars, r.edited_sha256) == (len(text), _sha256(text[: len(text) - cut] + following[:cut]))
        assert 0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1
        if len(text) > 1000:
            assert r.near_edited > 0
    assert found[0].fingerprint == found[1].fingerprint != found[5].fingerprint


def test_text_without_repeats(spark, folder, texts):
    found, seen = _by_id(queries.text_without_repeats(spark, folder)), set()
    for i, text in enumerate(texts):
        words = WORD.findall(text or "")
        removed = set()
        for at in range(len(words) - 19):
            window = tuple(words[at : at + 20])
            if window in seen:
                removed.update(range(at, at + 20))
            seen.add(window)
        kept = " ".join(w for at, w in enumerate(words) if at not in removed)
        assert tuple(found[i])[:4] == (i, len(words), len(removed), _sha256(kept))


def test_near_duplicate_classes(spark, folder, texts):
    found = _by_id(queries.near_duplicate_classes(spark, folder))
    assert len(found) == len(texts)
    classes = defaultdict(set)
    for i, r in found.items():
        classes[r.class_id].add(i)
    assert {frozenset(c) for c in classes.values() if len(c) > 1} == {frozenset({0, 1, 2}), frozenset({5, 6}), frozenset({8, 9})}
    assert all(r.kept == (i == r.class_id == min(classes[i])) for i, r in found.items() if r.kept)


def test_pages(spark, folder):
    assert [r[0] for r in queries.page_texts(spark, folder).select("page_id").orderBy("page_id").collect()] == list(range(5))
    found = _by_id(queries.archived_pages(spark, folder), "page_id")
    first = {}
    for i, html in enumerate(["", "", "<p>é", "<p>é", "<b>x</b>"]):
        digest = base64.b32encode(hashlib.sha1(html.encode()).digest()).decode()
        original = first.setdefault(html, i)
        expected = (len(html.encode()), digest, "response" if original == i else "revisit", None if original == i else original)
        r = found[i]
        assert (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) == expected


def test_rows_without_an_id_stay(spark, folder, texts, tmp_path):
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    nameless = spark.createDataFrame([(None, "no id " * 30, None, None, None), (None, None, None, None, None)], COLUMNS)
    documents.where("doc_id < 30").unionByName(nameless).write.parquet(f"{tmp_path}/documents.parquet")
    spark.read.parquet(f"{folder}/labels.parquet").write.parquet(f"{tmp_path}/labels.parquet")
    named = ("exact_duplicates", "quality_scores", "language_model_scores", "source_mix", "text_without_repeats", "near_duplicate_classes", "token_file_index", "packed_sequences")
    for name in named:
        rows = getattr(queries, name)(spark, str(tmp_path)).select("doc_id").collect()
        pieces = 2 if name == "packed_sequences" else len(rows) - 30
        assert sum(r.doc_id is None for r in rows) == pieces == 2, name


def test_pipeline_stages(spark, folder, texts):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, left = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, docs, folder)
        assert result.columns == columns, name
        left[name] = sorted(r.doc_id for r in result.select("doc_id").collect())
    assert {i for i in range(10, len(texts)) if "$$$" not in texts[i]} - set(left["quality"]) == set()
    assert sum("$$$" in (texts[i] or "") for i in left["quality"]) <= 3
    assert set(range(len(texts))) - set(left["exact copies"]) == {1, 6}  # white space alone is not an empty text
    assert set(range(len(texts))) - set(left["near copies"]) == {1, 2, 6, 9}
    assert max(map(left["mixing"].count, left["mixing"])) == 2


def test_whole_pipeline(spark, folder):
    packed = corpus_pipeline.run(spark, folder)
    filled = packed.groupBy("sequence_id").agg({"length": "sum"}).collect()
    assert filled and all(0 < r[1] <= 2048 for r in filled)
