"""Operators for training text against plain re-implementations, on small rows built here.

All texts are made up for the tests. The rows hold nulls, empty and very long
texts, repeated rows, and columns whose names clash with those that operators add.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter, defaultdict
from functools import partial

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from fleetpulse.llm import exact, fingerprints, html_text, language_model, mixing, near_duplicates, packing, quality, repeated_passages, token_files, tokens
from fleetpulse.llm.blocks import in_blocks
from fleetpulse.llm.components import connected
from fleetpulse.llm.tokens import TextEncoder, ids_crc32, tokenizer_file
from fleetpulse.llm.words import split_words, windows

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _words(text):
    return WORD.findall(text or "")


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(5)
    vocabulary = ["the", "a", "Être", "naïve,", "x" * 40, *[f"w{k}" for k in range(300)]]
    make = lambda n: " ".join(rng.choice(vocabulary, n))
    shared, long = make(60), make(9000)
    texts = [None, "", " \t\n", "one", "one two three", shared, shared.replace(" ", "\n "), long, long + " end", make(30) + " " + shared + " " + make(30)]
    texts += [shared + " " + make(12), "again " * 70, *[make(int(n)) for n in rng.integers(1, 400, 40)]]
    near = make(300).split()
    for k in range(4):
        texts.append(" ".join([*near[:k], f"changed{k}", *near[k + 1 :]]))
    return [(i, t, f"s{i % 3}" if i % 7 else None, "x", i) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, source string, kept string, row int").repartition(5)


def test_windows_are_runs_of_words(rows):
    texts = [r[1] for r in rows]
    words = split_words(pa.array(texts), lower=True)
    hashes, at = windows(words, 5)
    lowered = [_words(re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) for t in texts]
    expected = [tuple(w[i : i + 5]) for w in lowered for i in range(len(w) - 4)]
    assert len(hashes) == len(expected)
    assert len(set(zip(hashes.tolist(), expected, strict=True))) == len(set(expected)) == len(set(hashes.tolist()))


def test_exact_duplicates(docs, rows):
    groups = defaultdict(list)
    for i, t, *_ in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", t or "")].append(i)
    marked = {r.doc_id: r for r in exact.mark_duplicates(docs).collect()}
    for ids in groups.values():
        assert all((marked[i].keep_id, marked[i].group_size, marked[i].kept) == (min(ids), len(ids), i == min(ids)) for i in ids)
    once = exact.drop_duplicates(docs.unionByName(docs))
    assert once.columns == docs.columns and once.count() == len(groups)


def test_texts_copied_very_often_are_grouped_alike(docs, monkeypatch):
    usual = sorted(map(str, exact.mark_duplicates(docs).collect()))
    monkeypatch.setattr(exact, "HOT_COPIES", 1)
    assert sorted(map(str, exact.mark_duplicates(docs).collect())) == usual


def test_encoder_gives_the_ids_of_the_library(rows):
    encoder = TextEncoder(tokenizer_file())
    plain = Tokenizer.from_file(tokenizer_file())
    odd = ["ΑΣ Σ", "I'll don'T", "\x1ca\x85b c", "é", "漢字🙂<|endoftext|>x", "½²İ", "a <|startoftext|> b<|endoftext|>", "<|ENDOFTEXT|>"]
    for text in [r[1] or "" for r in rows] + odd:
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids


def test_frequent_words_stay_in_a_full_cache(monkeypatch):
    monkeypatch.setattr(tokens, "CACHE_BYTES", 3000)
    encoder, found = TextEncoder(tokenizer_file()), []
    find = encoder.words.find
    encoder.words.find = lambda word: found.append(word) or find(word)
    text = " ".join(f"often rare{chr(97 + i // 26)}{chr(97 + i % 26)}, {'long' * 30}" for i in range(200))
    ids = np.frombuffer(encoder.encode(text), "<u4").tolist()
    assert ids == encoder.tokenizer.encode(text, add_special_tokens=False).ids
    assert found.count(b"often") == 1 and found.count(b",") == 1
    assert len(encoder.words) + len(encoder.words.older) < 30


def test_token_files_round_trip(spark, docs, rows, tmp_path):
    token_files.write_token_files(docs, str(tmp_path / "t"), tokenizer_file(), end_id=2)
    read = token_files.with_starts(token_files.read_token_files(spark, str(tmp_path / "t"))).orderBy("doc_id").collect()
    plain, start = Tokenizer.from_file(tokenizer_file()), 0
    for row, (i, text, *_) in zip(read, rows, strict=True):
        assert (row.doc_id, row.start, row.ids) == (i, start, plain.encode(text or "", add_special_tokens=False).ids + [2])
        start += row.n_tokens


def test_packing_keeps_every_token_once(docs):
    pieces = packing.token_pieces(docs, tokenizer_file(), 0, capacity=256).withColumn("crc", ids_crc32("ids"))
    assert all(r.crc == zlib.crc32(np.array(r.ids, "<u4")) and len(r.ids) == r.length for r in pieces.collect())
    packed, sequences = packing.pack(pieces.drop("ids"), 256).collect(), defaultdict(list)
    assert len(packed) == pieces.count()
    for r in packed:
        sequences[r.sequence_id].append((r.offset, r.length))
    for parts in sequences.values():
        ends = [0, *(a + n for a, n in sorted(parts))]
        assert [a for a, _ in sorted(parts)] == ends[:-1] and ends[-1] <= 256
    assert len(sequences) <= 1.05 * sum(r.length for r in packed) / 256 + 1


def test_mixing_meets_targets(docs):
    mixed = mixing.mix(docs).collect()
    taken, target = Counter(), {}
    for r in mixed:
        assert 0 <= r.taken <= 2 * r["size"]
        taken[r.uses[0].source] += r.taken
        target[r.uses[0].source] = r.uses[0].target
    assert len(mixed) == docs.count() and all(abs(taken[s] - t) <= 1 for s, t in target.items())
    assert sorted(map(str, mixing.mix(docs.repartition(3)).collect())) == sorted(map(str, mixed))


def test_overlapping_sources_repeat_only_where_needed():
    flows = mixing.route({"a": 100, "b": 100, "ab": 50}, {"a": ["a"], "b": ["b"], "ab": ["a", "b"]}, {"a": 120, "b": 130})
    assert flows["a", "a"] == flows["b", "b"] == 100 and flows["ab", "a"] + flows["ab", "b"] == 50


def test_quality_on_held_out_texts(spark):
    rng = np.random.default_rng(1)
    make = lambda bad: " ".join(f"w{k}" + ("$$$" if bad else "") for k in rng.integers(0, 99, 60))
    data = [(i, make(i % 4 == 0), int(i % 4 != 0)) for i in range(400)]
    table = spark.createDataFrame([*data, (400, None, None)], "doc_id long, text string, quality int")
    model = quality.learn_quality(table, table.select("doc_id", "quality").where("doc_id < 200"))
    scored = quality.score_quality(table, model).collect()
    assert len(scored) == 401 and all(0 <= r.score <= 1 for r in scored)
    assert all((r.score >= quality.BORDER) == bool(r.quality) for r in scored if 200 <= r.doc_id < 400)
    assert quality.keep_good(table, table.select("doc_id", "quality").limit(0)).count() == 401


def test_quality_weighs_all_pairs_of_labelled_texts(spark):
    rng = np.random.default_rng(2)
    texts = [" ".join(f"w{k}" + "$" * int(k % 7 == 0) for k in rng.integers(0, 99, rng.integers(5, 60))) for _ in range(120)]
    good = np.array([text.count("$") < 4 + rng.integers(0, 6) for text in texts])
    table = spark.createDataFrame([(i, t, int(g)) for i, (t, g) in enumerate(zip(texts, good))], "doc_id long, text string, quality int")
    model = quality.learn_quality(table, table.select("doc_id", "quality"))
    x = quality.features(pa.array(texts))
    pairs = (x[good][:, None] - x[~good]).reshape(-1, x.shape[1])
    slope = pairs.T @ (1 / (1 + np.exp(pairs @ model.weights))) / len(pairs) - 1e-3 * model.weights
    assert np.abs(slope).max() < 3e-5  # the loss of all pairs is at its least
    assert model.border == pytest.approx(np.quantile(x @ model.weights, (~good).mean()), abs=0.01)


def test_language_model_counts_and_beats_single_words(spark):
    rng = np.random.default_rng(2)
    tongues = [[f"{t}{k}" for k in range(60)] for t in "abc"]
    data = [(i, None if i == 7 else " ".join(rng.choice(tongues[i % 3], 80)).title(), i % 5 != 0) for i in range(300)]
    scored = language_model.score_texts(spark.createDataFrame(data, "doc_id long, text string, learn boolean"), "learn").collect()
    tokens = {i: [*_words((t or "").lower()), None] for i, t, _ in data}
    counts = Counter(w for i, _, learn in data if learn for w in tokens[i])
    total, kinds = sum(counts.values()), len(counts)
    for r in scored:
        base = sum(math.log10((counts[w] + 1) / (total + kinds + 1)) for w in tokens[r.doc_id])
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens[r.doc_id]), sum(w in counts for w in tokens[r.doc_id]), total)
        assert r.base_score == pytest.approx(base)
    assert all(r.score > r.base_score for r in scored if not r.learn)


def test_words_outside_the_core_have_their_own_class(spark):
    rng = np.random.default_rng(4)
    core = [[f"{t}{k}" for k in range(280)] for t in "abc"]
    others = [[f"{t}{k:03}same" for k in range(120)] for t in "abc"]  # too seldom for the core, all of one ending
    make = lambda t, u: " ".join(w for _ in range(20) for w in [*rng.choice(core[t], 7), rng.choice(others[u])])
    data = [(i, make(i % 3, i % 3), True) for i in range(600)] + [(600 + i, make(i % 3, (i + i // 3) % 3), False) for i in range(6)]
    scored = language_model.score_texts(spark.createDataFrame(data, "doc_id long, text string, learn boolean"), "learn")
    scores = [r.score for r in scored.where("not learn").orderBy("doc_id").collect()]
    assert min(scores[:3]) > max(scores[3:]) + 10  # the last three have the others of a foreign tongue


def test_repeated_passages(docs, rows, monkeypatch):
    seen, expected = set(), {}
    for i, text, *_ in rows:
        words = _words(text)
        kept = [True] * len(words)
        for a in range(len(words) - 19):
            run = tuple(words[a : a + 20])
            if run in seen:
                kept[a : a + 20] = [False] * 20
            seen.add(run)
        expected[i] = " ".join(w for w, k in zip(words, kept, strict=True) if k)
    for block_bytes in (8 << 20, 1 << 14):
        monkeypatch.setattr(repeated_passages, "in_blocks", partial(in_blocks, block_bytes=block_bytes))
        assert {r.doc_id: r.kept_text for r in repeated_passages.remove_repeats(docs).collect()} == expected


def test_near_duplicates(docs, rows):
    def sets(text):
        words = _words(text)
        return {tuple(words[a : a + 5]) for a in range(max(1, len(words) - 4))}

    shingles, label = {i: sets(t) for i, t, *_ in rows}, {i: i for i, *_ in rows}
    for _ in range(3):
        for a in shingles:
            for b in shingles:
                if len(shingles[a] & shingles[b]) >= 0.8 * len(shingles[a] | shingles[b]):
                    label[a] = label[b] = min(label[a], label[b])
    marked = near_duplicates.mark_near_duplicates(docs).collect()
    assert {r.doc_id: r.class_id for r in marked} == label and sum(r.kept for r in marked) == len(set(label.values()))
    kept = near_duplicates.drop_near_duplicates(docs.unionByName(docs))
    assert kept.columns == docs.columns and kept.count() == len(set(label.values()))


def test_no_link_of_a_large_band_is_missed(spark):
    rng = np.random.default_rng(3)
    base = [f"w{k}" for k in range(120)]
    texts = []
    for i in range(150):  # neighbours around the threshold, most of them unlike the first text
        words = list(base)
        for at in rng.choice(12, 3, replace=False):
            words[at * 10] = f"x{i}"
        texts.append(words)
    sets = [{tuple(w[a : a + 5]) for a in range(116)} for w in texts]
    label = list(range(150))
    for a in range(150):
        for b in range(a):
            if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                low, high = sorted((label[a], label[b]))
                label = [low if x == high else x for x in label]
    assert 1 < len(set(label)) < 150
    data = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(texts)], "doc_id long, text string")
    assert {r.doc_id: r.class_id for r in near_duplicates.mark_near_duplicates(data).collect()} == dict(enumerate(label))


def test_short_texts_of_a_large_band_are_linked(spark):
    notice = "the office stays closed on the first monday"
    texts = [f"{notice} x{i}" for i in range(400)]
    texts[200] = notice  # four of the five shingles of each other text
    data = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.class_id for r in near_duplicates.mark_near_duplicates(data).collect()} == {0}


def test_repeated_shingles_may_count(spark):
    once = " ".join(f"w{k}" for k in range(60))
    texts = [once, f"{once} {once} {once}", " ".join([once] * 4)]
    data = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    classes = lambda **more: {r.doc_id: r.class_id for r in near_duplicates.mark_near_duplicates(data, **more).collect()}
    assert classes() == {0: 0, 1: 0, 2: 0}
    few = "again " * 4 + " ".join(f"w{k}" for k in range(120))  # five in a row count once, or as often as they occur
    data = spark.createDataFrame([(0, few), (1, "again " * 90 + few)], "doc_id long, text string")
    assert classes() == {0: 0, 1: 0} and classes(weighted=True) == {0: 0, 1: 1}


def test_probability_jaccard():
    x, y = {1: 1, 2: 2, 3: 3}, {2: 4, 3: 1, 4: 1}
    exact_value = sum(1 / sum(max(x.get(j, 0) / x[i], y.get(j, 0) / y[i]) for j in {*x, *y}) for i in x if i in y)
    arrays = [(np.array(list(s)), np.array(list(s.values()))) for s in (x, y)]
    assert near_duplicates.probability_jaccard(*arrays) == pytest.approx(exact_value)


def test_signatures_estimate_similarity():
    common, total = np.arange(1, 1601, dtype=np.uint64), 2000
    sets = [np.append(common, np.arange(s, s + 200, dtype=np.uint64)) for s in (10_000, 20_000)]
    owner = np.repeat([0, 1], [1800, 1800])
    marks = near_duplicates.signatures(owner, np.concatenate(sets), np.ones(3600), 2, 2000)
    assert (marks[0] == marks[1]).mean() == pytest.approx(len(common) / total, abs=0.04)


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40) if i != 20] + [(5, 5), (3, 1)], "a long, b long")
    assert {r.node: r.root for r in connected(links).collect()} == {i: 0 if i <= 20 else 21 for i in range(41)}


def test_fingerprints(docs, rows):
    got = {r.doc_id: r for r in fingerprints.compare_with_edits(docs).collect()}
    assert len(got) == len(rows) and all(got[i].n_chars == len(t or "") for i, t, *_ in rows)
    long = [r for i, r in got.items() if 12 <= i < 51 and r.n_chars > 600]  # unlike their neighbours
    assert sum(r.near_edited > r.near_next for r in long) >= 0.9 * len(long)
    assert got[0].fingerprint == got[1].fingerprint and got[5].fingerprint == got[6].fingerprint


def test_fingerprints_notice_moved_passages(spark):
    words = [f"w{k}" for k in range(400)]
    texts = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(words[200:] + words[:200]))], "id long, text string")
    a, b = (set(enumerate(r.fingerprint)) for r in fingerprints.with_fingerprints(texts, "text", ["id"]).orderBy("id").collect())
    assert len(a & b) < fingerprints.PAIRS  # the sets of runs are nearly the same


def test_fingerprints_of_text_without_spaces(spark):
    rng = np.random.default_rng(8)
    make = lambda: "".join(chr(0x4E00 + c) for c in rng.integers(0, 3000, 900))
    texts = spark.createDataFrame([(i, make()) for i in range(12)], "doc_id long, text string")
    got = fingerprints.compare_with_edits(texts).collect()
    assert all(r.near_edited > 0 and r.near_next == 0 for r in got)


def test_html_layout():
    page = """<!doctype html><title>no</title><h1>A &amp; B</h1><p>one<br>two <b>bo</b>ld<p hidden>no</p><ul><li>a<li>b<ol><li>x<li>y</ol></ul>
    <table><tr><th>Name<th>N<tr><td>long name<td>1</table><script>"<p>no"</script><pre> a
   b</pre><div style="display:none">no<p>no</div>x < y"""
    assert html_text.visible_text(page) == "\n".join(
        ["A & B", "", "one", "two bold", "", "- a", "- b", "  1. x", "  2. y", "", "Name       N", "long name  1", "", " a", "   b", "", "x < y"]
    )
    assert html_text.visible_text("") == "" and html_text.visible_text("<div>" * 5000 + "deep") == "deep"


def test_an_open_head_ends_where_content_starts():
    for page in ("<head><title>T</title><p>Hello", "<html><head><head><meta charset=x><script>no</script> Hello</head>", "<head>\n<style>a{}</style>\n<!-- no --><body>Hello"):
        assert html_text.visible_text(page) == "Hello"
    assert html_text.visible_text("<head><template><p>no</p></template><title>no</title></head>Hello") == "Hello"


def test_only_attributes_hide_elements():
    shown = ['title="a hidden gem"', 'class="menu hidden md:block"', "data-x='style=display:none'", 'alt="x" data-hidden=1', "aria-hidden=false"]
    assert [html_text.visible_text(f"<a {a}>text</a>") for a in shown] == ["text"] * len(shown)
    for a in ("hidden", "HIDDEN=''", 'id="x"hidden', "style=display:none", "class=a style = 'color:red; visibility: hidden'"):
        assert html_text.visible_text(f"<a {a}>text</a>") == ""


def test_empty_tables_give_empty_results(spark, docs):
    none = docs.limit(0)
    results = [exact.mark_duplicates(none), packing.pack_documents(none, tokenizer_file()), mixing.mix(none), repeated_passages.remove_repeats(none)]
    results += [near_duplicates.mark_near_duplicates(none), fingerprints.compare_with_edits(none), html_text.extract_text(none, "text", "out")]
    results += [language_model.score_texts(none.selectExpr("doc_id", "text", "true as learn"), "learn")]
    assert all(r.count() == 0 for r in results)
