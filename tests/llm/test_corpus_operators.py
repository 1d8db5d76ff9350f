"""The corpus operators against brute force, on small made-up rows with odd cases among them."""

import hashlib
import io
import math
import random
import re

import pytest
from pyspark.sql import functions as F

from meterlake.llm import contamination, exact_dedup, html_text, mixing, pseudo_likelihood, quality, set_join, suffix_dedup, url_trust, warc

# Extra columns carry names that the operators use inside; they must not disturb them.
DOCS = "doc_id long, text string, lang string, source string, n_chars long, id long, key string, n long, component string, target double"


def documents(spark, texts, sources=None):
    sources = sources or ["web"] * len(texts)
    return spark.createDataFrame([(i, t, None, s, 7, 1, "k", 2, "c", 0.5) for i, (t, s) in enumerate(zip(texts, sources))], DOCS)


def by_id(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: random words, edited copies, shared passages, blanks, a null and a very long one."""
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 5)))
    plain = [" ".join(word() for _ in range(rng.randint(3, 90))) for _ in range(40)]
    passage = " ".join(word() for _ in range(15))
    edited = []
    for text in plain[:15]:
        words = text.split()
        words[rng.randrange(len(words))] = "changed"
        edited.append(" ".join(words))
    shared = [f"{a} {passage} {b}" for a, b in zip(plain[20:30], plain[30:40])]
    return [*plain, *edited, *shared, plain[0], plain[0].upper(), plain[0] + "\n", None, "", " \t\n", "one", "one", " ".join(plain) * 5]


def test_exact_duplicates(spark, texts):
    found = by_id(exact_dedup.exact_duplicates(documents(spark, texts)))
    bare = [re.sub(r"[\x20\x09-\x0D]", "", t or "") for t in texts]
    for i, text in enumerate(bare):
        group = [j for j, other in enumerate(bare) if other == text]
        keep = min(group, key=lambda j: (-len(texts[j] or ""), j))
        digest = hashlib.sha256(text.encode()).hexdigest()
        assert tuple(found[i]) == (i, keep, len(group), keep == i, digest)


def test_one_huge_group_of_copies_is_settled_without_a_shuffle_of_its_rows(spark):
    found = exact_dedup.exact_duplicates(documents(spark, ["same"] * 300 + ["other"])).collect()
    assert {(r.keep_id, r.group_size) for r in found} == {(0, 300), (300, 1)} and len(found) == 301


def _shingles(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[k : k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()


@pytest.mark.parametrize(("size", "percent"), [(4, 85), (5, 80), (1, 60)])
def test_near_duplicates(spark, texts, size, percent):
    found = by_id(set_join.near_duplicates(documents(spark, texts), size, percent))
    sets = [_shingles(t, size) for t in texts]
    label = list(range(len(texts)))
    links = [(i, j) for j, b in enumerate(sets) for i, a in enumerate(sets[:j]) if a and b and 100 * len(a & b) >= percent * len(a | b)]
    for _ in texts:
        for i, j in links:
            label[i] = label[j] = min(label[i], label[j])
    assert len(links) > 10
    assert {i: (r.n_shingles, r.component_id) for i, r in found.items()} == {i: (len(s), label[i]) for i, s in enumerate(sets)}


def test_repeated_passages(spark, texts):
    found = by_id(suffix_dedup.remove_repeats(documents(spark, texts), bucket_bytes=2000))
    size, seen = suffix_dedup.MATCH_BYTES, set()
    for i, text in enumerate(texts):
        data = (text or "").encode()
        strings = [data[k : k + size] for k in range(len(data) - size + 1)]
        gone = {p for k, s in enumerate(strings) if s in seen for p in range(k, k + size)}
        seen.update(strings)
        runs = sum(p - 1 not in gone for p in gone)
        kept = bytes(c for p, c in enumerate(data) if p not in gone)
        assert (found[i].n_bytes, found[i].n_removed, found[i].n_spans, bytes(found[i].kept)) == (len(data), len(gone), runs, kept)


def test_levels_merge_geometrically():
    import numpy as np

    index = suffix_dedup.SuffixLevels()
    for k in range(64):
        index.add(np.arange(k * 10, k * 10 + 10).astype(np.uint64), np.full(10, k))
    assert len(index.levels) <= 7 and sum(len(keys) for keys, _ in index.levels) == 640


def test_contamination(spark, texts):
    items = [("a", " ".join(texts[3].split()[:14])), ("b", texts[45]), ("short", "One"), ("blank", " "), ("null", None), (None, texts[5])]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    found = by_id(contamination.find_contamination(documents(spark, texts), benchmark))
    words = lambda t: re.findall(r"[0-9a-z\x80-\U0010ffff]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    dirty = 0
    for i, text in enumerate(texts):
        line, hit, names = words(text), set(), set()
        for name, item in items:
            item = words(item)
            size = min(10, len(item))
            windows = {tuple(item[k : k + size]) for k in range(len(item) - size + 1)} if item else set()
            for k in range(len(line) - size + 1):
                if tuple(line[k : k + size]) in windows:
                    hit.update(range(k, k + size))
                    names |= {name} - {None}
        dirty += bool(hit)
        digest = hashlib.sha256(",".join(sorted(names)).encode()).hexdigest()
        assert tuple(found[i]) == (i, len(line), len(hit), len(names), digest, bool(hit))
    assert 3 < dirty < len(texts)


def test_proximity_finds_reordered_terms(spark):
    docs = documents(spark, ["rare x x common odd", "odd y rare", "rare " + "z " * 30 + "odd", "common common"])
    anchors = spark.createDataFrame([(1, 0, "rare"), (1, 1, "odd")], "item long, place int, term string")
    index = contamination.postings(docs, anchors)
    assert {r.doc_id for r in contamination.proximity_matches(index, anchors).collect()} == {0, 1}


def test_mix_meets_every_target(spark):
    rng = random.Random(1)
    sources = [rng.choice(["a", "a", "a", "b", "c", None]) for _ in range(300)] + ["tiny", "void"]
    texts = ["w " * rng.randint(0, 30) for _ in range(300)] + ["w w w", None]
    docs = documents(spark, texts, sources)
    rows = mixing.mix_sources(docs).collect()
    assert sorted(rows, key=str) == sorted(mixing.mix_sources(docs.repartition(5)).collect(), key=str)
    total = sum(r["size"] for r in rows)
    weights = {"a": 1, "b": 2, "c": 3, "tiny": 1, "void": 2, None: 3}
    size = {s: sum(r["size"] for r in rows if r["source"] == s) for s in weights}
    target, open_sources = {}, set(weights)
    while True:  # share by weight, stop the sources above three epochs, share their excess again
        left = total - sum(3 * size[s] for s in weights if s not in open_sources)
        target = {s: left * weights[s] / sum(weights[o] for o in open_sources) if s in open_sources else 3 * size[s] for s in weights}
        over = {s for s in open_sources if target[s] > 3 * size[s]}
        if not over:
            break
        open_sources -= over
    for s in weights:
        mine = [r for r in rows if r["source"] == s]
        assert mine[0]["target"] == pytest.approx(target[s]) and abs(sum(r["taken"] for r in mine) - target[s]) <= 0.5
    assert all(r["taken"] <= 3 * r["size"] for r in rows)
    assert mixing.mixed_documents(docs).columns == [*docs.columns, "epoch"]


def test_quality_learns_from_labels(spark):
    rng = random.Random(2)
    good = [" ".join(rng.choice(["river", "stone", "tree", "light"]) for _ in range(20)) for _ in range(120)]
    bad = [" ".join(rng.choice(["buy!!", "win$$", "click##"]) for _ in range(20)) for _ in range(120)]
    docs = documents(spark, [*good, *bad, None, ""])
    labels = spark.createDataFrame([(i, int(i < 120), 0) for i in range(0, 240, 2)] + [(None, 1, 0), (1, None, 0)], "doc_id long, quality int, toxic int")
    model = quality.fit_quality(docs, labels)
    found = by_id(quality.score_quality(docs, model))
    assert sum(found[i].predicted == (i < 120) for i in range(1, 240, 2)) >= 118
    assert 0 <= found[240].score <= 1 and found[240].score == found[241].score
    assert quality.keep_quality(docs, model).columns == docs.columns
    assert by_id(quality.score_quality(docs, quality.fit_quality(docs, labels.limit(0))))[0].score == 0.5


def test_pseudo_likelihood(spark):
    import numpy as np

    order = ["the cat sat on the mat"] * 60
    docs = documents(spark, [*order, "mat the on sat cat the", None, "", "unseen"])
    found = by_id(pseudo_likelihood.pseudo_likelihood(docs))
    assert found[0].n_tokens == 6 and found[0].log_likelihood < 0 and found[61].n_tokens == 0
    assert found[61].log_likelihood == 0 and found[62].mean_log_likelihood is None
    assert found[0].mean_log_likelihood > found[60].mean_log_likelihood
    tokens = pseudo_likelihood.corpus_tokens(pseudo_likelihood.word_counts(docs))
    assert np.bincount(tokens.classes, np.exp(tokens.log_shares))[np.unique(tokens.classes)] == pytest.approx(1)


def test_every_word_has_a_probability_of_its_own(spark):
    texts = [f"w{i}" for i in range(60) for _ in range(1 + i % 7)]  # alone, so all have the same context
    found = pseudo_likelihood.pseudo_likelihood(documents(spark, texts), vocabulary=5).collect()
    by_word = {texts[r.doc_id]: r.log_likelihood for r in found}
    assert sum(math.exp(p) for p in by_word.values()) == pytest.approx(1, abs=0.02)


def test_words_of_one_class_depend_on_the_context(spark):
    pairs = [f"a{i} b{i}" for i in range(200)]
    docs = documents(spark, pairs * 40).repartition(1)
    tokens = pseudo_likelihood.corpus_tokens(pseudo_likelihood.word_counts(docs))
    network = pseudo_likelihood.fit_network(docs, tokens)
    kind = [int(tokens.classes[tokens.encode(w)[1]]) for w in pseudo_likelihood.word_hashes([p.encode() for p in pairs])]
    swaps = [(i, j) for i in range(200) for j in range(200) if i != j and kind[i] == kind[j]]
    score = lambda texts: pseudo_likelihood.score(network, [t.encode() for t in texts], tokens)[1].mean()
    assert score([f"a{i} b{i}" for i, _ in swaps]) > score([f"a{i} b{j}" for i, j in swaps]) + 0.01


def test_main_text():
    page = (  # made-up page
        "<html><head><title>T</title></head><body class='has-sidebar'><div class=cookie-notice>We use cookies</div><nav><a href=/>Home</a></nav>"
        "<article><h1>Head&amp;line</h1><p>First <b>par</b>t.<br>More\n text <p>Second.<script>if (a</p>) x</script></article>"
        "<div id=comments><p>Nice post, nice post, nice post</p></div><footer>&copy; x</footer></body></html>"
    )
    assert html_text.main_text(page) == "Head&line First part. More text Second."
    assert [html_text.main_text(x) for x in (None, "", "<p>", "plain", "<!-- open")] == ["", "", "", "plain", ""]


PAGES = "page_id long, url string, html string, host string, payload string"


def test_archives_round_trip(spark, scratch):
    bodies = ["<p>é" + "x" * k for k in range(30)] + ["<p>é", "<p>é", None, "", None]
    pages = spark.createDataFrame([(i, f"http://h/ {i}\r\n" if i % 3 else None, b, "h", "p") for i, b in enumerate(bodies)], PAGES)
    found = by_id(warc.read_archives(warc.write_archives(pages, scratch + "/a")), "record_id")
    for i, body in enumerate(bodies):
        data = (body or "").encode()
        last = max(j for j, b in enumerate(bodies) if (b or "") == (body or ""))
        row = found[f"urn:page:{i}"]
        assert (row.payload_bytes, row.payload_digest) == (len(data), warc.sha1_base32(data))
        assert (row.record_type, row.refers_to) == (("response", None) if last == i else ("revisit", f"urn:page:{last}"))
        assert row.payload == (data if last == i else None)


def test_broken_records_are_refused():
    record = warc.record_bytes("response", "urn:x", "2025-01-01T00:00:00Z", None, b"body", warc.sha1_base32(b"body"), None)
    assert warc.parse_record(record)["payload"] == b"body"
    for broken in (record[:-1], record.replace(b"body", b"bodx"), record.replace(b"WARC/1.1", b"X"), record.replace(b"WARC-Date", b"Date")):
        with pytest.raises(ValueError):
            warc.parse_record(broken)
    import zstandard

    with pytest.raises(ValueError):
        list(warc.read_frames(io.BytesIO(zstandard.compress(record)[:-3])))


def test_url_rules_and_link_trust(spark):
    link = lambda *hosts: "".join(f'<a class=x href="https://{h}/p">x</a>' for h in hosts)
    rows = [  # made-up hosts
        (0, "http://Good.org/a?x", link("friend.net"), "h", "p"),
        (1, "http://bad.org/en/1", "", "h", "p"),
        (2, "http://friend.net/#x", "", "h", "p"),
        (3, "http://shady.net", link("bad.org", "bad.org"), "h", "p"),
        (4, "http://lone.net/q", None, "h", "p"),
        (5, None, None, "h", "p"),
        (6, "no scheme", "", "h", "p"),
    ]
    found = by_id(url_trust.judge_urls(spark.createDataFrame(rows, PAGES), [("allow", "org/"), ("block", "bad.org/en")]), "page_id")
    assert [tuple(found[i])[1:5] for i in range(7)] == [
        ("good.org", "/a", "org/", "allow"),
        ("bad.org", "/en/1", "bad.org/en", "block"),
        ("friend.net", "/", None, "allow"),
        ("shady.net", "", None, "block"),
        ("lone.net", "/q", None, "allow"),
        ("", "", None, "allow"),
        ("", "", None, "allow"),
    ]
    assert found[2].trust > 0 and found[3].distrust > 0


def test_distrust_reaches_far_hosts_however_many_are_trusted(spark):
    link = lambda host: f'<a href="https://{host}/">x</a>'
    chain = ["bad.net", "a.net", "b.net", "c.net"]  # made-up hosts, each linking to the one before; the last two to each other
    rows = [(i, f"http://{h}/", link(chain[i - 1]) if i else "", "h", "p") for i, h in enumerate(chain)]
    rows[2] = (2, "http://b.net/", link("a.net") + link("c.net"), "h", "p")
    rows += [(10 + i, f"http://t{i}.org/", "", "h", "p") for i in range(300)]
    found = by_id(url_trust.judge_urls(spark.createDataFrame(rows, PAGES), [("allow", "org/"), ("block", "bad.net/")]), "page_id")
    assert [found[i].verdict for i in range(4)] == ["block"] * 4 and found[10].verdict == "allow"
    # Distrust flows against the links: b gets that of a and c, c gets that of b.
    a = 0.15 * 0.85
    b = 0.85 * (a + found[3].distrust)
    assert found[2].distrust == pytest.approx(b, rel=0.02) and found[3].distrust == pytest.approx(0.85 * b, rel=0.02)


def test_empty_tables(spark):
    docs = documents(spark, ["x"]).limit(0)
    pages = spark.createDataFrame([], PAGES)
    benchmark = spark.createDataFrame([], "item_id string, text string")
    results = [
        exact_dedup.exact_duplicates(docs),
        set_join.near_duplicates(docs),
        suffix_dedup.remove_repeats(docs),
        contamination.find_contamination(docs, benchmark),
        mixing.mix_sources(docs),
        pseudo_likelihood.pseudo_likelihood(docs),
        html_text.extract_main_text(pages),
        warc.read_archives(warc.write_archives(pages)),
        url_trust.judge_urls(pages, []),
    ]
    assert [r.count() for r in results] == [0] * len(results)
    full = documents(spark, ["a b"])
    assert contamination.find_contamination(full, benchmark).filter(~F.col("contaminated")).count() == 1


def test_filters_and_mix_judge_each_row_where_ids_are_null_or_repeated(spark):
    import numpy as np

    rows = lambda *pairs: spark.createDataFrame([(i, t, "web") for i, t in pairs], "doc_id long, text string, source string")
    left = lambda df: sorted(((r.doc_id, r.text) for r in df.collect()), key=str)
    good, bad = "river stone tree light", "buy!! win$$ click##"
    both = [(1, good), (1, bad), (None, good), (None, bad)]
    model = quality.train([good.encode(), bad.encode()] * 60, np.array([1, 0] * 60))
    assert left(quality.keep_quality(rows(*both), model)) == [(1, good), (None, good)]
    benchmark = spark.createDataFrame([("a", bad)], "item_id string, text string")
    assert left(contamination.drop_contaminated(rows(*both), benchmark)) == [(1, good), (None, good)]
    copies = rows((None, good), (2, good), (1, good), (1, good), (1, bad), (None, "x"), (None, "x"))
    for drop in (exact_dedup.drop_exact_duplicates, set_join.drop_near_duplicates):
        assert left(drop(copies)) == [(1, bad), (1, good), (None, "x")]
    mixed = [(None, good), (None, bad), (1, good), (1, good), (1, bad)]
    assert left(mixing.mixed_documents(rows(*mixed))) == sorted(mixed, key=str)


def test_filters_keep_columns(spark, texts):
    docs = documents(spark, texts)
    benchmark = spark.createDataFrame([("a", texts[3])], "item_id string, text string")
    for kept in (exact_dedup.drop_exact_duplicates(docs), set_join.drop_near_duplicates(docs), contamination.drop_contaminated(docs, benchmark)):
        assert kept.columns == docs.columns and 0 < kept.count() < len(texts)
