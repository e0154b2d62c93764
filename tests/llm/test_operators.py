"""Each operator against a plain restatement of its result, over rows that hold every odd case."""

from __future__ import annotations

import math
import os
import re
import time
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from marquee.llm import benchmarks, html_text, language_model, languages, mixing, phrases, repeats, simhash, token_lengths, urls
from tests.llm.rows import documents, none

SPACE = re.compile(r"[^\x20\x09-\x0D]+")
FOLD = {i: i + 32 for i in range(65, 91)}
LOUD = {b: a for a, b in FOLD.items()}


def rows(df):
    return [r.asDict() for r in df.collect()]


def key(row):
    return repr((row["doc_id"], row["text"]))


def test_repeats_go_and_the_rest_stays(spark):
    docs = documents(spark)
    words = {key(r): SPACE.findall(r["text"] or "") for r in rows(docs)}
    count = Counter(tuple(w[i : i + 35]) for r in rows(docs) for w in [words[key(r)]] for i in range(len(w) - 34))
    found = rows(repeats.remove_repeats(docs))
    assert len(found) == docs.count()
    for r in found:
        w = words[key(r)]
        gone = {i + j for i in range(len(w) - 34) if count[tuple(w[i : i + 35])] > 1 for j in range(35)}
        assert (r["n_words"], r["n_removed"]) == (len(w), len(gone))
        assert SPACE.findall(r["kept_text"] or "") == [x for i, x in enumerate(w) if i not in gone]
        assert gone or r["kept_text"] == r["text"]
    assert any(0 < r["n_removed"] < r["n_words"] for r in found)
    assert rows(repeats.remove_repeats(none(spark))) == []


def test_benchmark_passages_are_found_in_place(spark, monkeypatch):
    docs = documents(spark)
    long = next(r["text"] for r in rows(docs) if len(SPACE.findall(r["text"] or "")) > 60)
    pieces = SPACE.findall(long)
    items = [(1, " ".join(pieces[5:20]).translate(LOUD)), (2, "ONE!"), (3, None), (None, pieces[0]), (4, "--"), (1, " ".join(pieces[5:20]).translate(LOUD))]
    items = spark.createDataFrame(items, "item_id long, text string")
    found = rows(benchmarks.find_passages(docs, items))
    hit = next(r for r in found if r["text"] == long)
    assert "1" in hit["items"] and hit["n_hit"] >= 15
    assert any(" ".join(pieces[5:20]) in long[p["start"] : p["end"]] for p in hit["passages"])
    assert [r["items"] for r in found if r["text"] == "one"] == [["2"]]
    assert all(r["n_hit"] == 0 for r in found if not r["text"])
    # Several automata find what one finds.
    monkeypatch.setattr(benchmarks, "AUTOMATON_CHARS", 20)
    again = rows(benchmarks.find_passages(docs, items))
    assert sorted(map(repr, again)) == sorted(map(repr, found))
    assert all(r["n_hit"] == 0 for r in rows(benchmarks.find_passages(docs, items.limit(0))))
    assert rows(benchmarks.find_passages(none(spark), items)) == []


def test_one_part_of_a_benchmark_is_in_memory_at_a_time(spark, monkeypatch):
    held = []
    windows = benchmarks._windows
    monkeypatch.setattr(benchmarks, "_windows", lambda items, window: held.append(len(items)) or windows(items, window))
    monkeypatch.setattr(benchmarks, "AUTOMATON_CHARS", 40)
    items = [(i, f"item {i} ba") for i in range(12)] + [(99, "one")] * 500
    found = benchmarks.find_passages(documents(spark), spark.createDataFrame(items, "item_id long, text string"))
    assert len(held) > 2 and sum(held) == 13
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("MapInArrow") == 2  # the last scan and the summaries
    assert [r["items"] for r in rows(found) if r["text"] == "one"] == [["99"]]


def test_text_scores(spark):
    docs = documents(spark)
    train = F.crc32(F.col("doc_id").cast("string")) % 5 != 1
    tokens = lambda r: [*SPACE.findall((r["text"] or "").translate(FOLD)), "\0"]
    seen = Counter(t for r in rows(docs) if r["doc_id"] is not None and zlib.crc32(str(r["doc_id"]).encode()) % 5 != 1 for t in tokens(r))
    total = sum(seen.values())
    for r in rows(language_model.score_texts(docs, train)):
        own = tokens(r)
        base = sum(math.log10((seen[t] + 0.5) / (total + 0.5 * (len(seen) + 1))) for t in own)
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(own), sum(seen[t] > 0 for t in own), total)
        assert math.isclose(r["base_score"], base, rel_tol=1e-9) and r["score"] < 0
    untrained = rows(language_model.score_texts(docs, F.lit(False)))
    assert {r["score"] for r in untrained} == {0.0} == {abs(r["base_score"]) for r in untrained}
    assert rows(language_model.score_texts(none(spark), train)) == []


def test_text_scores_equal_a_plain_bigram_model(spark):
    docs = documents(spark)
    train = F.crc32(F.col("doc_id").cast("string")) % 5 != 1
    fold = F.when(~F.coalesce(train, F.lit(False)), 2).when(F.pmod(F.xxhash64("text"), F.lit(10)) == 0, 1).otherwise(0)
    texts = [([*SPACE.findall((r["text"] or "").translate(FOLD)), "\0"], r["fold"]) for r in rows(docs.withColumn("fold", fold))]

    def counts(folds):
        single, pair, before = Counter(), Counter(), Counter()
        for own, f in texts:
            if f in folds:
                single.update(own)
                pair.update(zip(["", *own], own))
                before.update(["", *own[:-1]])
        return single, pair, before

    def estimates(own, single, pair, before):
        total = sum(single.values())
        return [(before[a], pair[a, b] / max(before[a], 1), single[b] / total, 1 / (len(single) + 1)) for a, b in zip(["", *own], own)]

    single, pair, before = counts({0})
    cell = lambda x: -1 if x == 0 else round(-math.log(x) / language_model.STEP)
    held = Counter((n.bit_length(), cell(p), cell(s)) for own, f in texts if f == 1 for n, p, s, _ in estimates(own, single, pair, before))
    weights = language_model.learn_weights(*np.array([(*k, n) for k, n in sorted(held.items())]).T, even=1 / (len(single) + 1))
    model = counts({0, 1})
    expected = Counter()
    for own, _ in texts:
        expected[round(sum(math.log10(np.dot(weights[n.bit_length()], (p, s, e))) for n, p, s, e in estimates(own, *model)), 6)] += 1
    assert Counter(round(r["score"], 6) for r in rows(language_model.score_texts(docs, train))) == expected


def test_unseen_words_keep_a_chance(spark):
    docs = [(i, "the1 cat sat on the1 mat") for i in range(400)] + [(1000, "the1 neverseen")]
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    worst = min(r["score"] for r in rows(language_model.score_texts(docs, F.col("doc_id") < 1000)))
    assert -20 < worst < -2


def test_mixture_weights_find_the_maximum_likelihood():
    # Made-up counts: pairs explain tokens after frequent contexts, single tokens explain them after rare ones.
    cells = np.array([[9, 7, 80, 90], [9, -1, 60, 10], [1, -1, 50, 100]])
    weights = language_model.learn_weights(*cells.T, even=1e-6)
    assert np.allclose(weights.sum(axis=1), 1) and weights[9, 0] > 0.8 and weights[1, 1] > 0.99 and weights[0, 0] == 0


def test_near_duplicates_equal_all_pairs(spark):
    docs = documents(spark)
    all_rows = rows(docs)

    def fingerprint(text):
        w = SPACE.findall((text or "").translate(FOLD))
        h = [xxhash.xxh64_intdigest(" ".join(w[i : i + 3]).encode(), 42) for i in range(max(1, len(w) - 2))] if w else [0]
        return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))

    marks = [fingerprint(r["text"]) for r in all_rows]
    group = list(range(len(marks)))
    for _ in marks:
        group = [min(g for g, n in zip(group, marks) if (m ^ n).bit_count() <= 2) for m in marks]
    least = lambda g: min((r["doc_id"] for r, h in zip(all_rows, group) if h == g and r["doc_id"] is not None), default=None)
    expected = sorted(repr((r["doc_id"], m, least(g))) for r, m, g in zip(all_rows, marks, group))
    found = rows(simhash.near_duplicates(docs))
    assert sorted(repr((r["doc_id"], r["fingerprint"] % 2**64, r["component_id"])) for r in found) == expected
    firsts = simhash.first_of_each_group(docs.drop("fingerprint"))
    assert firsts.count() == len(set(group)) and firsts.columns == docs.drop("fingerprint").columns
    assert rows(simhash.near_duplicates(none(spark))) == []


@pytest.mark.parametrize("radius", [1, 2])
def test_every_close_pair_is_linked(spark, radius):
    rng = np.random.default_rng(radius)
    seeds = rng.integers(-(2**63), 2**63, 30)
    flips = [[int(b) for b in rng.choice(64, radius, replace=False)] for _ in seeds]
    near = [int(s) ^ sum(1 << b for b in f) for s, f in zip(seeds.tolist(), flips)]
    signed = [n - 2**64 if n >= 2**63 else n + 2**64 if n < -(2**63) else n for n in near]
    marks = spark.createDataFrame([(m,) for m in {*seeds.tolist(), *signed}], "fingerprint long")
    links = {frozenset((r["a"], r["b"])) for r in rows(simhash.link_fingerprints(marks, radius))}
    assert links == {frozenset(p) for p in zip(seeds.tolist(), signed)}


def test_languages_of_held_out_texts(spark):
    # Made-up languages that differ in their syllables.
    rng = np.random.default_rng(0)
    say = lambda parts: " ".join("".join(rng.choice(parts, 3)) for _ in range(12))
    data = [(i, say(["ka", "to", "mi"]), "x") if i % 2 else (i, say(["sch", "ung", "er"]), "y") for i in range(80)]
    docs = spark.createDataFrame(data + [(None, None, "x"), (98, "12 ! ½ ² ①", "y"), (99, "", None)], "doc_id long, text string, lang string")
    found = rows(languages.predict_languages(docs, F.col("doc_id") < 40))
    assert all(r["lang_pred"] == r["lang"] and 0 < r["score"] <= 1 for r in found if r["doc_id"] is not None and r["doc_id"] < 90)
    assert [(r["lang_pred"], r["score"]) for r in found if r["doc_id"] in (None, 98, 99)] == [("und", 0.0)] * 3
    assert {r["lang_pred"] for r in rows(languages.predict_languages(docs, F.lit(False)))} == {"und"}
    assert rows(languages.predict_languages(none(spark), F.lit(True))) == []
    assert len(rows(languages.predict_languages(documents(spark), F.lit(True)))) == documents(spark).count()


def test_phrases_are_the_shortest_new_ones(spark):
    assert phrases.phrase_ends("aabababb") == [1, 3, 6, 7, 8]
    assert phrases.phrase_ends("aaa") == [1, 3] and phrases.phrase_ends("") == []
    docs = documents(spark).withColumn("other", F.lower("text"))
    found = phrases.add_fingerprints(docs, {"text": "fingerprint", "other": "second"})
    found = rows(found.withColumn("near", phrases.likeness(F.col("fingerprint"), F.col("second"))))
    assert len(found) == docs.count() and all(0 <= r["near"] <= 1 for r in found)
    assert all(r["near"] == 1 for r in found if (r["text"] or "") == (r["other"] or ""))


def test_mixture_reaches_its_budget(spark):
    weights = mixing.temperature_weights({"a": 800, "b": 100, "c": 0, None: 100}, repeats=2.0)
    assert math.isclose(weights["b"] / 100, 2 * weights["a"] / 800, rel_tol=1e-6) and weights["c"] == 0
    even = mixing.temperature_weights({"a": 800, "b": 100}, entropy=0.9)
    assert math.isclose(-sum(w * math.log(w) for w in even.values()), 0.9 * math.log(2), rel_tol=1e-6)
    data = [(i, "w " * (1 + i % 7), ("a", "a", "a", "b", None)[i % 5]) for i in range(2000)]
    docs = spark.createDataFrame(data, "doc_id long, text string, source string")
    total = {r["source"]: r["n"] for r in rows(docs.groupBy("source").agg(F.sum(F.size(F.split(F.trim("text"), " "))).alias("n")))}
    mixed = rows(mixing.mix_sources(docs, repeats=1.5))
    used = Counter()
    for r in mixed:
        used[r["source"]] += r["n_tokens"]
    assert {r["doc_id"] for r in mixed} == set(range(2000))
    largest = max(total, key=total.get)
    assert used[largest] == total[largest]
    least = min(total, key=total.get)
    assert 0 <= used[least] - 1.5 * total[least] <= 7 + 1e-6 * total[least]
    assert mixing.mix_sources(documents(spark)).count() >= documents(spark).count()
    assert rows(mixing.mix_sources(none(spark))) == []


def test_epochs_permute_blocks_and_their_documents(spark, monkeypatch):
    monkeypatch.setattr(mixing, "BLOCK_BITS", 4)
    data = [(i, "w " * 5, "ab"[i > 1900]) for i in range(2000)]
    mixed = rows(mixing.mix_sources(spark.createDataFrame(data, "doc_id long, text string, source string"), entropy=1.0, repeats=None))
    epochs = {}
    for r in sorted((r for r in mixed if r["source"] == "b"), key=lambda r: r["place"]):
        epochs.setdefault(r["epoch"], {}).setdefault(r["block"], []).append(r["doc_id"])
    whole = [e for e, blocks in epochs.items() if sum(map(len, blocks.values())) == 99]
    assert len(whole) > 10
    held = {frozenset(frozenset(ids) for ids in epochs[e].values()) for e in whole}
    assert len(held) == 1 and len(next(iter(held))) > 10  # the same documents share a block in every epoch
    assert len({tuple(i for b in sorted(epochs[e]) for i in epochs[e][b]) for e in whole}) == len(whole)
    assert len({tuple(min(epochs[e][b]) for b in sorted(epochs[e])) for e in whole}) > len(whole) // 2


def test_token_lengths(spark):
    docs = spark.createDataFrame([("one two",), ("one",), ("",), (None,), ("one two",)], "text string")
    found = {r["context_limit"]: r for r in rows(token_lengths.context_limits(token_lengths.length_histogram(docs)))}
    assert {k: r["documents"] for k, r in found.items()} == {0: 2, 1: 1, 2: 2}
    assert found[1]["tokens_kept"] == 3 and found[1]["tokens_cut"] == 2 and found[1]["share_within"] == 0.6
    assert found[2]["tokens_kept"] == 5 and rows(token_lengths.context_limits(token_lengths.length_histogram(none(spark)))) == []


def test_very_long_white_space_is_counted():
    with open(f"{os.environ['TOKENIZER_DIR']}/{token_lengths.VOCABULARY}", "rb") as file:
        encoding = token_lengths.encoder(file.read())
    assert token_lengths.count_tokens(encoding, " " * 5_000_000 + "word") == 5_000_000
    n = token_lengths.LONG_SPACE
    for text in (" " * n + "word", "a b" + "\n" * n + " c", " " * n, "x" + "\t" * (n + 3) + "y  z" + " " * 2 * n, " " * (n - 1) + "\x1c" + " " * n + "!"):
        assert token_lengths.count_tokens(encoding, text) == len(encoding.encode_ordinary(text))


def test_url_rules(spark):
    rules = [("com", "/", "allow"), ("bad.com", "/x", "block"), ("ok.bad.com", "/x", "allow"), ("dup.org", "/", "allow"), ("dup.org", "/", "block"), (None, "/", "block")]
    expected = {
        "http://A.com/?q": ("a.com", "/", "com/", "allow"), "https://w.BAD.com/xy#z": ("w.bad.com", "/xy", "bad.com/x", "block"),
        "http://notbad.com/x": ("notbad.com", "/x", "com/", "allow"), "http://z.ok.bad.com/x/": ("z.ok.bad.com", "/x/", "ok.bad.com/x", "allow"),
        "http://com": ("com", "", None, "allow"), "http://dup.org/a": ("dup.org", "/a", "dup.org/", "block"),
        "bad.com/x": ("", "", None, "allow"), "": ("", "", None, "allow"), None: ("", "", None, "allow"),
        "x\n://b.net/a?c/d": ("b.net", "/a", None, "allow"),
    }
    pages = spark.createDataFrame([(u, "own") for u in [*expected, None, ""]], "url string, Host string")
    found = urls.judge_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string"))
    found = {(r["url"], r["host"], r["path"], r["rule"], r["verdict"]) for r in rows(found)}
    assert found == {(u, *e) for u, e in expected.items()}
    nothing = spark.createDataFrame([], "host string, path string, verdict string")
    assert {r["rule"] for r in rows(urls.judge_urls(pages, nothing))} == {None}


def test_cascade_is_exact_over_many_keys(spark, tmp_path):
    every = spark.range(20000).select(F.concat(F.lit("k"), "id").alias("key"))
    listed = every.where("crc32(key) % 50 = 0")
    holds = urls.build_cascade(listed, every, str(tmp_path))
    wrong = every.where(holds(F.col("key")) != (F.crc32("key") % 50 == 0))
    assert wrong.count() == 0


def test_main_text():
    # A made-up page.
    page = """<html><head><title>T</title><style>p{}</style></head><body><header class=site>Site name</header>
    <nav><ul><li><a href=/>Home</a></ul></nav><div id="cookie-notice">We use cookies.</div>
    <article><header><h1>A  &amp; B</h1></header><p>First <b>par</b>t.<br>Next&nbsp;line<p>Short.
    <div class="ad">Buy!</div><aside>Side</aside><script>var a = "</p>";</script><!-- x --><form>Name <input></form>
    <p>Last.</p><section class="comments"><p>I disagree with all of this.</p></section></article>
    <div class=sidebar>More</div><footer>&copy; me</footer></body></html>"""
    assert html_text.main_text(page) == "A & B First part. Next line Short. Last."
    plain = "<div><a href=a>Home</a> <a href=b>About</a></div><h1>Title</h1>" + "<p>Some words of a story that goes on for a while.</p>" * 4
    assert html_text.main_text(plain).startswith("Title Some words") and "Home" not in html_text.main_text(plain)
    assert [html_text.main_text(x) for x in (None, "", "<p>", "<", "a < b")] == ["", "", "", "<", "a < b"]
    assert html_text.main_text("<p class='" * 3000) is not None


def test_main_text_without_optional_end_tags():
    # Made-up pages.
    pages = {
        "<article><h1>T</h1><p class=notice>Cookies</p><p>Story text</p></article>": "T Story text",
        "<article><ul><li class=share>Tweet</li><li>One<ul><li class=ad>Buy</li><li>Inner</li></ul></li><li>Two</li></ul></article>": "One Inner Two",
        "<main><table><thead><tr><th class=ad>x</th><th>A</th></tr></thead><tbody><tr class=promo><td>y</td></tr><tr><td>B<p>C</p></td></tr></tbody></table></main>": "A B C",
        "<article><dl><dt class=login>Sign in</dt><dd>Word</dd></dl><div><p class=ad>Buy</p><h2>Next</h2></div></article>": "Word Next",
    }
    for page, text in pages.items():
        bare = re.sub("</(p|li|dt|dd|tr|td|th|thead|tbody)>", "", page)
        assert (html_text.main_text(page), html_text.main_text(bare)) == (text, text) and bare != page


def test_surge_and_dive_choose_the_text(monkeypatch):
    # A made-up page.
    page = "<p>Before</p><div></div>" + "<p>A</p>" * 3 + "<article><p>Story</p></article><p>After</p>"
    assert html_text.main_text(page) == "Story"
    monkeypatch.setattr(html_text, "_surge_and_dive", lambda sizes, headings: (0, len(sizes)))
    assert html_text.main_text(page) == "Before A A A Story After"


def test_main_text_takes_time_in_proportion():
    def seconds(n):
        start = time.process_time()
        for piece in ("<div>x", "<td><p>x", "<p><button><foo><div></div>"):
            html_text.main_text(piece * n + "</p></bar>" * n)
        return time.process_time() - start

    assert seconds(40_000) < 12 * max(seconds(10_000), 0.1)


def test_main_text_keeps_its_links():
    # Made-up pages.
    story = "<p>Some words of a story that goes on for a while.</p>" * 3
    words = " ".join(["Some words of a story that goes on for a while."] * 3)
    head, sources = "<h1><a href=/1>Title</a></h1>", "".join(f"<li><a href=/{i}>Source {i}</a></li>" for i in range(5))
    listed = " ".join(f"Source {i}" for i in range(5))
    menu = "<div><a href=/>Home</a></div>"
    assert html_text.main_text(f"{menu}<article>{head}{menu}<p><a href=/2>By me</a></p>{story}<ul>{sources}</ul></article>") == f"Title Home By me {words} {listed}"
    assert html_text.main_text(f"{menu}<article>{head}</article><p>About us</p>") == "Title"
    assert html_text.main_text(f"{menu}{head}{story}<ul>{sources}</ul>{story}{menu}") == f"Title {words} {listed} {words}"
    assert html_text.main_text(f"{menu}<div>{story}</div><article><a href=/3>Another story</a></article>") == words


@pytest.mark.parametrize(
    "page",
    [
        "<div class='layout has-sidebar'>{}</div>", "<div class=sidebar>{}</div>", "<form id=page><nav>Menu</nav>{}</form><p>About us</p>",
        "<main><h1></h1><div class=promo>{}</div></main>", "<form>{}<aside><article class=related>A teaser.</article></aside></form>",
        "{}<div class=comments><article class=comment>I disagree.</article></div>",
    ],
)
def test_main_text_survives_what_is_around_it(page):
    # Made-up pages.
    for name in ("", "post comments-open", "related"):
        article = f"<article class='{name}'><h1>Title</h1><p>A story.</p><div class=comments>I agree.</div></article>"
        assert html_text.main_text(page.format(article)) == "Title A story."
    story = "Some words of a story that goes on for a while."
    assert html_text.main_text(f"<form><div class=has-sidebar><p>{story}<p>{story}</div><footer>About us</footer></form>") == f"{story} {story}"


def test_extract_text_keeps_rows(spark):
    pages = spark.createDataFrame([(1, None, "t"), (1, "<p>x</p>", "t"), (2, "<p>x</p>", None)], "page_id long, html string, Text string")
    assert sorted((r["page_id"], r["text"], r["n_chars"]) for r in rows(html_text.extract_text(pages))) == [(1, "", 0), (1, "x", 1), (2, "x", 1)]
