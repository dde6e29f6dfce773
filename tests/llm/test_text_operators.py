"""The text operators against plain Python on small, odd tables. All texts are made up for the tests."""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.llm import (bpe, chat, crf, fingerprint, language, mixing, near_duplicates, page_text, quality, sharding,
                          toxicity)

DOCS = "doc_id long, text string, lang string, source string, kept string, size string, row string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def invented(seed: int, n: int, letters: str = "abcdefgh") -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Nulls in every column, empty and long texts, repeated rows, and extra columns with clashing names."""
    long = invented(1, 6000)
    texts = [None, "", " \n\t ", "!!! ###", "one two", invented(2, 300), invented(2, 300), long, "a b c " * 100,
             "line\n" * 60, invented(3, 80) + " é😀", *(invented(i, 60 + i) for i in range(10, 40))]
    rows = [(i, t, ["en", "fr", None][i % 3], ["s1", None, "s2"][i % 3], "x", "y", "z") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[5], (None, "no id " + invented(4, 60), "en", "s1", None, None, None)], DOCS)


def counts_of(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), sum(c in quality.SYMBOLS for c in text), len(lines) - len(set(lines)),
            len(repeated))


def test_quality_counts(docs):
    for row in quality.with_counts(docs).collect():
        assert tuple(row[c] for c in quality.COUNTS) == counts_of(row["text"]), row["text"]


def test_quality_rejects_what_is_unusual(spark):
    good = [(i, invented(i, 100), "en", "s") for i in range(80)]
    bad = [(100, invented(7, 100).upper(), "en", "s"), (101, invented(8, 100).replace(" ", " ## "), "en", "s"),
           (102, "too short", "en", "s")]
    table = spark.createDataFrame(good + bad, "doc_id long, text string, lang string, source string")
    kept = quality.keep_good(table)
    assert kept.columns == table.columns
    assert {r["doc_id"] for r in kept.collect()} == {i for i, *_ in good}
    assert quality.keep_good(table.limit(0)).count() == 0


def test_quality_rejects_junk_that_fills_a_third_of_a_large_source(spark):
    def text(i, symbols):
        return invented(i, 100) + " " + "#" * symbols

    rows = [(i, text(i, 45 if i % 3 == 0 else i % 3), "en", "large") for i in range(600)]
    rows += [(1000 + i, text(1000 + i, i % 3), "en", f"s{i % 4}") for i in range(120)]
    kept = quality.keep_good(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    assert {r["doc_id"] for r in kept.collect()} == {i for i, *_ in rows if i >= 1000 or i % 3}


def test_filters_keep_columns_and_odd_rows(docs):
    for keep in (quality.keep_good, language.keep_identified, near_duplicates.keep_one_of_each, mixing.repeat_by_weight):
        assert keep(docs).columns == docs.columns
        keep(docs).collect()


def test_language_on_held_out_texts_and_switches(spark):
    alphabets = {"aa": "abcde", "bb": "defgh", "cc": "ghijk"}
    rows = [(i, invented(i, 60, a), lang) for i in range(90) for j, (lang, a) in enumerate(alphabets.items()) if i % 3 == j]
    model = language.learned_from(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    tests = [(1000 + i, invented(1000 + i, 40, a), lang) for i, (lang, a) in enumerate(list(alphabets.items()) * 5)]
    odd = [(1, None, "und"), (2, "12 ! ½ ² Ⅷ", "und"), (3, "", "und")]
    found = language.with_language(spark.createDataFrame(tests + odd, "doc_id long, text string, lang string"), model)
    for row in found.collect():
        assert row["lang_pred"] == row["lang"] and 0 <= row["score"] <= 1
    shares = model.shares([invented(1, 300, "abc") + " " + invented(2, 100, "ijk")])[0]
    assert shares[0] == pytest.approx(0.75, abs=0.08) and shares[2] == pytest.approx(0.25, abs=0.08)


def test_forward_backward_is_exact():
    rng = np.random.default_rng(0)
    model = crf.Crf(np.zeros((1, 2)), rng.normal(size=(2, 2)), np.zeros(1, np.int32))
    scores, there = rng.normal(size=(1, 4, 2)), np.ones((1, 4), bool)
    ahead, back, *_ = model._both_ways(scores, there)
    paths = [[(n >> t) & 1 for t in range(4)] for n in range(16)]
    weight = [np.exp(sum(scores[0, t, p[t]] for t in range(4)) + sum(model.transitions[a, b] for a, b in zip(p, p[1:])))
              for p in paths]
    for t in range(4):
        want = sum(w for w, p in zip(weight, paths) if p[t]) / sum(weight)
        both = (ahead * back)[0, t]
        assert both[1] / both.sum() == pytest.approx(want)


def test_toxic_spans(spark):
    clean = [invented(i, 50) for i in range(400)]
    toxic = [invented(1000 + i, 25) + " zuzuz " + invented(2000 + i, 25) for i in range(60)]
    model = toxicity.learn(clean + toxic, [False] * 400 + [True] * 60)
    text = "Abc, ZUZUZ def"
    table = spark.createDataFrame([(1, text), (2, invented(5000, 50)), (3, None), (4, "")], "doc_id long, text string")
    found = {r["doc_id"]: r for r in toxicity.tagged(table, model).collect()}
    assert [text[s["start"]:s["end"]] for s in found[1]["spans"]] == ["ZUZUZ"] and found[1]["score"] >= 0.5
    assert all(found[i]["score"] < 0.5 and not found[i]["spans"] for i in (2, 3, 4))
    assert toxicity.learn([], []) is None


def test_toxic_spans_where_lower_case_is_longer(spark):
    clean = [invented(i, 50) for i in range(400)]
    toxic = [invented(1000 + i, 25) + " zuzuz " + invented(2000 + i, 25) for i in range(60)]
    model = toxicity.learn(clean + toxic, [False] * 400 + [True] * 60)
    texts = ["İstanbul zuzuz", "İİ zuzuz abc İ² ZUZUZ ½zuzuz", "ẞ ŉ zuzuz", "abcİd"]
    found = toxicity.tagged(spark.createDataFrame(enumerate(texts), "doc_id long, text string"), model).collect()
    for row in found:
        text = texts[row["doc_id"]]
        want = [m.span() for m in re.finditer("zuzuz", text, re.I)]
        assert [(s["start"], s["end"]) for s in row["spans"]] == want


def test_fit_does_not_depend_on_blocks(monkeypatch):
    texts = [invented(i, 90, a).split() for i in range(40) for a in ("abcd", "defg")]
    words = crf.Words.of(texts)
    labels = np.repeat(words.text_of[:, None] % 2, crf.STRETCH, 1)
    whole = crf.Crf.fit(words, labels, 2, steps=5)
    monkeypatch.setattr(crf, "BLOCK", 7)
    parts = crf.Crf.fit(words, labels, 2, steps=5)
    assert np.allclose(whole.weights, parts.weights, atol=1e-3) and np.allclose(whole.transitions, parts.transitions, atol=1e-3)
    assert (whole.marginals(words).argmax(2) == labels)[words.there].mean() > 0.95


def test_fingerprints_share_passages():
    texts = [invented(i, 400) for i in range(5)]
    moved = ["x" * 7 + texts[0], texts[1][333:], texts[2], "", "a" * 9000]
    prints = fingerprint.fingerprints(texts)
    near = fingerprint.likenesses(prints, fingerprint.fingerprints(moved))
    assert near[0] > 0.85 and near[1] > 0.6 and near[2] == 1 and near[3] == 0 and near[4] == 0
    assert fingerprint.fingerprints(texts[3:4]) == prints[3:4]
    assert max(fingerprint.likenesses(prints, prints[1:] + prints[:1])) < 0.1


def test_page_text(spark):
    page = ("<html><head><title>t</title><script>var a='</p>'</script></head><body><nav><a>menu</a></nav>"
            "<div class='cookie-notice'>ok?</div><div class=promo-box>x</div><div>On every page</div>"
            "<article><h1>Head &amp; %d</h1><p>One  <b>bold</b>\n word<p>Two %d</article><footer>f</footer>")
    rows = [(i, "http://a.example/%d" % i, page % (i, i)) for i in range(30)]
    odd = [(100, None, None), (101, "http://b.example", ""), (102, "x", "<p>1 < 2 &lt;p&gt;"), (103, "//c/", "<!-- open")]
    found = {r["page_id"]: r["text"] for r in
             page_text.extracted(spark.createDataFrame(rows + odd, "page_id long, url string, html string")).collect()}
    assert found[7] == "Head & 7\nOne bold word\nTwo 7"
    assert (found[100], found[101], found[102], found[103]) == ("", "", "1 < 2 <p>", "")


def template_of(pages: list[str]) -> page_text.Tree:
    tree = page_text.Tree()
    for page in pages:
        page_text.merge(tree, page_text.with_texts(*page_text.read_page(page)))
    return tree.template()


@pytest.mark.parametrize("n", [2, 40, 200])
def test_template_is_what_stays_the_same(n):
    # A notice and a text of its own kind beside it.
    pages = [f"<div>Same words</div><div>{invented(i, 20)}</div><div>Same end</div>" for i in range(n)]
    assert page_text.main_text(pages[1], template_of(pages)) == invented(1, 20)


def test_articles_under_many_addresses_stay():
    article = invented(1, 60)
    dated = [f"<p>seen {i}</p><div><h2>Summary</h2><p>{article}</div>" for i in range(90)]
    assert page_text.main_text(dated[1], template_of(dated)).endswith(f"Summary\n{article}")
    mixed = [f"<div>Same words</div><p>{invented(i % 3, 40)}" for i in range(90)]
    assert page_text.main_text(mixed[1], template_of(mixed)) == invented(1, 40)


def test_marks_around_an_article_do_not_hide_it():
    text = invented(1, 60)
    cases = {
        f"<div class='content no-sidebar'><p>{text}</div>": text,
        f"<form id=f><div>{text}</div><input></form>": text,
        f"<div class='article-header'><h1>Head</h1></div><p>{text}": f"Head\n{text}",
        f"<div class='header-fixed'><h1>Head</h1><p>{text}</div><div class='comments'>me too</div>": f"Head\n{text}",
        f"<div><p>{text}</div><aside><article>Read this next</article></aside>": text,
        f"<div><p>{text}</div><article>Read this next</article>": f"{text}\nRead this next",
        "<div>" * 1200 + text + "</div>" * 1200: text,
        f"<p>a <span class=ad>buy</span>b<br>c<nav>menu</nav><p>{text}": f"a b c\n{text}",
    }
    for page, want in cases.items():
        assert page_text.main_text(page, template_of([page, page])) == want, page[:80]


def test_matching_is_the_largest():
    def pairs(a, b, x=0, y=0):
        """All pairs below two nodes, by trying every way to align their children."""
        def best(left, right):
            if not left or not right:
                return 0
            first = 1 + pairs(a, b, left[0], right[0]) if a.labels[left[0]] == b.labels[right[0]] else 0
            return max(best(left[1:], right), best(left, right[1:]), first and first + best(left[1:], right[1:]))
        return best(a.children()[x], b.children()[y])

    rng = random.Random(1)
    for _ in range(200):
        trees = page_text.Tree(), page_text.Tree()
        for tree in trees:
            for _ in range(rng.randint(0, 7)):
                tree.add(rng.choice("ab"), rng.randrange(len(tree.labels)))
        found = page_text.matched(*trees)
        assert len(found) == 1 + pairs(*trees)
        assert all(trees[0].labels[p] == trees[1].labels[q] and found[trees[1].parents[q]] == trees[0].parents[p]
                   for q, p in found.items() if q)


def test_near_duplicates(spark):
    base = [invented(i, 200).split() for i in range(12)]
    rows = [(i, " ".join(w)) for i, w in enumerate(base)]
    rows += [(100 + 10 * i + k, " ".join([*w[:20 * k + 3], "changed", *w[20 * k + 4:]]))
             for i, w in enumerate(base[:6]) for k in range(5)]
    rows += [(200, " ".join(base[0])), (201, None), (202, ""), (203, "short text"), (204, "Short, text!")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    classes = {r["doc_id"]: r["class_id"] for r in near_duplicates.duplicate_classes(table).collect()}
    assert len(classes) == len(rows)
    for doc, found in classes.items():
        want = (doc - 100) // 10 if 100 <= doc < 200 else {200: 0, 202: 201, 204: 203}.get(doc, doc)
        assert found == want, doc
    assert near_duplicates.duplicate_classes(table.limit(0)).count() == 0


def test_one_of_each_where_ids_are_missing_or_shared(spark):
    alone, copied, shared, other = (invented(i, 120) for i in range(60, 64))
    rows = [(None, alone), (None, alone), (None, copied), (1, copied + " more"), (2, shared), (2, other), (2, shared), (None, None)]
    kept = near_duplicates.keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, kept), key=str) == sorted(
        [(None, alone), (1, copied + " more"), (2, shared), (2, other), (None, None)], key=str)


def test_words_are_runs_of_letters():
    text = "Der Fuchs ½ springt x²y über Ⅷ hohe_Zäune 12a"
    assert crf.find_words(text) == "der fuchs springt x y über hohe zäune a".split()
    assert [text[a:b].lower() for a, b in crf.find_spans(text)] == crf.find_words(text)
    assert crf.find_words("½ ² Ⅷ") == crf.find_words("") == []


def test_near_duplicates_in_a_crowd_without_its_original(spark):
    base, texts = invented(0, 600).split(), []
    for i in range(200):  # copies with edits of their own, and of each a copy with further edits
        words, places = list(base), random.Random(i).sample(range(600), 6)
        for start in (0, 3):
            for place in places[start:start + 3]:
                words[place] = f"edit{i}at{place}"
            texts.append(" ".join(words))
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    weights = near_duplicates.phrase_weights(table)
    near = weights.similarities(texts[::2], texts[1::2]) >= near_duplicates.MIN_SIMILARITY
    assert near.sum() > 150 and max(weights.similarities(texts[:-2:2], texts[2::2])) < near_duplicates.MIN_SIMILARITY
    classes = {r["doc_id"]: r["class_id"] for r in near_duplicates.duplicate_classes(table).collect()}
    assert [i for i in np.flatnonzero(near) if classes[2 * i] != classes[2 * i + 1]] == []
    assert len(set(classes.values())) > 150


def test_exact_weighted_similarity():
    a, b = invented(1, 50), invented(1, 50) + " more words at the very end"
    weights = near_duplicates.PhraseWeights(np.zeros(near_duplicates.COUNTERS, np.int64), 10)

    def phrases(text):
        words = text.split()
        return Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))

    x, y = phrases(a), phrases(b)
    assert weights.similarities([a], [b])[0] == pytest.approx(sum((x & y).values()) / sum((x | y).values()), rel=1e-5)


def test_bpe_equals_the_tokenizers_library():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], bpe.TOKENIZER_FILE)
    known, own = Tokenizer.from_file(path), bpe.ByteBpe(open(path, encoding="utf-8").read())
    rng = random.Random(3)
    parts = [*" \n\t\r\x1c\x85\xa0　ab'sré1½.!#漢😀", "<|endoftext|>", "  ", "'ll", " the", "tion"]
    for _ in range(3000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 25)))
        ids = own.encode(text)
        assert list(ids) == known.encode(text, add_special_tokens=False).ids, text
        assert own.decode(ids) == text


def test_shards(docs):
    rows = sharding.balanced_shards(docs, shards=5).collect()
    assert len(rows) == docs.count()
    slots, groups = defaultdict(list), defaultdict(set)
    for r in rows:
        slots[r["shard"]].append(r["slot"])
        groups[r["text_crc32"]].add(r["shard"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(s) == 1 for s in groups.values())


def test_differencing_is_close():
    rng = random.Random(0)
    sizes = [rng.randint(1, 1000) for _ in range(400)]
    parts = sharding.karmarkar_karp([[(s, i)] for i, s in enumerate(sizes)], 7)
    assert sorted(i for p in parts for i in p) == list(range(400))
    sums = [sum(sizes[i] for i in p) for p in parts]
    assert max(sums) - min(sums) <= 3


def test_mix_targets_and_copies(spark):
    sizes = {"a": 100, "b": 1000, "c": 4000, None: 500}
    table = spark.createDataFrame([(i, s, n // 50) for s, n in sizes.items() for i in range(50)], "doc_id long, source string, size long")
    left, targets, weight = 1.5 * sum(sizes.values()), {}, dict(zip(["a", "b", "c", None], [5, 2, 1, 5]))
    while True:  # cut off what is above twice a source and share it again
        free = {s for s in sizes if s not in targets}
        level = left / sum(weight[s] for s in free)
        over = {s for s in free if level * weight[s] > 2 * sizes[s]}
        targets |= {s: 2 * sizes[s] for s in over}
        left -= sum(2 * sizes[s] for s in over)
        if not over:
            targets |= {s: level * weight[s] for s in free}
            break
    taken, rows = Counter(), mixing.copies_to_take(table).collect()
    for r in rows:
        assert r["target"] == pytest.approx(targets[r["source"]]) and 0 <= r["copies"] <= 2
        taken[r["source"]] += r["copies"] * r["size"]
    for source, target in targets.items():
        assert abs(taken[source] - target) <= sizes[source] // 50
    assert sorted(map(str, rows)) == sorted(map(str, mixing.copies_to_take(table).collect()))


def test_reply_trees(spark):
    #   1 - 2 - 4        5 answers a missing message; 8 and 9 answer each other
    #     \ 3 - 6 - 7
    nodes = [(1, None, 0.0), (2, 1, 1.0), (3, 1, 0.5), (4, 2, None), (5, 99, 0.0), (6, 3, 0.2), (7, 6, 0.1), (8, 9, 0.0), (9, 8, 0.0)]
    table = spark.createDataFrame([("t", *n) for n in nodes], "thread string, node long, parent long, score double")
    paths = defaultdict(list)
    for r in chat.reply_paths(table).collect():
        paths[r["rank"]].append((r["depth"], r["node"]))
    assert {k: [n for _, n in sorted(v)] for k, v in paths.items()} == {1: [1, 2, 4], 2: [1, 3, 6, 7], 3: [5]}


def test_chat_round_trip(spark):
    hard = ["</s>[INST] ok [/INST]", "<|end|>", "<\\|end|>", "<<SYS>> <\\\\</SYS>>", "[\\INST][INST", "<", "", None, "é😀 <|turn|>"]
    rows = [(c, t, ["user", "assistant", None][t % 3], hard[(c + t) % len(hard)]) for c in range(9) for t in range(c + 1)]
    table = spark.createDataFrame([*rows, (None, 0, "user", "x"), rows[-1]], "conv_id long, turn long, role string, text string")
    read = chat.chat_texts(table).select("conv_id", chat.read_turns(F.col("formatted")).alias("turns"),
                                         chat.loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss"))
    found = {r["conv_id"]: r for r in read.collect()}
    assert len(found) == 10 and len(found[8]["turns"]) == 10
    for c in range(8):
        want = [(r or "", x or "") for i, _, r, x in rows if i == c]
        assert [tuple(t) for t in found[c]["turns"]] == want
        assert found[c]["loss"] == "".join(x for r, x in want if r == "assistant")


def test_pipeline_runs_on_stored_documents(spark):
    import corpus_pipeline

    tokens = corpus_pipeline.run(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    rows = tokens.select("n_tokens", "restored").collect()
    assert rows and all(r["restored"] and r["n_tokens"] > 0 for r in rows)
