"""Each corpus operator against a plain version of what it computes, over small rows that include odd ones."""

import hashlib
import math
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from rowtide.llm import fluency, main_text, repeated_passages, token_counts
from rowtide.llm.benchmark_leaks import ItemFinder, find_leaks, nearest_passage, plain, without_leaks
from rowtide.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from rowtide.llm.nearest_vectors import nearest_vectors
from rowtide.llm.quality import grade_texts, grades_from_labels, train_grades
from rowtide.llm.source_mixing import mix_sources
from rowtide.llm.token_counts import count_tokens
from rowtide.llm.url_filter import judge_urls, split_url
from tests.llm.written_pages import PAGES


def prose(rng, n, vocabulary=4000):
    """Made-up words, each one of ``vocabulary``."""
    return " ".join(f"w{rng.randrange(vocabulary)}é" for _ in range(n))


# Passages that stand elsewhere


def cut_plainly(rows, length):
    raw = [(t or "").encode() for t in rows]
    seen = Counter(r[i : i + length] for r in raw for i in range(len(r) - length + 1))
    out = []
    for r in raw:
        gone = np.zeros(len(r) + 1, bool)
        for i in range(len(r) - length + 1):
            if seen[r[i : i + length]] > 1:
                gone[i : i + length] = True
        kept = bytes(b for b, g in zip(r, gone, strict=False) if not g)
        out.append((len(r), int(gone.sum()), int((np.diff(np.append(False, gone).astype(int)) == 1).sum()), hashlib.sha256(kept).hexdigest()))
    return out


@pytest.mark.parametrize("most_strings", [500, 2])
def test_repeated_passages_match_a_plain_search(documents, monkeypatch, most_strings):
    monkeypatch.setattr(repeated_passages, "MOST_STRINGS", most_strings)
    rng = random.Random(1)
    shared = [prose(rng, 30), "a" * 450, "ab" * 200, prose(rng, 60)]
    rows = [None, "", "é", "a" * 199, "a" * 200, "a" * 201, shared[1]]
    for i in range(30):
        rows.append(prose(rng, rng.randrange(5, 60)) + rng.choice(shared) + prose(rng, 10) + (rng.choice(shared)[: rng.randrange(150, 260)] if i % 3 else ""))
    rows += [rows[8]] * 3
    got = repeated_passages.cut_repeated_passages(documents(*enumerate(rows)), length=200).collect()
    want = cut_plainly(rows, 200)
    assert {r["row"]["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], r["kept_sha256"]) for r in got} == dict(enumerate(want))


def test_repeated_passages_meet_whatever_join_spark_picks(documents, spark, monkeypatch):
    monkeypatch.setattr(repeated_passages, "MOST_STRINGS", 20)
    monkeypatch.setattr(repeated_passages, "broadcast_if_small", lambda frame: frame)
    rng = random.Random(2)
    common, pairs = prose(rng, 40), [prose(rng, 60) for _ in range(40)]
    rows = [prose(rng, 20) + common + prose(rng, 20) for _ in range(60)]
    rows += [prose(rng, 5) + pairs[i % 40] + prose(rng, 5) for i in range(80)]
    # A table of some size, cut into many tasks: the join is planned with a shuffle and changed to a broadcast on the way.
    settings = {"spark.sql.autoBroadcastJoinThreshold": "5k", "spark.sql.files.maxPartitionBytes": "20k",
                "spark.sql.files.openCostInBytes": "10k", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        got = repeated_passages.cut_repeated_passages(documents(*enumerate(rows)).repartition(12), length=200).collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    found = {r["row"]["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], r["kept_sha256"]) for r in got}
    assert found == dict(enumerate(cut_plainly(rows, 200)))


def test_repeated_passages_keep_rows_without_or_with_equal_ids(documents):
    text = "x" + prose(random.Random(2), 80)
    got = repeated_passages.cut_repeated_passages(documents((None, text), (1, text), (1, text), (1, "other")), length=200).collect()
    assert sorted(r["n_removed"] for r in got) == [0] + [len(text.encode())] * 3
    assert repeated_passages.cut_repeated_passages(documents(), length=200).count() == 0


# Near copies


def shingle_similarity(a, b):
    def bag(t):
        w = t.split()
        return Counter(tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4)))

    a, b = bag(a), bag(b)
    return sum((a & b).values()) / sum((a | b).values())


def test_near_duplicates_link_what_is_similar_and_nothing_else(documents):
    rng = random.Random(3)
    rows = [None, "", " \n", "one", "one", "ONE  "]
    for _ in range(12):
        words = prose(rng, rng.choice([40, 150, 900])).split()
        rows.append(" ".join(words))
        for changes in (1, 1, 2, 12):
            copy = list(words)
            for _ in range(max(1, changes * len(words) // 150)):
                copy[rng.randrange(len(copy))] = "changed"
            rows.append(" ".join(copy))
    root = list(range(len(rows)))

    def top(i):
        return i if root[i] == i else top(root[i])

    for i, a in enumerate(rows):
        for j in range(i):
            if (a or "").split() and (rows[j] or "").split() and shingle_similarity(a.lower(), rows[j].lower()) >= 0.8:
                x, y = sorted((top(i), top(j)))
                root[y] = x
    got = {r["doc_id"]: r["group_id"] for r in near_duplicate_groups(documents(*enumerate(rows))).collect()}
    assert got == {i: top(i) for i in range(len(rows))}


def test_one_row_of_each_near_duplicate_group_stays(documents):
    text = prose(random.Random(4), 50)
    kept = drop_near_duplicates(documents((5, text), (3, text), (3, text), (None, text), (7, None), (8, ""), (9, "else")))
    assert sorted((r["doc_id"] is None, r["doc_id"]) for r in kept.collect() if r["doc_id"] is not None) == [(False, 3), (False, 7), (False, 8), (False, 9)]
    assert kept.columns == documents().columns
    assert drop_near_duplicates(documents()).count() == 0


def test_rows_that_share_an_id_are_told_apart_by_their_texts(documents):
    rng = random.Random(6)
    one, two, three = (prose(rng, 50) for _ in range(3))
    kept = drop_near_duplicates(documents((5, one), (5, two), (5, two), (6, one + " more"), (4, three), (5, three)))
    assert Counter((r["doc_id"], r["text"]) for r in kept.collect()) == Counter([(5, one), (5, two), (4, three)])


# Quality


def test_grades_tell_held_out_texts_apart(spark, documents):
    rng = random.Random(5)
    kinds = {0: ["vile", "hate", "scum"], 1: ["buy", "now", "click"], 2: ["river", "history", "method"]}
    rows, labels = [], []
    for i in range(900):
        grade = i % 3
        rows.append((i, " ".join(rng.choice(kinds[grade] if rng.random() < 0.3 else ["and", "the", "of", "it"]) for _ in range(40))))
        if i < 600:
            labels.append((i, int(grade == 2), int(grade == 0)))
    labels += [(None, 1, 0), (5, None, None), (99999, 1, 0)]
    docs = documents(*rows, (1000, None), (1001, ""))
    model = train_grades(docs, grades_from_labels(spark.createDataFrame(labels, "doc_id long, quality int, toxic int")))
    assert list(model.thresholds) == sorted(model.thresholds)
    graded = {r["row"]["doc_id"]: r for r in grade_texts(docs, model).collect()}
    assert len(graded) == 902
    right = [graded[i]["keep"] == (i % 3 == 2) for i in range(600, 900)]
    assert sum(right) >= 0.97 * len(right)
    means = [np.mean([graded[i]["expected_grade"] for i in range(600 + g, 900, 3)]) for g in range(3)]
    assert means == sorted(means)
    assert all(r["keep"] for r in grade_texts(docs, None).collect())


# Wording


def score_plainly(rows, corpus=None, order=2, penalty=0.4):
    split = lambda texts: [tuple((t or "").lower().split()) for t in texts]
    known = Counter(s[i : i + n] for s in split(rows if corpus is None else corpus) for n in range(1, order + 1) for i in range(len(s) - n + 1))
    total = sum(times for run, times in known.items() if len(run) == 1) or 1

    def share(run):
        if len(run) == 1:
            return (known[run] or 1) / total
        return known[run] / known[run[:-1]] if known[run] else penalty * share(run[1:])

    return [(len(s), sum(math.log(share(s[max(0, i - order) : i])) for i in range(1, len(s) + 1))) for s in split(rows)]


@pytest.mark.parametrize("order, frequent, part_bytes", [(2, 1_000_000, 32 << 20), (2, 5, 1000), (3, 0, 1000), (1, 5, 1000)])
def test_wording_scores_match_plain_counts(documents, monkeypatch, order, frequent, part_bytes):
    monkeypatch.setattr(fluency, "FREQUENT", frequent)
    monkeypatch.setattr(fluency, "PART_BYTES", part_bytes)
    rng = random.Random(6)
    rows = [None, "", "  ", "w1é", "W1é w1é\tw1é"] + [prose(rng, rng.randrange(1, 80), 30) for _ in range(40)]
    rows += [rows[10]] * 4
    ids = [*range(len(rows) - 2), len(rows) - 3, None]
    got = fluency.score_fluency(documents(*zip(ids, rows, strict=True)), order=order).collect()
    key = lambda i, n, s: (i is None, i or 0, n, round(s, 6))
    assert sorted(key(r["doc_id"], r["n_words"], r["log_score"]) for r in got) == sorted(key(i, *w) for i, w in zip(ids, score_plainly(rows, order=order), strict=True))
    assert fluency.score_fluency(documents()).count() == 0


@pytest.mark.parametrize("order, penalty, frequent", [(2, 0.4, 1_000_000), (3, 0.4, 5), (3, 0.1, 0)])
def test_texts_outside_the_counted_corpus_back_off_to_shorter_runs(documents, monkeypatch, order, penalty, frequent):
    monkeypatch.setattr(fluency, "FREQUENT", frequent)
    monkeypatch.setattr(fluency, "PART_BYTES", 1000)
    rng = random.Random(8)
    corpus = [None, "", "a", *(prose(rng, rng.randrange(1, 60), 25) for _ in range(40))]
    rows = [None, "", "unheard", "a", "unheard of words", *(prose(rng, rng.randrange(1, 60), 35) for _ in range(30)), corpus[5]]
    counts = fluency.count_ngrams(documents(*enumerate(corpus)), order=order)
    got = fluency.score_against(documents(*enumerate(rows)), counts, penalty=penalty).orderBy("doc_id").collect()
    plain = score_plainly(rows, corpus, order, penalty)
    assert [r["n_words"] for r in got] == [n for n, _ in plain]
    assert [r["log_score"] for r in got] == pytest.approx([s for _, s in plain])
    nothing = fluency.count_ngrams(documents(), order=order)
    assert [r["log_score"] for r in fluency.score_against(documents((1, "a b")), nothing).collect()] == [0.0]


def test_a_pair_that_occurs_once_scores_its_share_of_the_first_word(documents):
    got = {r["doc_id"]: r["log_score"] for r in fluency.score_fluency(documents((1, "a b"), (2, "a c a"), (3, "d"))).collect()}
    assert got == pytest.approx({1: math.log(3 / 6 * 1 / 3), 2: math.log(3 / 6 * 1 / 3 * 1 / 1), 3: math.log(1 / 6)})


# Tokens


def test_token_counts_equal_the_tokenizer(documents):
    from tokenizers import Tokenizer

    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    own = Tokenizer.from_file(vocabulary)
    odd = ["", " ", "Hello, world! it's  42 times", "ÀÉ\u00a0straße ﬁ Ⅷ", "<|endoftext|> a<|startoftext|>b", "don't\x1cstop\x85now\u200bgo", "😀👍🏽 日本語テキスト", "a" * 5000, "I'll WE'RE it's'd x's", "\u0130stanbul ǅ", "e\u0301 e \u0301", "\x00\x01 \ufffd", "३४५ ½ ²"]
    rng = random.Random(7)
    odd += ["".join(chr(rng.choice([rng.randrange(32, 127), rng.randrange(128, 0x500), rng.randrange(0x2000, 0x2100), 32])) for _ in range(200)) for _ in range(200)]
    got = {r["doc_id"]: r for r in count_tokens(documents((-1, None), *enumerate(odd)), vocabulary, limit=100).collect()}
    want = [len(e.ids) for e in own.encode_batch(odd, add_special_tokens=False)]
    assert [got[i]["n_tokens"] for i in range(len(odd))] == want
    assert [got[i]["n_bytes"] for i in range(len(odd))] == [len(t.encode()) for t in odd]
    assert (got[-1]["n_bytes"], got[-1]["n_tokens"], got[-1]["over_limit"]) == (0, 0, False)
    assert [got[i]["over_limit"] for i in range(len(odd))] == [n > 100 for n in want]


def test_words_that_come_again_stay_remembered(spark, documents, monkeypatch):
    known = {"a": 1, "": 0, "often": 2, "once": 3}
    token_counts.keep_common(known, {"often", "new"}, {"a", "b"})
    assert known == {"a": 1, "b": 1, "": 0, "often": 2}

    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rng = random.Random(9)
    docs = documents((-1, None), (-2, ""), *enumerate(prose(rng, rng.randrange(1, 60), 90) for _ in range(60))).coalesce(1)
    want = {tuple(r) for r in count_tokens(docs, vocabulary).collect()}
    monkeypatch.setattr(token_counts, "REMEMBERED_WORDS", 10)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    try:
        assert {tuple(r) for r in count_tokens(docs, vocabulary).collect()} == want
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


# Test items in documents


def test_edit_distance_matches_the_table():
    rng = random.Random(8)
    for _ in range(300):
        item = "".join(rng.choice("abc") for _ in range(rng.randrange(1, 90)))
        text = "".join(rng.choice("abc") for _ in range(rng.randrange(0, 120)))
        above, best = [0] * (len(text) + 1), len(item)
        for i, a in enumerate(item):
            own = [i + 1]
            for j, b in enumerate(text):
                own.append(min(above[j] + (a != b), above[j + 1] + 1, own[j] + 1))
            above = own
        best = min(above)
        assert nearest_passage(item, text)[0] == min(best, len(item))


def test_items_that_repeat_a_piece_are_found_through_edits():
    a, b, c = "the same start ", "one other piece", "and a third end"
    item, passage = a + b + a + c, a.replace("m", "#") + b.replace("h", "#") + a + c.replace("h", "#")
    assert [f[:2] for f in ItemFinder([item], 0.05).find("x" * 99 + passage + "x" * 99)] == [(0, 3)]
    rng = random.Random(13)
    for _ in range(300):
        item = "".join(rng.choice([a, b]) for _ in range(rng.randrange(3, 9)))
        letters = list(item)
        for place in rng.sample(range(len(letters)), int(len(item) * 0.05)):
            letters[place] = rng.choice(["", "#", letters[place] + "#"])
        text = "x" * 99 + "".join(letters) + rng.choice(["x" * 99, a * 5])
        assert [f[:2] for f in ItemFinder([item], 0.05).find(text)] == [(0, nearest_passage(item, text)[0])]


def test_short_items_are_found_as_they_are_between_words():
    finder = ItemFinder(["what is 2+2?", "pi"], 0.05)
    texts = ["q: what is 2+2? 4", "what is 2+2?", "somewhat is 2+2?", "what is 2-2?", "a pie", "spi", "a pie of pi."]
    assert [[f[0] for f in finder.find(t)] for t in texts] == [[0], [0], [], [], [], [], [1]]


def test_an_item_has_edits_as_soon_as_its_length_allows_one():
    finder = ItemFinder(["name the capital of peru", "name a prime"], 0.05)
    texts = ["q: name the capitol of peru!", "name the capitol of perus", "name the kapitol of peru", "name a prume"]
    assert [[f[:2] for f in finder.find(t)] for t in texts] == [[(0, 1)], [(0, 1)], [], []]


def test_leaks_are_found_through_edits(spark, documents):
    rng = random.Random(9)
    items = [prose(rng, n) for n in (12, 30, 60)]
    table = spark.createDataFrame([*enumerate(items), (7, items[0]), (8, None), (9, ""), (10, "short")], "item_id long, text string")
    rows, want = [(100, None), (101, ""), (102, prose(rng, 3000)), (103, "short")], set()
    for i in range(60):
        k = i % 3
        letters, allowed = list(items[k]), int(len(items[k]) * 0.05)
        edits = i % (2 * allowed + 2)
        for place in rng.sample(range(len(letters)), edits):
            letters[place] = rng.choice(["", "#", letters[place] + "#"])
        text = prose(rng, 20) + " " + "".join(letters).upper().replace(" ", "\n ") + " " + prose(rng, 20)
        rows.append((i, text))
        for item_id, item in [*enumerate(items), (7, items[0])]:
            distance = nearest_passage(plain(item), plain(text))[0]
            if distance <= len(item) * 0.05:
                want.add((i, item_id, distance))
    for block in (1 << 20, 200):
        found = find_leaks(documents(*rows), table, block_letters=block).select("row.doc_id", F.explode("leaks").alias("leak")).collect()
        assert {(r["doc_id"], r["leak"]["item_id"], r["leak"]["distance"]) for r in found} == want | {(103, 10, 0)}
        assert len(found) == len(want) + 1
    left = without_leaks(documents(*rows), table)
    assert left.columns == documents().columns
    assert {r["doc_id"] for r in left.collect()} == {r[0] for r in rows} - {w[0] for w in want}
    assert without_leaks(documents(*rows), table.limit(0)).count() == len(rows)
    assert find_leaks(documents(), table).count() == 0


# Source shares


def test_sources_reach_their_weights(documents):
    rows = [(i, f"t{i}", "big" if i % 10 else "small") for i in range(20_000)] + [(None, "x", None)]
    mixed = mix_sources(documents(*rows), {"big": 1, "small": 1}, seed=3)
    sizes = {r["source"]: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert set(sizes) == {"big", "small"}
    assert all(abs(n - 10_000) < 500 for n in sizes.values())
    copies = Counter(r["doc_id"] for r in mixed.where("source = 'small'").collect())
    times = Counter(copies.values())
    for k in range(1, 10):
        assert abs(times[k] - 2000 * math.exp(-5) * 5**k / math.factorial(k)) < 80
    again = mix_sources(documents(*rows).repartition(7), {"big": 1, "small": 1}, seed=3)
    assert sorted(r["doc_id"] for r in again.collect()) == sorted(r["doc_id"] for r in mixed.collect())
    assert mix_sources(documents()).count() == 0
    smooth = {r["source"]: r["count"] for r in mix_sources(documents(*rows), smoothing=0.5).groupBy("source").count().collect()}
    assert abs(smooth["small"] / smooth["big"] - 1 / 3) < 0.03


# Nearest vectors


def test_nearest_vectors_match_brute_force(spark):
    rng = np.random.default_rng(10)
    centers = rng.normal(size=(20, 24))
    vectors = [(centers[i % 20] + 0.4 * rng.normal(size=24)).tolist() for i in range(1500)]
    vectors[3] = vectors[50] = vectors[100] = vectors[700] = vectors[0]
    odd = [None, [], [0.0] * 24, [None] + [1.0] * 23, [float("nan")] * 24, [float("inf")] * 24]
    rows = [(i, v, "x") for i, v in enumerate(vectors)] + [(50 * (100 + i), v, "x") for i, v in enumerate(odd)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, question string")
    got = nearest_vectors(table, F.col("vec_id") % 50 == 0, k=5).collect()
    x = np.array(vectors)
    length = np.sqrt((x * x).sum(axis=1))
    hits = 0
    for q in range(0, 1500, 50):
        score = (x * x[q]).sum(axis=1) / (length * length[q])
        score[q] = -2
        want = sorted(range(1500), key=lambda i: (-score[i], i))[:5]
        mine = sorted((r for r in got if r["query_id"] == q), key=lambda r: r["rank"])
        assert [r["rank"] for r in mine] == [1, 2, 3, 4, 5]
        assert [(-r["score"], r["vec_id"]) for r in mine] == sorted((-r["score"], r["vec_id"]) for r in mine)
        assert all(abs(r["score"] - score[r["vec_id"]]) < 1e-12 for r in mine)
        hits += len({r["vec_id"] for r in mine} & set(want))
    assert len(got) == 150 and hits >= 0.95 * 150
    assert [r["vec_id"] for r in sorted((r for r in got if r["query_id"] == 0), key=lambda r: r["rank"])][:4] == [3, 50, 100, 700]
    few = nearest_vectors(table.where("vec_id < 3 or vec_id > 4000"), F.col("vec_id") % 50 == 0, k=5)
    assert [(r["query_id"], r["rank"]) for r in few.collect()] == [(0, 1), (0, 2)]
    assert nearest_vectors(table.where("vec_id > 4000"), F.col("vec_id") % 50 == 0).count() == 0


# URLs


def test_url_rules(spark):
    rules = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/")]
    urls = {
        None: ("", "", None, "allow"), "": ("", "", None, "allow"), "no-scheme.com/en/": ("", "", None, "allow"),
        "http://WWW.Example.COM/en/x?y#z": ("www.example.com", "/en/x", "www.example.com/en/", "allow"),
        "https://a.example.com/en/": ("a.example.com", "/en/", "example.com/en/", "block"),
        "https://a.example.com/en": ("a.example.com", "/en", "com/", "allow"),
        "https://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://x.net?/es/": ("x.net", "", None, "allow"), "http://x.net/es/a": ("x.net", "/es/a", "net/es/", "block"),
        "a://b://c.net/es/": ("b:", "//c.net/es/", None, "allow"), "http://com": ("com", "", None, "allow"), "http://é.com/É": ("é.com", "/É", "com/", "allow"),
    }
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    got = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in judge_urls(pages, rules).collect()}
    assert got == dict(enumerate(urls.values()))
    assert split_url("x://A?b") == ("a", "")
    assert judge_urls(pages.limit(0), rules).count() == 0


# Web pages


@pytest.fixture(scope="module")
def extractor(spark):
    return main_text.train_extractor(spark)


def test_choice_of_nodes_is_the_likeliest_without_contradictions():
    rng = np.random.default_rng(11)
    for _ in range(60):
        n = int(rng.integers(1, 9))
        parent = np.array([-1] + [int(rng.integers(0, i)) for i in range(1, n)])
        # Nodes in page order: every node right after its parent's subtree so far.
        order, children = [], {i: [j for j in range(n) if parent[j] == i] for i in range(n)}

        def walk(i, order=order, children=children):
            order.append(i)
            for j in children[i]:
                walk(j)

        walk(0)
        place = {node: i for i, node in enumerate(order)}
        parent = np.array([place.get(parent[node], -1) for node in order])
        depth, last = np.zeros(n, int), np.arange(1, n + 1)
        for i in range(1, n):
            depth[i] = depth[parent[i]] + 1
        for i in range(n - 1, 0, -1):
            last[parent[i]] = max(last[parent[i]], last[i])
        odds = rng.normal(size=n) * 3
        value = lambda kept, odds=odds: sum(-math.log1p(math.exp(-o if k else o)) for o, k in zip(odds, kept, strict=True))
        choices = [[bool(c >> i & 1) for i in range(n)] for c in range(1 << n)]
        allowed = [c for c in choices if all(not c[i] or parent[i] < 0 or c[parent[i]] for i in range(n))]
        got = main_text.likeliest(odds, parent, last, depth)
        assert value(got) == pytest.approx(max(map(value, allowed)))
        assert got.tolist() in allowed


def test_articles_of_held_out_pages_are_found(extractor):
    kept = lost = extra = 0
    for seed in range(50_000, 50_150):
        page = main_text.compose_page(random.Random(seed))
        trees = main_text.PageTrees()
        trees.add(page)
        want = Counter(t for t in trees.text if t and main_text.MARK in t)
        got = Counter(main_text.main_texts([page], extractor)[0].split("\n"))
        size = lambda lines: sum(len(line) * n for line, n in lines.items())
        kept, lost, extra = kept + size(want & got), lost + size(want - got), extra + size(got - want)
    assert lost < 0.03 * kept and extra < 0.05 * kept


def lines_of(page):
    trees = main_text.PageTrees()
    trees.add(page)
    return [t for t in trees.text if t]


def test_only_hidden_elements_are_skipped():
    shown = ['data-title="A hidden gem"', 'title="The hidden cost"', 'class="hidden md:block"', "title='use display:none'", "data-hidden", "class=hidden", 'style="color:red"',
             'hidden="until-found" id=b']
    hidden = ["hidden", "HIDDEN=''", 'class="a" hidden', 'style="color:red; display : none"', "style=display:none"]
    assert [a for a in shown + hidden if lines_of(f"<article {a}>text</article>")] == shown


def test_formulas_stay_in_their_line_without_annotations():
    formula = "<math><semantics><mrow><mi>E</mi><mo>=</mo><mi>m</mi></mrow>{}</semantics></math>"
    notes = [
        "", '<annotation encoding="application/x-tex">E=m</annotation>', "<annotation-xml/>", "<annotation>E=m",
        "<annotation-xml><p>so <math><mi>E</mi><annotation>E</annotation></math></p></annotation-xml><annotation>E=m</annotation>",
    ]
    for note in notes:
        assert lines_of(f"<p>Here {formula.format(note)} holds.</p><p>Next.</p>") == ["Here E=m holds.", "Next."]


#: Nothing on this page tells its last line from the article but what it says.
UNMARKED_FOOTER = "plain divisions"


@pytest.mark.parametrize("name", list(PAGES))
def test_articles_of_written_pages_come_out_whole(extractor, name):
    body, article = PAGES[name]
    found = main_text.main_texts([f"<!DOCTYPE html><html><head><title>Tarn Courier</title></head><body>{body}</body></html>"], extractor)[0]
    lines = found.split("\n") if found else []
    assert [x for x in lines if x in article] == article
    assert name == UNMARKED_FOOTER or lines == article


def test_unclosed_annotations_are_read_in_one_pass():
    trees = main_text.PageTrees()
    trees.add("<p>x</p>" + "<math><annotation>y" * 30_000)
    assert trees.text[2] == "x"


def test_page_text_is_decoded_and_split_into_blocks(spark, extractor):
    long = "A sentence of an article, with some words in it. " * 3000
    pages = [
        (1, "<html><head><title>T</title><script>var t='</p>';</script></head><body><nav><ul><li><a href=/a>Home</a><li><a href=/b>News</a></ul></nav>"
            "<article><h1>Caf&eacute; &amp\n bar</h1><p><b>First  text,\n a &lt;b&gt; one.<br><p>Second te<i>x</i>t.</article><footer>&copy; x.example &middot; all rights.</footer>"),
        (2, None), (3, ""), (4, f"<article><h1>Long</h1><p>{long}</p></article>"), (4, f"<article><h1>Long</h1><p>{long}</p></article>"),
        (5, "<nav><a href=/a>Home</a> | <a href=/b>News</a></nav>"),
    ]
    table = spark.createDataFrame([(i, "row", h) for i, h in pages], "page_id long, text string, html string")
    got = main_text.extract_main_text(table, extractor).select("row.page_id", "row.text", F.col("text").alias("found"), "n_chars").collect()
    found = [(r["page_id"], r["found"]) for r in sorted(got, key=lambda r: r["page_id"])]
    assert found == [(1, "Café & bar\nFirst text, a <b> one.\nSecond text."), (2, ""), (3, ""), *[(4, "Long\n" + long.strip())] * 2, (5, "")]
    assert all(r["n_chars"] == len(r["found"]) for r in got)
    assert main_text.extract_main_text(table.limit(0), extractor).count() == 0


# The pipeline


def test_pipeline_keeps_clean_documents_and_applies_each_decision(spark, documents, scratch):
    import corpus_pipeline

    rng = random.Random(12)
    good = lambda: "".join(f"{rng.choice(['river', 'history', 'method', 'the', 'of'])} w{rng.randrange(5000)}é " for _ in range(60))
    rows = [(i, good()) if i % 3 else (i, "vile scum buy now " * 15 + good()[:100]) for i in range(600)]
    labels = [(i, int(i % 3 > 0), int(i % 3 == 0)) for i in range(300)]
    item, shared = good()[:150], good()[:260]
    rows += [(1000, rows[1][1]), (1001, good() + item), (1002, good() + shared), (1003, good() + shared), (1004, None)]
    documents(*rows).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs, after = spark.read.parquet(f"{scratch}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, scratch).write.parquet(f"{scratch}/{name}")
        docs = spark.read.parquet(f"{scratch}/{name}")
        after[name] = {r["doc_id"]: r["text"] for r in docs.collect()}
        if name != "source mix":
            assert docs.columns == documents().columns
    clean = {i for i in range(600) if i % 3}
    assert len(clean & set(after["quality"])) > 0.98 * len(clean) and len(set(after["quality"]) - clean) < 10
    assert 1000 not in after["near duplicates"]
    assert shared not in after["repeated passages"][1002] and after["repeated passages"][1002]
    assert 1001 not in after["benchmark leaks"] and 1002 in after["benchmark leaks"]
    assert after["source mix"]
