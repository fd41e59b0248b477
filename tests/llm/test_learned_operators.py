"""Vector links against all pairs, url verdicts, and severity on held-out texts."""

import random

import numpy as np
from pyspark.sql import functions as F

from tokomart.llm import toxicity, url_templates, vector_dedup
from tokomart.llm.encoding import tokenizer_text, word_encoder


def test_vector_links_match_all_pairs(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(60, 16))
    vectors = [(centres[i % 60] + rng.normal(scale=0.15, size=16)).tolist() for i in range(700)]
    vectors[5] = vectors[65] = vectors[125]
    odd = [None, [], [0.0] * 16, [float("nan")] + [1.0] * 15, [None] + [1.0] * 15]
    rows = [(i, v, i % 2 if i % 50 else None) for i, v in enumerate(vectors)] + [(1000 + i, v, 0) for i, v in enumerate(odd)]
    found = {r.vec_id: r for r in vector_dedup.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.93
    labels = np.array([-i - 1 if r[2] is None else r[2] for i, r in enumerate(rows[:700])])
    near &= (labels[:, None] == labels) & ~np.eye(700, dtype=bool)
    assert near.sum() > 500 and len(found) == len(rows)
    recalled = sum(found[i].n_links for i in range(700)) / near.sum()
    assert 0.9 <= recalled <= 1
    assert all(found[1000 + i].n_links == 0 and found[1000 + i].kept for i in range(len(odd)))


def test_url_rules_and_templates(spark):
    urls = {
        1: ("HTTP://WWW.Example.NET/en/a?x=1", "www.example.net", "/en/a", "example.net/en/", "allow"),
        2: ("https://shop.net/de/", "shop.net", "/de/", "net/", "block"),
        3: ("https://notexample.com/de/1", "notexample.com", "/de/1", None, "allow"),
        4: ("http://a.example.com/de/1#x", "a.example.com", "/de/1", "example.com/de/", "block"),
        5: (None, "", "", None, "allow"),
        6: ("no scheme/net/", "", "", None, "allow"),
        7: ("x://example.org", "example.org", "", None, "allow"),
    }
    rows = {r.page_id: r for r in url_templates.judge_urls(spark.createDataFrame([(k, v[0]) for k, v in urls.items()], "page_id long, url string")).collect()}
    for page, (_, *expected) in urls.items():
        row = rows[page]
        assert [row.host, row.path, row.rule, row.verdict] == expected


def test_numbers_in_paths_become_wildcards_and_bad_templates_are_rejected(spark):
    rows = [("h", f"/bad/{i}", True if i < 30 else None) for i in range(40)] + [("h", f"/good/{i}", i == 0 if i < 30 else None) for i in range(40)]
    pages = url_templates.path_templates(spark.createDataFrame(rows, "host string, path string, blocked boolean"))
    verdicts = {r.template: r.rejected for r in url_templates.template_verdicts(pages).collect()}
    assert verdicts == {"/bad/*": True, "/good/*": False}


def test_pages_without_a_rule_are_blocked_by_what_their_template_holds(spark):
    # hosts and pages made up for the test; every tenth page of the first host has no text
    bad = "<html><script>x('</p>')</script><p>Play at our <b>casino</b> today</p></html>"
    good = "<html><script>casino()</script><a href='/casino'>Fresh bread</a></html>"
    rows = [(i, f"https://play.test/en/{i}", None if i % 10 == 0 else bad) for i in range(40)]
    rows += [(100 + i, f"https://bread.test/en/{i}", bad if i == 0 else good) for i in range(40)]
    judged = url_templates.judge_urls(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {(r.host, r.rule, r.verdict) for r in judged} == {("play.test", None, "block"), ("bread.test", None, "allow")}


def test_templates_without_labels_follow_their_siblings(spark):
    rows = [("h", f"/bad/{i % 3}", True) for i in range(40)] + [("h", "/bad/new", None), ("h", "/other/new", None)]
    pages = spark.createDataFrame(rows, "host string, template string, blocked boolean")
    verdicts = {r.template: r.rejected for r in url_templates.template_verdicts(pages).collect()}
    assert verdicts["/bad/new"] and not verdicts["/other/new"]


def test_severity_is_learnt(spark):
    rng = random.Random(5)
    plain, rude = [f"word{i}" for i in range(300)], ["nitwit", "blockhead", "dimwit"]  # made up for the test
    rows = []
    for i in range(900):
        grade = i % 3
        rows.append((i, " ".join(rng.choices(plain, k=40) + rude[:grade] * (grade > 0)), grade))
    rows.append((900, None, 0))
    docs = spark.createDataFrame(rows, "doc_id long, text string, grade int")
    model = toxicity.train_severity(docs.drop("grade"), docs.where("doc_id < 600").select("doc_id", "grade"))
    assert (np.diff(model.thresholds) > 0).all()
    means = toxicity.score_severity(docs, model).where("doc_id between 600 and 899").groupBy("grade").agg(F.avg("severity").alias("s")).orderBy("grade").collect()
    assert means[0].s < 0.5 < means[1].s < means[2].s


def test_words_without_a_weight_are_not_remembered_with_features():
    features = toxicity._Features().of("Wonderful weather, today!")
    one = min(features)
    weighted = toxicity._Features({one: 0.5})
    assert len(features) > 3
    assert weighted.of("Wonderful weather, today!") == {one}
    assert sorted(map(len, weighted.values())) == [0, 0, 1]


def test_words_encoded_before_make_room_for_features():
    word_encoder(tokenizer_text("word_bpe_49k.json")).words(["one", "two"])
    toxicity._Features()
    assert word_encoder.cache_info().currsize == 0
