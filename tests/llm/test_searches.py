"""Searches on small rows against brute force: vectors, hard negatives, ranked documents and licences."""

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlake.llm import lexical, licences, negatives


def ranked(whole, query):
    """(score, id) of all other vectors, best first."""
    found = [(sum(a * b for a, b in zip(whole[query][1], v, strict=False)), i) for i, (_, v) in whole.items() if i != query]
    return sorted(found, key=lambda x: (-x[0], x[1]))


def test_segment_bounds_drop_rows_but_none_that_counts():
    pick = np.random.default_rng(3)
    centres = pick.normal(size=(20, 32)) * 50
    rows = np.floor(np.repeat(centres, 50, 0) + pick.normal(size=(1000, 32)) * 5)
    index, left = negatives.SegmentIndex(rows), []
    for query in range(0, 1000, 100):
        scores = rows @ rows[query]
        low, high = np.sort(scores)[[-60, -3]]
        found = index.candidates(index, query, np.arange(1000), np.array([[low, high]]), 5)
        within = np.flatnonzero((scores >= low) & (scores <= high))
        assert set(within[np.argsort(-scores[within], kind="stable")][:5]) <= set(found)
        left.append(len(found))
    assert np.mean(left) < 500


def ascii_lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def test_ranked_documents_equal_the_formula(spark):
    pick = np.random.default_rng(4)
    words = ["Red", "green", "BLUE", "grün", "É", "é", "x1", "rare", "the", "of"]
    texts = [" ".join(pick.choice(words, pick.integers(0, 30))) for _ in range(200)] + [None, "", "!?", "rare " * 3000, "blue-green_red"]
    rows = [(i, t) for i, t in enumerate(texts)] + [(900, texts[3]), (901, texts[3]), (902, texts[3] + " unasked"), (None, texts[3])] + [(903 + i, "x1 rare") for i in range(15)]
    items = [(1, "RED green, green!"), (2, "é É rare"), (3, None), (4, "absent"), (5, "x1 rare"), (1, "the the OF")]
    found = lexical.search(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"), 10)
    bags = [(i, Counter(lexical.TERM.findall(ascii_lower(t)))) for i, t in rows]
    n, total = sum(1 for _, b in bags if b), sum(sum(b.values()) for _, b in bags)
    holding = Counter(w for _, b in bags for w in b)
    expected = []
    for item, text in items:
        scored = []
        for i, bag in bags:
            factor = 10 + 90 * sum(bag.values()) * n // total
            weight = {w: math.floor(1000 * math.log((2 * n + 2) / (2 * holding[w] + 1))) for w in set(lexical.TERM.findall(ascii_lower(text))) if bag[w]}
            score = sum(weight[w] * (10**9 * bag[w] // (1000 * bag[w] + 8 * factor)) for w in weight)
            scored += [(-score, i is None, i)] if score else []
        expected += [(item, rank + 1, i, -s) for rank, (s, _, i) in enumerate(sorted(scored, key=lambda x: (x[0], x[1], x[2] or 0))[:10])]
    order = lambda r: tuple((x is None, x or 0) for x in r)
    assert sorted(map(tuple, found.collect()), key=order) == sorted(expected, key=order)


def test_item_blocks_give_the_same_ranking(spark):
    documents = spark.createDataFrame([(i, f"w{i % 7} w{i % 5} w{i % 3}") for i in range(100)], "doc_id long, text string")
    items = spark.createDataFrame([(i, f"w{i % 7} w{i % 4}") for i in range(40)], "item_id long, text string")
    blocks = list(lexical.item_blocks(items, 20))
    assert len(blocks) > 3 and sum(len(b.ids) for b in blocks) == 40
    whole = sorted(map(tuple, lexical.search(documents, items).collect()))
    assert whole == sorted(tuple(r) for b in blocks for r in lexical._search_block(documents, b, 10).collect())
    assert lexical.search(documents.limit(0), items).count() == lexical.search(documents, items.limit(0)).count() == 0


NOTICE = next(text for text, label in licences.NOTICES.items() if label == "mit")


def test_licence_phrases_stand_where_a_plain_search_finds_them(spark):
    pick = np.random.default_rng(5)
    words = ["Under", "the", "MIT", "license", "apache", "version", "2", "cc", "by", "NC", "é"]
    texts = [" ".join(pick.choice(words[:4] if i % 2 else words, 40)) for i in range(60)] + [None, "", "cc by", "cc by nc CC-BY-NC cc by nc", "x " * 30_000 + "cc by nc"]
    rows = [(None if i == 5 else i, t) for i, t in enumerate(texts)]
    found = licences.find_licences(spark.createDataFrame(rows, "doc_id long, text string"), licences.PHRASES).collect()
    assert len(found) == len(rows)
    for r in found:
        text = re.findall(r"[a-z0-9\x80-\U0010ffff]+", ascii_lower(texts[5 if r["doc_id"] is None else r["doc_id"]]))
        places = [(n, i) for n, phrase in enumerate(licences.PHRASES) for i in range(len(text)) if text[i:i + len(phrase.split())] == phrase.split()]
        assert r["n_words"] == len(text) and [(s["template"], s["start"]) for s in r["spans"]] == places


@pytest.mark.parametrize("text,start,share", [
    (NOTICE, 3, 1.0),
    (NOTICE.replace("hereby ", "").replace("deal in", "deal freely in"), 5, 0.85),
    (" ".join(NOTICE.split()[:12]), None, None),
    (" ".join(reversed(NOTICE.split())), None, None),
])
def test_changed_notices_are_found_and_fragments_are_not(spark, text, start, share):
    rows = spark.createDataFrame([(1, f"some words before {text} and after")], "doc_id long, text string")
    spans = licences.find_licences(rows, licences.NOTICES).first()["spans"]
    assert [s["label"] for s in spans] == (["mit"] if share else [])
    assert not share or (spans[0]["start"] == start and spans[0]["share"] >= share)


def test_licences_of_an_empty_table(spark):
    rows = spark.createDataFrame([], "doc_id long, text string")
    assert licences.find_licences(rows, licences.PHRASES).count() == 0
    with pytest.raises(ValueError):
        licences.template_runs(spark, {"too short": "x"})
