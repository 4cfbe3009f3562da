"""Deduplication, mixing, search and archives on small rows, against brute force."""

import io
import itertools

import numpy as np
import pytest
import zstandard
from pyspark.sql import functions as F

from marketlake.llm import exact_dedup, line_dedup, mixing, simhash, warc

LONG = " ".join(f"w{i}" for i in range(60))
DOCUMENTS = "doc_id long, text string, source string"


@pytest.fixture(scope="module")
def documents(spark):
    texts = ["Same Text", "same text", None, "", "É", "é", LONG, LONG + " more", "x " * 5000, "same text"]
    rows = [(i, t, None if i == 3 else f"s{i % 3}") for i, t in enumerate(texts)] + [(None, "no id", "s0"), (None, "no id", "s0")]
    return spark.createDataFrame(rows, DOCUMENTS)


def test_exact_copies(documents):
    found = {r["doc_id"]: r for r in exact_dedup.deduplicate(*exact_dedup.deliveries(documents)).collect()}
    assert [found[i]["keep_id"] for i in range(10)] == [9, 9, 3, 3, 4, 5, 6, 7, 8, 9]
    assert found[0]["group_size"] == 3 and found[9]["kept"] and not found[1]["kept"]
    assert found[None]["kept"] and found[None]["group_size"] == 2
    assert exact_dedup.deduplicate(documents.limit(0), documents.limit(0)).count() == 0


@pytest.mark.parametrize("n", [0, 1, 2, 50, 5000])
def test_fuse_filter_has_all_keys_and_few_others(n):
    numbers = np.random.default_rng(n).integers(0, 2**63, 2 * n + 1000, dtype=np.uint64)
    seed, segment, table = exact_dedup.fuse_filter(numbers[:n])
    assert exact_dedup.may_hold(numbers[:n], seed, segment, table).all()
    assert exact_dedup.may_hold(numbers[n:], seed, segment, table).mean() < 0.01


def test_near_duplicate_groups_equal_brute_force(documents):
    found = {r["doc_id"]: r for r in simhash.near_duplicates(documents).collect() if r["doc_id"] is not None}
    prints = {i: r["fingerprint"] % 2**64 for i, r in found.items()}
    group = {i: i for i in prints}
    for _ in prints:
        for a, b in itertools.combinations(prints, 2):
            if (prints[a] ^ prints[b]).bit_count() <= 4:
                group[a] = group[b] = min(group[a], group[b])
    assert {i: r["component_id"] for i, r in found.items()} == group
    assert prints[2] == prints[3] == 0
    assert simhash.near_duplicates(documents.limit(0)).count() == 0


def test_gray_index_finds_all_close_pairs():
    pick = np.random.default_rng(5)
    base = pick.integers(0, 2**63, 300, dtype=np.uint64)
    prints = np.unique(np.concatenate([base, base ^ (np.uint64(1) << pick.integers(0, 63, 300, dtype=np.uint64)), base[:50] ^ np.uint64(15)]))
    prints = prints[np.argsort(simhash.gray_rank(prints))]
    who, member = simhash.GrayIndex(prints).search(prints, 4)
    expected = np.argwhere(np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 4)
    assert sorted(zip(who.tolist(), member.tolist(), strict=True)) == sorted(map(tuple, expected.tolist()))


@pytest.mark.parametrize("rows", [10, 10**6, 10**8, 10**11])
def test_close_fingerprints_share_a_lot(rows):
    masks, pick = simhash.lot_masks(rows, 4), np.random.default_rng(1)
    for _ in range(200):
        flips = sum(1 << int(b) for b in pick.choice(64, 4, replace=False))
        assert any(not flips & m for m in masks)


def test_long_runs_of_lines_lose_later_copies(spark):
    short, twenty = "short line", " ".join(["word"] * 20)
    block = "\n".join([twenty + " a", twenty + " b", twenty + " c"])
    rows = [(1, f"one\n{block}\n{short}\nend"), (2, f"two\n{block}\n{short}\nother"), (3, f"{short}\n{twenty} a\n{twenty} b"),
            (4, LONG), (5, f"{LONG}\n{LONG}\nlast"), (6, None), (7, ""), (None, "null id"), (8, f"{short}\n{short}")]
    found = {r["doc_id"]: r for r in line_dedup.remove_repeated_runs(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    texts = dict(rows) | {2: "two\nother", 5: "last"}
    assert {i: r["text"] for i, r in found.items()} == texts
    assert (found[2]["n_lines"], found[2]["n_removed"], found[6]["n_lines"]) == (6, 4, 0)
    assert line_dedup.remove_repeated_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_long_lines_without_spaces_lose_later_copies(spark):
    chinese, thai, short = "".join(chr(0x4E00 + i) for i in range(120)), "กขคงจ" * 30, "".join(chr(0x5E00 + i) for i in range(40))
    rows = [(i, f"{i}\n{chinese}\n{i}{i}\n{thai}\n{i}{i}{i}\n{short}") for i in (1, 2)]
    found = dict(line_dedup.remove_repeated_runs(spark.createDataFrame(rows, "doc_id long, text string")).select("doc_id", "text").collect())
    assert found == {1: rows[0][1], 2: f"2\n22\n222\n{short}"}


def test_mix_meets_its_targets(spark):
    sources = ["a"] * 600 + ["b"] * 30 + ["c"] * 200 + [None] * 100
    rows = spark.createDataFrame([(i, s, i % 7) for i, s in enumerate(sources)], "doc_id long, source string, size long")
    plan = mixing.plan_mix(rows, F.col("size"))
    sums = plan.groupBy("row.source").agg(F.sum(F.col("size") * F.size("positions")).alias("taken"), F.first("target").alias("target"), F.sum("size").alias("own")).collect()
    assert sum(r["target"] for r in sums) == pytest.approx(sum(r["own"] for r in sums))
    assert all(abs(r["taken"] - r["target"]) <= 6 and r["target"] <= 3 * r["own"] for r in sums)
    assert {r["source"]: r["target"] == 3 * r["own"] for r in sums}["b"]
    times = [t for r in plan.collect() for t in r["positions"]]
    assert min(times) >= 0 and max(times) <= 1
    mixed = mixing.in_training_order(mixing.training_copies(plan)).collect()
    assert len(mixed) == len(times) and [r["position"] for r in mixed] == sorted(times)
    assert mixing.plan_mix(rows.limit(0), F.col("size")).count() == 0


def test_mix_fills_up_with_short_documents(spark):
    """One document of `a` is longer than half of the source's target."""
    rows = [(i, s, size) for i, (s, size) in enumerate([("a", 500)] + [("a", 1 + i % 9) for i in range(120)] + [("b", 3)] * 100 + [("c", 900)] * 2 + [(None, 2)] * 10)]
    frame = lambda r: spark.createDataFrame(r, "doc_id long, source string, size long")
    plan = mixing.plan_mix(frame(rows), F.col("size"))
    sums = plan.groupBy("row.source").agg(F.sum(F.col("size") * F.size("positions")).alias("taken"), F.first("target").alias("target")).collect()
    assert all(abs(r["taken"] - r["target"]) <= 0.03 * r["target"] for r in sums if r["source"] in ("a", "b"))
    assert max(len(r["positions"]) for r in plan.collect()) <= 3


def test_mix_does_not_depend_on_the_order_of_rows(spark):
    rows = [(None, "ab"[i % 2], i // 2 % 5, str(i)) for i in range(40)]
    mixes = []
    for seen in (rows, rows[::-1]):
        plan = mixing.plan_mix(spark.createDataFrame(seen, "doc_id long, source string, size long, text string"), F.col("size"))
        mixes.append(sorted((r["row"]["text"], r["positions"]) for r in plan.collect()))
    assert mixes[0] == mixes[1]


def test_archives_round_trip(spark, tmp_path):
    rows = [(1, "http://a.example/", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "http://b.example/x", None), (4, "http://c.example/", ""), (5, "u", "z" * 600_000), (None, "v", "w")]
    pages = warc.with_revisits(spark.createDataFrame(rows, "page_id long, url string, html string"))
    bundles = warc.pack(pages).cache()
    found = {r["page_id"]: r for r in warc.unpack(bundles).collect()}
    assert {i: (r["record_type"], r["refers_to"]) for i, r in found.items()} == {
        1: ("revisit", 2), 2: ("response", None), 3: ("revisit", 4), 4: ("response", None), 5: ("response", None), None: ("response", None)}
    assert found[2]["payload"].decode() == "<p>é</p>" and found[1]["payload_bytes"] == 9 and len(found[5]["payload"]) == 600_000
    for bundle in bundles.collect():
        for at in bundle["records"]:
            assert warc.read_record(bundle["data"], at["frame"], at["offset"], at["length"])["page_id"] == at["page_id"]
    warc.save_files(bundles, str(tmp_path))
    plain = b"".join(zstandard.ZstdDecompressor().stream_reader(io.BytesIO(f.read_bytes()), read_across_frames=True).read() for f in sorted(tmp_path.iterdir()))
    assert plain.count(b"WARC/1.1\r\n") == len(rows)
    assert warc.unpack(warc.pack(pages.limit(0))).count() == 0
