"""Collocations, shards and filter audits against plain loops over made-up rows."""

from __future__ import annotations

import random
import re
import tracemalloc
from collections import Counter, defaultdict
from itertools import permutations

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from reelhouse.llm import filter_audit, phrases, sharding

DOCS = "doc_id long, text string, lang string, source string, rank string, n string, row string"
VOCABULARY = "of the in a big old red green river Mill stone ÉTÉ x\x01 z".split(" ")


def table(spark, rows):
    """Documents whose other columns share their names with columns that the operators use."""
    return spark.createDataFrame([(*r, "c", "l", "a", "s")[:7] for r in rows], DOCS)


def sentence(chance, words):
    return " ".join(chance.choices(VOCABULARY, k=words))


# ------------------------------------------------------------ collocations

def test_words_of_many_texts_take_little_memory():
    texts = [" ".join(f"w{i * j % 997}" for j in range(2000)) for i in range(500)]  # 5 MB
    batch = pa.RecordBatch.from_pydict({"lang": ["en"] * len(texts), "text": texts})
    tracemalloc.start()
    for _, words in phrases.word_blocks(batch):
        words.slots()
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 50e6


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)


def expected_collocations(docs, longest, least, top, covered):
    counts, totals = defaultdict(Counter), Counter()
    for _, text, lang, *_ in docs:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", lower(text or "")):
            words = re.findall("[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts[lang].update(tuple(words[i:i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if a >= least}
        kept = []
        for p, a in frequent.items():
            around = (b for q, b in frequent.items() if len(q) > len(p)
                      and any(q[i:i + len(p)] == p for i in range(len(q) - len(p) + 1)))
            if len(p) < 2 or any(100 * b >= covered * a for b in around):
                continue
            n = totals[lang]
            score, _, left, right = min((1000 * a * n // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            kept.append((-score, -a, " ".join(p).encode(), left, right, n))
        out += [(lang, i + 1, p.decode(), -a, left, right, n, -score)
                for i, (score, a, p, left, right, n) in enumerate(sorted(kept)[:top])]
    return sorted(out)


@pytest.fixture
def small_ranges(monkeypatch):
    """Deal suffixes to many partitions, so that phrases cross from one to the next."""
    monkeypatch.setattr(phrases, "RANGE", 40)
    monkeypatch.setattr(phrases, "BLOCK", 300)


@pytest.mark.parametrize("least, covered", [(3, 100), (2, 60), (400, 100)])
def test_collocations_match_a_plain_count(spark, small_ranges, least, covered):
    chance = random.Random(least)
    docs = [(i, sentence(chance, chance.randrange(30)) + chance.choice([". ", "\t \n", ";;"]) + sentence(chance, 9),
             chance.choice(["en", "en", "fr", None]), "s") for i in range(120)]
    docs += [(None, None, "en", None), (1, "", "en", "s"), (1, " .\t. ", None, "s"), (7, "The\tbig  old mill " * 400, "de", "s")]
    docs += [(500 + i, "of the old old mill", "en", "s") for i in range(50)]
    found = phrases.collocations(table(spark, docs).repartition(5), least=least, top=25, covered=covered)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, found.collect())) == expected_collocations(docs, 5, least, 25, covered)


def test_collocations_of_an_empty_table(spark):
    assert phrases.collocations(table(spark, [])).count() == 0
    assert phrases.collocations(table(spark, [(1, None, None, None), (2, "!", "en", "s")])).count() == 0


# ------------------------------------------------------------------ shards

def test_every_shard_matches_the_mixture(spark):
    chance = random.Random(5)
    sources = ["big"] * 500 + ["mid"] * 260 + [None] * 130 + [""] * 61 + ["one"]
    docs = [(i, "t", "en", s) for i, s in enumerate(chance.sample(sources, len(sources)))]
    docs += [(3, "t", "en", "big")] * 40 + [(None, None, None, "big")] * 30
    dealt = sharding.interleave(table(spark, docs).repartition(7), 6)
    assert dealt.columns == [*table(spark, []).columns, "shard", "slot"]
    rows = dealt.collect()
    assert Counter(tuple(r)[:7] for r in rows) == Counter((*r, "c", "l", "a", "s")[:7] for r in docs)
    sizes = Counter(r.shard for r in rows)
    assert sorted(sizes) == list(range(6)) and max(sizes.values()) - min(sizes.values()) <= 1
    for s, n in sizes.items():
        assert sorted(r.slot for r in rows if r.shard == s) == list(range(n))
    for source, n in Counter(r.source for r in rows).items():
        shares = Counter(r.shard for r in rows if r.source == source)
        assert all(abs(shares[s] - n / 6) < 2 for s in range(6)), source


def test_shards_do_not_follow_the_order_of_rows(spark):
    docs = table(spark, [(i, "t", "en", "s") for i in range(400)])
    means = [r.m for r in sharding.interleave(docs, 4).groupBy("shard").agg(F.avg("doc_id").alias("m")).collect()]
    assert all(150 < m < 250 for m in means)
    again = {r.doc_id: r.shard for r in sharding.interleave(docs.repartition(3), 4).collect()}
    assert again == {r.doc_id: r.shard for r in sharding.interleave(docs, 4).collect()}


def test_fewer_rows_than_shards(spark):
    assert sharding.interleave(table(spark, []), 4).count() == 0
    rows = sharding.interleave(table(spark, [(1, "a", "en", "s"), (2, "b", "en", None)]), 5).collect()
    assert len({r.shard for r in rows}) == 2 and {r.slot for r in rows} == {0}


def test_written_shards_hold_their_rows(spark, tmp_path):
    dealt = sharding.interleave(table(spark, [(i, "t", "en", str(i % 3)) for i in range(50)]), 4)
    sharding.write_shards(dealt, str(tmp_path / "shards"))
    back = spark.read.parquet(str(tmp_path / "shards")).select(*dealt.columns)
    assert sorted(map(str, back.collect())) == sorted(map(str, dealt.collect()))


# ------------------------------------------------------------ filter audit

def fails(rows, doc_id, text):
    words = re.findall("[^\x20\x09-\x0d]+", text)
    key = float("inf") if doc_id is None else doc_id
    return {f for f, bad in {
        "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), "D": re.search(r"[#$%&*|]", text),
        "E": any((t or "") == text and i is not None and i < key for i, t, *_ in rows)}.items() if bad}


def expected_audit(rows, labels):
    failed = [(source or "", fails(rows, i, t or ""), labels.get(i, (0, 0))) for i, t, _, source in rows]
    out, totals = {}, Counter()
    for part in {p for p, *_ in failed}:
        mine = [(f, label) for p, f, label in failed if p == part]
        for order in map("".join, permutations("ABCDE")):
            for step, name in enumerate(order):
                gone = [(f, label) for f, label in mine if name in f and not f & set(order[:step])]
                totals[part, name] += len(gone)
                out[part, order, step + 1] = (
                    sum(not f & set(order[:step + 1]) for f, _ in mine), len(gone),
                    sum(name in f for f, _ in mine) - len(gone), sum(f == {name} for f, _ in mine),
                    sum(good == 1 for _, (good, _) in gone), sum(toxic == 1 for _, (_, toxic) in gone))
    return {k: (*v, totals[k[0], k[1][k[2] - 1]]) for k, v in out.items()}


def test_audit_matches_every_order_played_through(spark):
    chance = random.Random(9)

    def text():
        distinct = " ".join(f"w{chance.randrange(10**6)}" for _ in range(chance.choice([50, 250])))
        return chance.choice([distinct, distinct + " #", sentence(chance, 220), "AB " + distinct, distinct.upper()])

    pool = [text() for _ in range(25)]
    rows = [(i, chance.choice(pool), "en", chance.choice(["a", "b", None, ""])) for i in range(90)]
    rows += [(None, pool[0], "en", "a"), (None, pool[0], "en", "b"), (2, rows[2][1], "en", "a"), (2, rows[2][1], "en", "c"),
             (95, None, "en", "c"), (96, "", "en", "c"), (97, " \t", None, None), (98, "ü" * 100_000, "de", "d")]
    labels = {i: (chance.choice([0, 1, None]), chance.choice([0, 1])) for i in range(0, 98, 2)}
    marks = spark.createDataFrame([(i, q, t) for i, (q, t) in labels.items()] + [(None, 1, 1)], "doc_id long, quality int, toxic int")
    profiles = filter_audit.failure_profiles(table(spark, rows), marks, filter_audit.text_rules(F.col("text")), "source")
    found = {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in filter_audit.order_steps(profiles, "ABCDE").collect()}
    assert found == expected_audit(rows, labels)


def test_audit_of_an_empty_table(spark):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    profiles = filter_audit.failure_profiles(table(spark, []), labels, filter_audit.text_rules(F.col("text")), "source")
    assert filter_audit.order_steps(profiles, "ABCDE").count() == 0


def test_every_order_takes_one_edge_at_each_step():
    weights = filter_audit.edge_weights(4)
    assert all(sum(w for (s, _), w in weights.items() if s.bit_count() == step) == 24 for step in range(4))
