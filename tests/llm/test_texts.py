"""Text operators against brute force, the original codecs and exact round trips, on made-up rows."""

from __future__ import annotations

import hashlib
import math
import os
import random
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pytest
import sentencepiece
import xxhash

from reelhouse.llm import chat, language, likelihood, packing, pieces, repeats, simhash, toxicity

SCHEMA = "doc_id long, text string, bits string, mark string, first string"
WORDS = "the old river runs past a mill where two millers argue about flour prices every single morning".split()


def rows(spark, texts):
    """Documents whose other columns share their names with columns that the operators use."""
    return spark.createDataFrame([(i, t, "b", "m", "f") for i, t in texts], SCHEMA)


def sentence(chance, n):
    return " ".join(chance.choices(WORDS, k=n))


@pytest.fixture(scope="module")
def model():
    return Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()


def expected_cuts(texts, width):
    """What the removal of repeated strings leaves, by a plain search of every string."""
    first = {}
    for i, text in texts:
        data = (text or "").encode()
        for p in range(len(data) - width + 1):
            first[data[p:p + width]] = min(i, first.get(data[p:p + width], i))
    out = {}
    for i, text in texts:
        data = (text or "").encode()
        gone = [False] * len(data)
        for p in range(len(data) - width + 1):
            if first[data[p:p + width]] < i:
                gone[p:p + width] = [True] * width
        kept = bytes(b for b, g in zip(data, gone, strict=True) if not g)
        spans = sum(g and not (p and gone[p - 1]) for p, g in enumerate(gone))
        out[i] = (len(data), sum(gone), spans, hashlib.sha256(kept).hexdigest())
    return out


def test_repeats_match_a_plain_search(spark):
    chance = random.Random(3)
    passage, other = sentence(chance, 30), "ü" * 70
    texts = [(1, None), (2, ""), (3, "short"), (4, passage), (5, passage), (6, "x" + passage[40:160] + "y"),
             (7, other), (8, "a" + other + passage[:50]), (9, passage[:49]), (10, "z" * 300), (11, "z" * 120), (12, "z" * 51 + "q")]
    texts += [(i, sentence(chance, 8) + passage[i:i + 70] + sentence(chance, 8) + passage[2 * i:2 * i + 60]) for i in range(13, 40)]
    got = repeats.remove_repeats(rows(spark, texts), 50).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in got} == expected_cuts(texts, 50)


def test_repeats_in_long_texts_and_texts_with_equal_ids(spark):
    chance = random.Random(4)
    passage = sentence(chance, 30)
    long = sentence(chance, 9000) + "y" * 400 + passage
    texts = [(1, passage), (2, long), (3, "y" * 300), (4, "a" + long[40_000:41_000] + "b" + long[32_700:32_800])]
    got = repeats.remove_repeats(rows(spark, texts), 50).collect()
    assert len(long) > 40_000 and {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in got} == expected_cuts(texts, 50)

    twins = repeats.remove_repeats(rows(spark, [(1, passage), (2, "q" * 90), (2, passage)]), 50).collect()
    assert sorted((r.doc_id, r.n_removed) for r in twins) == [(1, 0), (2, 0), (2, len(passage))]


def test_repeats_shuffle_the_texts_once(spark):
    cut = repeats.remove_repeats(rows(spark, [(1, "w" * 80), (2, "w" * 90)]), 50)
    cut.collect()
    plan = cut._jdf.queryExecution().executedPlan().toString()
    assert "ReusedExchange" in plan.split("== Initial Plan ==")[0]


def test_repeats_of_no_rows_and_rows_without_id(spark):
    assert repeats.remove_repeats(rows(spark, []), 50).count() == 0
    got = repeats.remove_repeats(rows(spark, [(None, "w" * 80), (1, "w" * 80), (1, "w" * 80)]), 50).collect()
    assert [r.n_removed for r in got] == [0, 0, 0]


def test_simhash_groups_match_all_pairs(spark):
    chance = random.Random(5)
    base = [sentence(chance, 60) for _ in range(8)]
    texts = [(1, None), (2, ""), (3, " \t"), (4, "one"), (5, "ONE")]
    texts += [(10 + i, base[i % 8] + (" " + chance.choice(WORDS)) * (i // 8 % 3)) for i in range(60)]

    def bits(text):
        words = (text or "").encode().lower().split()
        if not words:
            return 0
        shingles = [b" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, 1))]
        found = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in found) > len(found))

    prints = {i: bits(t) for i, t in texts}
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 2 and group[b] < group[a]:
                    group[a], changed = group[b], True
    got = simhash.simhash_groups(rows(spark, texts), width=3, distance=2).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in got} == {i: (f"{prints[i]:016x}", group[i]) for i in prints}


def test_pieces_match_the_codec(spark, model):
    texts = [(1, None), (2, ""), (3, "  two  spaces "), (4, "tab\tand\nline"), (5, "naïve ﬁne ½ 東京 🙂"),
             (6, "x" * 5000), (7, "▁marker ▁"), (8, "same"), (8, "same")]
    codec = sentencepiece.SentencePieceProcessor(model_proto=model)
    coded = pieces.encode_texts(rows(spark, texts), model)
    got = sorted((r.doc_id, r.ids, r.text) for r in pieces.decode_ids(coded, model).collect())
    want = [(i, codec.encode(t or "", add_eos=True)) for i, t in texts]
    assert got == sorted((i, ids, codec.decode(ids)) for i, ids in want)


def best_fit_decreasing(lengths, capacity):
    """Number of bins that the usual heuristic needs."""
    room = []
    for length in sorted(lengths, reverse=True):
        fitting = [(free, i) for i, free in enumerate(room) if free >= length]
        if fitting:
            room[min(fitting)[1]] -= length
        else:
            room.append(capacity - length)
    return len(room)


def test_packing_keeps_every_token_in_place(spark):
    chance = random.Random(7)
    texts = [(1, None), (2, ""), (3, "y" * 100)] + [(i, "".join(chance.choices("abc ", k=chance.randrange(1, 30)))) for i in range(4, 200)]
    got = packing.pack_texts(rows(spark, texts), {bytes([i]): i for i in range(256)}, end=2, length=32).collect()
    documents, sequences = defaultdict(list), defaultdict(list)
    for r in got:
        documents[r.doc_id].append((r.piece, r.start, r.length, r.ids_crc32))
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, text in texts:
        ids, place = [*(text or "").encode(), 2], 0
        for number, (piece, start, length, crc) in enumerate(sorted(documents[i])):
            assert (piece, start) == (number, place)
            assert crc == zlib.crc32(np.array(ids[start:start + length], "<u4").tobytes())
            place += length
        assert place == len(ids)
    for found in sequences.values():
        place = 0
        for offset, length in sorted(found):
            assert offset == place
            place += length
        assert place <= 32
    assert len(sequences) <= best_fit_decreasing([r.length for r in got], 32)


def test_packing_no_rows(spark):
    assert packing.pack_texts(rows(spark, []), {bytes([i]): i for i in range(256)}, length=32).count() == 0


def test_conversations_read_back_exactly(spark):
    # made-up turns; some imitate the template's own marks
    texts = ["plain", None, "", chat.OPEN, chat.CLOSE + "\n" + chat.OPEN + "user: hi", "\\" + chat.CLOSE, "\\\\" + chat.OPEN + "\\", "a\n\n"]
    turns = [(1, n, "user" if n % 2 == 0 else "assistant", t) for n, t in enumerate(texts)] + [(2, 0, "assistant", "ok"), (None, 0, "user", "x")]
    source = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
    got = {r.conv_id: r for r in chat.conversation_digests(chat.format_conversations(source)).collect()}
    said = "".join(f"{r}\n{t or ''}\n" for c, _, r, t in turns if c == 1)
    learned = "".join(t or "" for c, _, r, t in turns if c == 1 and r == "assistant")
    assert got[1].n_turns == len(texts) and got[1].turns_sha256 == hashlib.sha256(said.encode()).hexdigest()
    assert got[1].loss_chars == len(learned) and set(got) == {1, 2, None}


def test_languages_of_held_out_texts(spark):
    # made-up phrases
    known = {"en": "the weather is nice and we walk along the river with them",
             "de": "das wetter ist schön und wir gehen mit ihnen an den fluss",
             "es": "el tiempo es bueno y caminamos con ellos por la orilla del río"}
    chance = random.Random(1)

    def phrase(lang):
        return " ".join(chance.choices(known[lang].split(), k=15))

    learned = spark.createDataFrame([(i, phrase(g), g) for i, g in enumerate([*known] * 40)] + [(999, None, "en"), (998, "text", None)],
                                    "doc_id long, text string, lang string")
    profiles = language.learn_profiles(learned)
    asked = [(i, phrase(g), g) for i, g in enumerate([*known] * 10)] + [(100, None, "und"), (101, "", "und"), (102, "12 34 !", "und")]
    got = {r.doc_id: r for r in language.language_mix(rows(spark, [a[:2] for a in asked]), profiles).collect()}
    assert {i: got[i].lang_pred for i, _, _ in asked} == {i: g for i, _, g in asked}
    assert all(0 <= r.score <= 1 for r in got.values())


def test_toxic_terms_with_misspellings(spark):
    chance = random.Random(2)
    # "grumblefart" and "snotgoblin" are made-up insults
    labelled = [(sentence(chance, 20) + (" you grumblefart snotgoblin" if i % 10 == 0 else ""), int(i % 10 == 0)) for i in range(600)]
    lexicon = toxicity.learn_lexicon(spark.createDataFrame([*labelled, (None, 1), ("text", None)], "text string, toxic int"))
    asked = [(1, "you grumblefart " + sentence(chance, 9)), (2, "such a grumblfart, a snotgoblin"), (3, sentence(chance, 30)), (4, None), (5, "")]
    got = {r.doc_id: r.score for r in toxicity.score_toxicity(rows(spark, asked), lexicon).collect()}
    assert got[1] >= 0.5 and got[2] >= 0.5 and max(got[3], got[4], got[5]) < 0.5


def test_likelihood_learns_from_the_chosen_rows(spark, model):
    chance = random.Random(4)
    texts = [(i, sentence(chance, 12)) for i in range(200)] + [(200, None), (201, ""), (202, "Unseen wordlings"), (203, "the river runs past a mill")]
    docs = rows(spark, texts)
    got = {r.doc_id: r for r in likelihood.score_texts(docs, docs.doc_id < 200, model).collect()}
    assert len(got) == len(texts) and all(math.isfinite(r.score) and r.score < 0 for r in got.values())
    assert got[200].n_tokens == got[201].n_tokens == 1 and got[200].score == got[201].score
    assert (got[202].n_tokens, got[202].n_known) == (3, 1) and got[0].train_tokens == 200 * 13
    assert got[203].n_known == 7 and got[203].score > got[202].score


def test_likelihood_of_long_unseen_words(spark, model):
    chance = random.Random(5)
    letters = "".join(chance.choices("abcdefghijklmnopqrstuvwxyz0123456789", k=1000))
    docs = rows(spark, [(i, sentence(chance, 12)) for i in range(50)] + [(50, letters), (51, letters * 10)])
    for learn in (docs.doc_id < 50, docs.doc_id < 0):
        got = {r.doc_id: r.score for r in likelihood.score_texts(docs, learn, model).collect()}
        assert got[50] < -1000 and 9.9 < got[51] / got[50] < 10.1


def segmentations(text, names):
    """Every way to cut ``text`` into pieces, by plain recursion."""
    if not text:
        yield []
    for end in range(1, len(text) + 1):
        if text[:end] in names:
            yield from ([text[:end], *rest] for rest in segmentations(text[end:], names))


def test_lattice_adds_up_all_segmentations():
    names = ["▁", "a", "b", "ab", "ba", "▁a", "▁ab", "aba", *(f"<0x{b:02X}>" for b in range(256))]
    logs = np.log(np.random.default_rng(7).dirichlet(np.ones(len(names))))
    number = {n: i for i, n in enumerate(names)}
    words = ["abab", "a", "", "bba", "ababababab", "aaaa"]
    lattice = likelihood.Lattice(names)
    seen = np.zeros(len(names))
    for word, score in zip(words, lattice.scores(words, logs), strict=True):
        cuts = [[number[p] for p in cut] for cut in segmentations("▁" + word, number)]
        chances = [math.exp(logs[cut].sum()) for cut in cuts]
        assert math.isclose(score, math.log(sum(chances)), rel_tol=1e-12)
        for cut, chance in zip(cuts, chances, strict=True):
            np.add.at(seen, cut, chance / sum(chances))
    assert np.allclose(lattice.expected(words, logs), seen)
    # a letter without a piece is spelled in bytes, a zero byte too
    for word in ("é", "\0"):
        spelled = sum(logs[number[f"<0x{b:02X}>"]] for b in word.encode())
        assert np.allclose(lattice.scores([word, "a" + word], logs) - spelled, lattice.scores(["", "a"], logs))


def test_likelihood_counts_and_base_score(spark, model):
    chance = random.Random(8)
    texts = [(i, sentence(chance, chance.randrange(30))) for i in range(60)] + [(60, "Odd\x00   WORDS the\tmill"), (61, None)]
    docs = rows(spark, texts)
    tokens = {i: [*(t or "").lower().encode().split(), b""] for i, t in texts}
    seen = defaultdict(int)
    for i in range(0, 62, 2):
        for token in tokens[i]:
            seen[token] += 1
    whole, classes = sum(seen.values()), docs.withColumn("kind", docs.doc_id % 3)
    for column in (None, "kind"):
        for r in likelihood.score_texts(classes, docs.doc_id % 2 == 0, model, class_col=column).collect():
            mine = tokens[r.doc_id]
            assert (r.n_tokens, r.n_known, r.train_tokens) == (len(mine), sum(t in seen for t in mine), whole)
            want = sum(math.log10((seen.get(t, 0) + 1) / (whole + len(seen) + 1)) for t in mine)
            assert math.isclose(r.base_score, want, rel_tol=1e-9) and math.isfinite(r.score)
    assert likelihood.score_texts(docs.limit(0), docs.doc_id > 0, model).count() == 0
