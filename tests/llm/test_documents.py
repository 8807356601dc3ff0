"""Operators on documents against direct computation, over small rows that include odd ones."""

import hashlib
import random
import re
from collections import defaultdict

import pytest
import xxhash
from pyspark.sql import functions as F

from sparkmine.llm import language, mixing, packing, passages, queries, simhash, toxicity

SCHEMA = "doc_id long, text string, source string, row string, digest string, size string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")
PASSAGE = " ".join(f"p{i}" for i in range(60))
# Made-up texts: copies, a shared passage, blank, missing and long ones, and columns named like working columns.
ROWS = [
    (1, PASSAGE + " one end", "b", "x", "y", "z"),
    (2, "start two " + PASSAGE, "b", None, None, None),
    (3, PASSAGE + " one end", "a", "x", "y", "z"),
    (3, PASSAGE + " one end", "a", "x", "y", "z"),
    (4, None, None, None, None, None),
    (5, "", "a", None, None, None),
    (6, " \t\n", "a", None, None, None),
    (7, "Éa b c\x1cd \U0001f600", "a", None, None, None),
    (8, " ".join(f"w{i % 997}" for i in range(20_000)), "c", None, None, None),
    (9, "the the the the the", "c", None, None, None),
    (None, "no id but words", "c", None, None, None),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def fingerprint(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i: i + 4]).encode(), 42) for i in range(max(1, len(words) - 3))]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def test_simhash_groups(docs, none):
    got = simhash.near_duplicate_groups(docs).collect()
    assert len(got) == len(ROWS)
    prints = {i: fingerprint(t) for i, t, *_ in ROWS}
    assert all(int(r.fingerprint, 16) == prints[r.doc_id] for r in got)
    groups = {r.doc_id: r.component_id for r in got}
    assert groups[3] == groups[1] == 1 and groups[4] == groups[5] == groups[6] == 4
    assert simhash.near_duplicate_groups(none).count() == 0


def test_fingerprints_link_within_distance(spark):
    base = 0x0123456789ABCDEF
    prints = [base, base ^ 0b1111, base ^ 0b1111 ^ (0b1111 << 20), base ^ (0b11111 << 40), 0]
    signed = [(p - (1 << 64) if p >> 63 else p,) for p in prints]
    links = simhash.link_fingerprints(spark.createDataFrame(signed, "f long"), "f", 4).collect()
    assert {x % 2**64 for r in links for x in (r.a, r.b)} == set(prints[:3])


def without_repeats(rows, n):
    first = {}
    for i, t, *_ in rows:
        words = WORD.findall(t or "")
        for k in range(len(words) - n + 1):
            if i is not None:
                first[tuple(words[k: k + n])] = min(i, first.get(tuple(words[k: k + n]), i))
    for i, t, *_ in rows:
        words = WORD.findall(t or "")
        gone = set()
        for k in range(len(words) - n + 1):
            if i is not None and first[tuple(words[k: k + n])] < i:
                gone.update(range(k, k + n))
        yield i, len(words), len(gone), hashlib.sha256(" ".join(w for k, w in enumerate(words) if k not in gone).encode()).hexdigest()


@pytest.mark.parametrize("n", [50, 7])
def test_repeated_passages(docs, none, n):
    got = passages.remove_repeated_passages(docs, window=n)
    assert got.columns == [*docs.columns, "n_words", "n_removed"]
    found = got.select("doc_id", "n_words", "n_removed", F.sha2(passages.single_spaced("text"), 256)).collect()
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, without_repeats(ROWS, n)))
    assert passages.remove_repeated_passages(none).count() == 0


def test_mix_meets_targets(spark, none):
    rows = [(i, "w " * (1 + i * 7 % 50), f"s{i % 4}" if i % 9 else None, None, None, None) for i in range(3_000)]
    docs = spark.createDataFrame(rows, SCHEMA)
    mix = mixing.with_copies(docs).select("row.doc_id", "row.source", "size", "source_size", "target", "copies").collect()
    taken, target, size = defaultdict(int), {}, {}
    for r in mix:
        assert 0 <= r.copies <= 2
        taken[r.source] += r.copies * r["size"]
        target[r.source], size[r.source] = r.target, r.source_size
    assert sum(target.values()) == pytest.approx(1.5 * sum(size.values()))
    assert all(target[s] <= 2 * size[s] + 1e-6 and abs(taken[s] - target[s]) < 0.03 * target[s] for s in target)
    assert target["s0"] == 2 * size["s0"] and target["s1"] == pytest.approx(2 * target["s2"])
    mixed = mixing.mix_sources(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(r.copies for r in mix)
    assert mixing.mix_sources(none).count() == 0


def test_mix_of_odd_rows(docs):
    mix = mixing.with_copies(docs).collect()
    assert len(mix) == len(ROWS) and all(r.copies <= 2 for r in mix)


def test_packing_round_trip(docs, none):
    import numpy as np
    from tokenizers import Tokenizer

    definition = queries.tokenizer_definition()
    tokenizer = Tokenizer.from_str(definition)
    packed = packing.pack_pieces(packing.token_pieces(docs, definition, longest=256), capacity=256).collect()
    texts, sequences = defaultdict(dict), defaultdict(list)
    for r in packed:
        assert r.start == 256 * r.piece and r.length == len(r.ids) / 4
        texts[r.doc_id][r.piece] = bytes(r.ids)
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, t, *_ in ROWS:
        ids = np.frombuffer(b"".join(texts[i][k] for k in sorted(texts[i])), "<u4").tolist()
        assert ids == tokenizer.encode(t or "", add_special_tokens=False).ids + [0]
    for parts in sequences.values():
        parts.sort()
        assert [o for o, _ in parts] == [sum(n for _, n in parts[:k]) for k in range(len(parts))]
        assert sum(n for _, n in parts) <= 256
    assert packing.pack_pieces(packing.token_pieces(none, definition)).count() == 0


def test_exact_complements_fill_sequences():
    plan = packing.plan_sequences({100: 5, 60: 3, 40: 3, 50: 2, 25: 2, 99: 1}, 100)
    assert all(sum(lengths) <= 100 for lengths, _ in plan)
    assert sum(n for _, n in plan) == 11
    used = defaultdict(int)
    for lengths, n in plan:
        for x in lengths:
            used[x] += n
    assert used == {100: 5, 60: 3, 40: 3, 50: 2, 25: 2, 99: 1}


def test_languages(spark, docs):
    samples = (("aa", "lorem ipsum dolor sit amet " * 20), ("bb", "zwolf boxkampfer jagen viktor " * 20))
    rows = [(1, "dolor LOREM amet"), (2, "Viktor jagen!"), (3, None), (4, "12 !?"), (5, ""), (6, "ipsum dolor " * 5_000)]
    got = {r.doc_id: r for r in language.with_language(spark.createDataFrame(rows, "doc_id long, text string"), samples).collect()}
    assert [got[i].lang_pred for i in range(1, 7)] == ["aa", "bb", "und", "und", "und", "aa"]
    assert all(0 <= r.score <= 1 for r in got.values())
    assert language.with_language(docs, ()).filter("lang_pred != 'und'").count() == 0


def test_samples_hold_every_language(spark):
    # Made-up texts: eight languages of twenty long texts, one with a single very long text, and one of copies.
    word = lambda lang, i: "abcdefghij"[lang] * 3 + "klmnopqrstuvwxyz"[i % 16] * (1 + i // 16)
    rows = [(f"l{lang}", f"{word(lang, i)} " * 2_000) for lang in range(8) for i in range(20)]
    rows += [("one", "short"), ("one", "very long " * 50_000)] + [("same", "copied")] * 500 + [("same", f"own {i}") for i in range(5)]
    samples = dict(language.language_samples(spark.createDataFrame(rows, "lang string, text string"), chars=100))
    assert sorted(samples) == [f"l{lang}" for lang in range(8)] + ["one", "same"]
    assert all(len(text) >= 100 for name, text in samples.items() if name[0] == "l")
    assert samples["same"].count("copied") == 1 and all(f"own {i}" in samples["same"] for i in range(5))


def test_longest_matches():
    parser = language.CrossParser((("x", "abcab"),))
    # "abca" | "ca" | "b": each phrase is the longest run that the sample holds.
    assert parser.phrases([parser.encode("abcacab")])[0, 0] == pytest.approx(2 / 7)


def test_long_texts_are_parsed_without_a_break():
    letters = random.Random(5)
    text = lambda n: "".join(letters.choice("aabcd ") for _ in range(n))
    samples = {"x": text(900), "y": "abcd " * 150}
    parser = language.CrossParser(tuple(samples.items()))
    texts = [text(3_000), "abcd " * 700, "dcba" * 200, "a", ""]
    got = parser.phrases([parser.encode(t) for t in texts])
    squeezed = lambda t: re.sub(" +", " ", t.lstrip())
    for i, t in enumerate(map(squeezed, texts)):
        for k, sample in enumerate(map(squeezed, samples.values())):
            phrases, begin = 1, 0
            for end in range(len(t)):
                if t[begin: end + 1] not in sample:
                    phrases, begin = phrases + 1, end
            codes = max(1, len(parser.encode(texts[i])))
            assert got[i, k] == pytest.approx(phrases / codes)


def test_toxicity_finds_planted_words(spark, docs):
    # Made-up texts in which an invented insult marks the toxic ones.
    words = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu".split()
    text = lambda i: " ".join(words[i * k % 12] + str(i * k % 31) for k in range(1, 40))
    rows = [(i, text(i) + (" grobble" + "xyz"[i % 3] if i % 8 == 0 else "") + " end") for i in range(800)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 8 == 0)) for i in range(400)] + [(500, None), (None, 1)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(table, labels)
    scores = {r.doc_id: r.s for r in table.select("doc_id", toxicity.toxicity_score(spark, model).alias("s")).collect()}
    assert all((scores[i] >= 0.5) == (i % 8 == 0) for i in range(400, 800))
    odd = docs.select(toxicity.toxicity_score(spark, model).alias("s")).collect()
    assert len(odd) == len(ROWS) and all(0 <= r.s < 0.5 for r in odd)
    assert toxicity.fit_toxicity(table, labels.filter("toxic = 0")).patterns == ()
