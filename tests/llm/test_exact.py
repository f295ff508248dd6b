"""Operators against brute-force versions on small made-up texts."""

import base64
import collections
import hashlib
import itertools
import math
import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from chainmart.llm import (chat, compression, contamination, graph, hidden_markov, jobs, language, licenses, mixing, quality_votes,
                           repeats, simhash)

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def alnum_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def documents(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def test_chats_round_trip(spark):
    # Made up: texts with control strings of several templates, ties and repeated turns.
    rows = [(1, 2, "assistant", "</s>[INST] ok [/INST]"), (1, 1, "user", "<|turn|>x<|end|>"), (1, 3, "assistant", "<\\|next|> <\\\\| <"),
            (1, 3, "assistant", None), (2, None, None, "a\nb"), (2, 0, "user<|text|>", ""), (2, 0, "user<|text|>", "")]
    conversations = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    formatted = chat.format_chats(conversations)
    told = {r.conv_id: r for r in chat.digest_chats(formatted).collect()}
    for conv, turns in itertools.groupby(sorted(rows, key=lambda r: (r[0], r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")), lambda r: r[0]):
        turns = [(r[2] or "", r[3] or "") for r in turns]
        text, loss = "".join(f"{a}\n{b}\n" for a, b in turns), "".join(b for a, b in turns if a == "assistant")
        row = told[conv]
        assert (row.n_turns, row.loss_chars) == (len(turns), len(loss))
        assert row.turns_sha256 == hashlib.sha256(text.encode()).hexdigest()
        assert row.loss_sha256 == hashlib.sha256(loss.encode()).hexdigest()
    first = formatted.filter("conv_id = 1").first().formatted
    assert first.count("<|turn|>") == 2 and first.count("<|next|>") == 2 and "</s>" not in first


def test_simhash_groups(spark):
    draw = random.Random(3)
    base = [draw.choice(["tin", "oak", "fig", "elm", "ash", "yew"]) + str(draw.randrange(90)) for _ in range(300)]
    texts = []
    for _ in range(150):
        words = list(base)
        for _ in range(draw.randrange(12)):
            words[draw.randrange(len(words))] = "new" + str(draw.randrange(1000))
        texts.append(" ".join(words))
    texts += ["", None, "one two", "one two", "Three words only"]
    found = {r.doc_id: r for r in simhash.near_duplicates(documents(spark, texts)).collect()}
    marks = []
    for text in texts:
        w = (text or "").lower().split()
        h = [xxhash.xxh64_intdigest(" ".join(w[i:i + 3]), 42) for i in range(max(1, len(w) - 2))] if w else []
        marks.append(sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h)))
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(group[j] for j in range(len(texts)) if (marks[i] ^ marks[j]).bit_count() <= 3) for i in range(len(texts))]
    assert [found[i].fingerprint for i in range(len(texts))] == [f"{m:016x}" for m in marks]
    assert [found[i].component_id for i in range(len(texts))] == group


def test_crowded_buckets_lose_no_link(spark):
    draw = random.Random(1)
    marks = {0xABCDEF0123456789 ^ sum(1 << draw.randrange(64) for _ in range(3)) for _ in range(60)} | {draw.getrandbits(64) for _ in range(40)}
    distinct = spark.createDataFrame([(simhash.signed(m),) for m in marks], "fingerprint long")
    roots = {r.node: r.root for r in graph.components(simhash.similar_fingerprints(distinct, 3, crowd=2)).collect()}
    near = {m: {n for n in marks if (m ^ n).bit_count() <= 3} for m in marks}
    for m in marks:
        reach, todo = {m}, [m]
        while todo:
            new = near[todo.pop()] - reach
            reach |= new
            todo += new
        assert roots.get(simhash.signed(m), simhash.signed(m)) == min(map(simhash.signed, reach))


@pytest.mark.parametrize("chunk", [1 << 20, 700])
def test_repeated_strings(spark, monkeypatch, chunk):
    monkeypatch.setattr(repeats, "CHUNK", chunk)
    draw = random.Random(5)

    def text(n):
        return "".join(draw.choice("abcde fgh") for _ in range(n))

    p, q, r, short = text(400), text(401), text(900), text(399)
    texts = [text(50) + p + text(70), p, text(10) + p, text(3) + q + text(300), q + text(5), short, short + "1", short + "2" + text(500), r,
             r[:450] + "#" + r[450:], r[300:], "a" * 1000, "ab" * 300, None, "", r + "é" + r, text(3000), text(200) + r[100:550] + text(200) + r[400:860]]
    data = [(t or "").encode() for t in texts]
    starts = collections.Counter(t[i:i + 400] for t in data for i in range(len(t) - 399))
    found = {x.document.doc_id: x for x in repeats.remove_repeats(documents(spark, texts)).collect()}
    for i, t in enumerate(data):
        gone = np.zeros(len(t), bool)
        for k in range(len(t) - 399):
            if starts[t[k:k + 400]] > 1:
                gone[k:k + 400] = True
        assert bytes(found[i].kept) == np.frombuffer(t, np.uint8)[~gone].tobytes()
        assert (found[i].n_removed, found[i].n_spans) == (gone.sum(), (np.diff(gone.view(np.int8), prepend=0) == 1).sum())


def test_cut_texts_have_whole_characters(spark):
    draw = random.Random(9)
    shared = "".join(draw.choice("éèü€ß") for _ in range(300))
    texts = ["é" + shared + "end", "è" + shared + "END", "clean ü"]
    kept = repeats.without_repeats(documents(spark, texts)).orderBy("doc_id").collect()
    assert all(set(k.text) <= set(t) for k, t in zip(kept, texts)) and [k.text[-3:] for k in kept[:2]] == ["end", "END"]
    assert len(kept[0].text) <= 5 and kept[2].text == "clean ü"


def test_repeated_text_returns_what_is_left(spark, tmp_path):
    draw = random.Random(4)
    shared = "".join(draw.choice("abcde fgh") for _ in range(420))
    # The last two share the first byte of é and è, too, which leaves half a character of each.
    texts = ["one " + shared + " two", "three" + shared, "clean ü", None, "x" + shared[::-1] + "é", "y" + shared[::-1] + "è"]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    found = {r.doc_id: r for r in jobs.repeated_text(spark, str(tmp_path)).collect()}
    assert [found[i].text for i in range(6)] == ["one  two", "three", "clean ü", "", "x\ufffd", "y\ufffd"]
    left = [b"one  two", b"three", "clean ü".encode(), b"", b"x\xa9", b"y\xa8"]
    assert [found[i].kept_sha256 for i in range(6)] == [hashlib.sha256(x).hexdigest() for x in left]


@pytest.mark.parametrize("block_words", [2_000_000, 1])
def test_benchmark_passages(spark, monkeypatch, block_words):
    monkeypatch.setattr(contamination, "BLOCK_WORDS", block_words)
    draw = random.Random(2)
    words = ["the", "of", "Sun", "moon", "étoile", "4", "sea"]
    texts = [" ".join(draw.choice(words) for _ in range(draw.randrange(60))) for _ in range(40)] + [None, "", "the of"]
    items = [(1, texts[3]), (2, "The, of!"), (3, None), (4, "..."), (5, " ".join(texts[5].split()[:12]) + " never"), (6, "moon")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {r.doc_id: r for r in contamination.contamination(documents(spark, texts), benchmark).collect()}
    for i, text in enumerate(texts):
        w, hit, names = alnum_words(text), set(), set()
        for name, item in items:
            v = alnum_words(item)
            n = min(10, len(v))
            grams = {tuple(v[k:k + n]) for k in range(len(v) - n + 1)} if v else set()
            for k in range(len(w) - n + 1):
                if tuple(w[k:k + n]) in grams:
                    hit |= set(range(k, k + n))
                    names.add(str(name))
        assert (found[i].n_words, found[i].n_hit, found[i]["items"]) == (len(w), len(hit), sorted(names))


def test_benchmark_windows_are_cut_by_tasks(spark):
    items = [(1, "a b c d"), (1, "b c d"), (2, "a b c"), (3, "x"), (None, "x"), (4, "")] + [(5, "a b c d e")] * 20
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    windows = contamination.test_windows(benchmark, 3)
    assert sorted((r.item_id, r.size) for r in windows.collect()) == [("", 1), ("1", 3), ("1", 3), ("2", 3), ("3", 1), ("5", 3), ("5", 3), ("5", 3)]
    blocks = list(contamination.test_blocks(benchmark, 3, 4))
    assert len(blocks) == 2 and sum(len(w.sources) // 16 for b in blocks for w in b.windows) == 8


def test_proximity_match(spark):
    item = "alpha beta gamma delta epsilon zeta eta theta iota kappa"
    near = item.replace("delta", "delta extra")
    found = contamination.contamination(documents(spark, [near]), spark.createDataFrame([(1, item)], "item_id long, text string")).first()
    assert found.n_hit == 0 and found.n_near > 0


def test_license_places(spark):
    texts = ["CC BY; cc-by, all rights\nreserved", "GNU General Public License: general public, license", None, "all rights not reserved",
             "Permission is hereby granted, free of charge, to any other person obtaining a copy of this software and associated documentation files"]
    found = {r.doc_id: r for r in licenses.scan_licenses(documents(spark, texts)).collect()}
    told = [(found[i].n_words, found[i].n_base, found[i].first_word, found[i].last_word, found[i].base_labels, found[i].labels) for i in range(5)]
    assert told == [(7, 3, 0, 4, "cc-by,reserved", "cc-by,reserved"), (7, 2, 1, 4, "gpl", "gpl"), (0, 0, None, None, "", ""),
                    (4, 0, None, None, "", ""), (21, 0, None, None, "", "mit")]


def test_mix_meets_targets(spark):
    draw = random.Random(4)
    sizes = {None: 40, "": 700, "b": 300, "é": 10, "z": 2500}
    rows = [(i, "w " * draw.randrange(1, 30), s) for i, s in enumerate(s for s, n in sizes.items() for _ in range(n))]
    mix = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    size, taken, target = collections.Counter(), collections.Counter(), {}
    for r in mix:
        assert 0 <= r.taken <= 2 * r["size"]
        size[r.source] += r["size"]
        taken[r.source] += r.taken
        target[r.source] = r.target
    weights = dict(zip(sorted(sizes, key=lambda s: (s is None, (s or "").encode())), (3, 1, 2, 3, 1)))
    full = set()
    while True:
        left = 1.5 * sum(size.values()) - sum(2 * size[s] for s in full)
        want = {s: 2 * size[s] if s in full else left * w / sum(v for k, v in weights.items() if k not in full) for s, w in weights.items()}
        over = {s for s in want if want[s] > 2 * size[s]}
        if not over:
            break
        full |= over
    assert target == pytest.approx(want)
    assert all(abs(taken[s] - want[s]) <= 2 for s in want)


def test_language_model(spark):
    draw = random.Random(6)
    kinds = (["der", "und", "Haus", "ist"], ["the", "and", "house", "is"])
    texts = [" ".join(draw.choice(kinds[i % 2]) for _ in range(60)) for i in range(200)] + [None, "unseen words"]
    found = {r.doc_id: r for r in hidden_markov.score_texts(documents(spark, texts), F.col("doc_id") >= 160).collect()}
    counts = collections.Counter(w for t in texts[:160] for w in hidden_markov.tokens(t.encode()))
    total, distinct = sum(counts.values()), len(counts)
    for i, t in enumerate(texts):
        w = hidden_markov.tokens((t or "").encode())
        base = sum(math.log10((counts[x] + 0.5) / (total + 0.5 * (distinct + 1))) for x in w)
        assert (found[i].n_tokens, found[i].n_known, found[i].train_tokens) == (len(w), sum(counts[x] > 0 for x in w), total)
        assert found[i].base_score == pytest.approx(base)
    assert all(found[i].score > found[i].base_score for i in range(160, 200))


def test_forward_recursion_is_exact():
    model = hidden_markov.MarkovModel.initial(3, 5, seed=1)
    texts = [np.array([0, 4, 2]), np.array([1])]
    for text, found in zip(texts, model.likelihood(texts)):
        paths = sum(model.start[p[0]] * math.prod(model.moves[a, b] for a, b in zip(p, p[1:])) * math.prod(model.emits[c, s] for c, s in zip(text, p))
                    for p in itertools.product(range(3), repeat=len(text)))
        assert found == pytest.approx(math.log10(paths))


def test_quality_rules(spark):
    draw = random.Random(8)
    prose = " ".join("".join(draw.choice("etaoins") for _ in range(draw.randrange(2, 8))) for _ in range(900))
    noise = " ".join("".join(chr(draw.randrange(0x21, 0x2000)) for _ in range(9)) for _ in range(900))
    texts = ["a b a b a b\na\n\na", prose, " ".join(f"{i % 10}{'x' * 400}" + str(i) for i in range(200)), noise, None]
    rows = [r for r in compression.quality_rules(documents(spark, texts)).orderBy("doc_id").collect()]
    assert (rows[0].n_words, rows[0].n_repeat_words, rows[0].n_dup_lines, rows[0].base_failed) == (8, 7, 1, True)
    assert [r.kept for r in rows] == [False, True, False, False, False]
    assert [r.base_failed for r in rows[1:4]] == [False, False, False]


def test_incompressible_text_is_rejected(spark):
    # Made up: base64 of random bytes in words, alone and after prose.
    draw = random.Random(4)

    def noise(n, word=12):
        letters = base64.b64encode(draw.randbytes(n)).decode()
        return " ".join(letters[i:i + word] for i in range(0, n, word))[:n]

    prose = " ".join("".join(draw.choice("etaoins") for _ in range(draw.randrange(2, 8))) for _ in range(2000))
    texts = [noise(800), noise(1500), noise(4900), noise(400, 6), prose[:8000] + noise(32_000), prose[:400], prose[:1500], prose]
    rows = compression.quality_rules(documents(spark, texts)).orderBy("doc_id").collect()
    assert not any(r.base_failed for r in rows)
    assert [r.kept for r in rows] == [False] * 5 + [True] * 3


def test_end_of_text_is_checked_as_a_chunk(spark):
    # Made up: prose followed by random printable characters, one byte short of two chunks and exactly two.
    draw = random.Random(6)
    words = ["".join(draw.choice("etaoins") for _ in range(draw.randrange(2, 8))) for _ in range(200)]
    prose = " ".join(draw.choice(words) for _ in range(2000))
    noise = "".join(chr(draw.randrange(0x20, 0x7F)) for _ in range(4096))
    texts = [prose[:4096] + noise[:4095], prose[:4096] + noise, prose[:8191], prose[:4096], prose[:4095]]
    rows = compression.quality_rules(documents(spark, texts)).orderBy("doc_id").collect()
    assert [(r.n_chunks, r.n_high_chunks, r.kept) for r in rows] == [(2, 1, False), (2, 1, False), (2, 0, True), (1, 0, True), (0, 0, True)]


def test_part_of_a_notice_repeated_is_no_notice(spark):
    texts = ["the mit license the mit license", "released under the mit license", "the mit license, released under the mit license", "released under the new mit license"]
    found = licenses.scan_licenses(documents(spark, texts)).orderBy("doc_id").collect()
    assert [(r.labels, r.score) for r in found][:3] == [("", 0.0), ("mit", 1.0), ("mit", 1.0)] and not found[3].labels


def test_license_scan_finds_every_phrase(spark):
    draw = random.Random(9)
    texts = ["".join(draw.choice(["cc", "BY", "general", "Public", "license", "all", "rights", "reserved", "é"]) + draw.choice([" ", "-", "\n", ", "])
                     for _ in range(draw.randrange(60))) for _ in range(60)]
    found = {r.doc_id: r for r in licenses.scan_licenses(documents(spark, texts)).collect()}
    for i, text in enumerate(texts):
        words = alnum_words(text)
        places = [(k, label) for phrase, label in licenses.PHRASES.items() for k in range(len(words)) if words[k:k + len(phrase.split())] == phrase.split()]
        starts = [k for k, _ in places]
        assert (found[i].n_words, found[i].n_base, found[i].first_word, found[i].last_word, found[i].base_labels) == (
            len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in places})))


@pytest.mark.parametrize("length", [3, 7, 128])
def test_training_counts_every_token_and_move_once(length):
    draw = np.random.default_rng(3)
    texts = [draw.integers(0, 5, n) for n in (1, 2, 3, 7, 8, 40, 129, 300)]
    rows, first = hidden_markov.cut(texts, length, 5)
    states, tokens = 3, sum(map(len, texts))
    starts, moves, emits = np.split(hidden_markov.MarkovModel.initial(states, 5).expected(rows, first), [states, states + states ** 2])
    assert (starts.sum(), moves.sum(), emits.sum()) == pytest.approx((len(texts), tokens - len(texts), tokens), rel=1e-4)
    assert emits.reshape(5, states).sum(axis=1) == pytest.approx(np.bincount(np.concatenate(texts), minlength=5), rel=1e-4)


def test_training_equals_all_paths():
    model = hidden_markov.MarkovModel.initial(2, 3, seed=5)
    text = np.array([0, 2, 1, 1])
    counts, total = np.zeros(2 + 4 + 6), 0.0
    for path in itertools.product(range(2), repeat=len(text)):
        p = model.start[path[0]] * math.prod(model.moves[a, b] for a, b in zip(path, path[1:])) * math.prod(model.emits[c, s] for c, s in zip(text, path))
        total += p
        for place in [path[0], *(2 + 2 * a + b for a, b in zip(path, path[1:])), *(6 + 2 * c + s for c, s in zip(text, path))]:
            counts[place] += p
    assert model.expected(*hidden_markov.cut([text], 9, 3)) == pytest.approx(counts / total, rel=1e-4)


def test_language_decoding_takes_the_nearest_codeword():
    draw = np.random.default_rng(2)
    code = language.codewords(7)
    assert len({tuple(row) for row in code}) == 7
    trust = draw.random(code.shape[1])
    model = language.LanguageModel(list("abcdefg"), code, draw.normal(size=(1 << language.GRAM_BITS, code.shape[1])), trust / trust.sum())
    for _ in range(30):
        grams = draw.integers(0, 1 << language.GRAM_BITS, 5)
        losses = [sum(t * math.log1p(math.exp(-bit * sum(model.weights[g][k] for g in grams) / 5)) for k, (t, bit) in enumerate(zip(model.trust, row))) for row in code]
        assert model.decode(grams)[0] == "abcdefg"[losses.index(min(losses))]


def test_neighbours_vote_by_similarity():
    draw = np.random.default_rng(1)
    size = 2 << quality_votes.TERM_BITS
    vectors = draw.normal(size=(40, 6))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    model = quality_votes.QualityModel(np.ones(size), draw.normal(size=(size, 6)), vectors, draw.integers(0, 2, 40).astype(float))
    rows = draw.random((9, size))
    for row, score in zip(rows, model.score(rows, neighbours=5)):
        place = row @ model.axes
        near = sorted(((float(v @ place / np.linalg.norm(place)), y) for v, y in zip(vectors, model.labels)), reverse=True)[:5]
        weights = [max(c, 0) ** 8 + 1e-6 for c, _ in near]
        assert score == pytest.approx(sum(w * y for w, (_, y) in zip(weights, near)) / sum(weights))


def test_rule_counts(spark):
    draw = random.Random(11)
    texts = ["".join(draw.choice(["a", "bé", "a", "#", "<x>", "\n", "\n", " ", " ", "\t", "$*", "\u00a0"]) for _ in range(draw.randrange(80))) for _ in range(80)]
    for r, text in zip(compression.quality_rules(documents(spark, texts)).orderBy("doc_id").collect(), texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        grams = collections.Counter(zip(words, words[1:], words[2:]))
        repeated = {i + k for i, g in enumerate(zip(words, words[1:], words[2:])) if grams[g] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
