"""Phrase mining against a brute-force count of every phrase."""

import collections
import random
import re

import pytest

from chainmart.llm.collocations import collocations

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def every_phrase(rows, least, longest=5, top=2000):
    """Expected result from (lang, text) pairs, by counting all phrases of all lengths."""
    counts, totals = collections.Counter(), collections.Counter()
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for size in range(1, longest + 1):
                counts.update((lang or "und", *words[i:i + size]) for i in range(len(words) - size + 1))
    frequent = {p: a for p, a in counts.items() if len(p) > 2 and a >= least}
    inside = {(p[0], *p[i:j]) for p, a in frequent.items() for i in range(1, len(p)) for j in range(i + 2, len(p) + 1)
              if j - i < len(p) - 1 and a >= counts[(p[0], *p[i:j])]}
    found = collections.defaultdict(list)
    for p, a in frequent.items():
        if p not in inside:
            lang, words, n = p[0], p[1:], totals[p[0]]
            cuts = [(1000 * a * n // (counts[(lang, *words[:k])] * counts[(lang, *words[k:])]), k) for k in range(1, len(words))]
            score, k = min(cuts)
            found[lang].append((-score, -a, " ".join(words).encode(), counts[(lang, *words[:k])], counts[(lang, *words[k:])], n))
    return [(lang, rank, phrase.decode(), -a, left, right, n, -score) for lang in sorted(found)
            for rank, (score, a, phrase, left, right, n) in enumerate(sorted(found[lang])[:top], 1)]


@pytest.mark.parametrize("filter_bits, top", [(26, 2000), (15, 7)])
def test_phrases_equal_a_full_count(spark, filter_bits, top):
    draw = random.Random(8)
    # Made up: few words, so that phrases repeat; some rows without text or language, piece ends and tabs among the words.
    rows = [(draw.choice(["en", "en", "en", "fr", None]), "".join(draw.choice(["New ", "york ", "Éa ", "a\t", "a ", "a ", "b, ", "x;y ", "rare%d " % draw.randrange(900), "of the ", "\n"])
             for _ in range(draw.randrange(40)))) for _ in range(400)] + [("en", None), (None, ""), ("en", " . "), ("en", "a " * 300)]
    documents = spark.createDataFrame(rows, "lang string, text string").repartition(5)
    found = collocations(documents, least=9, top=top, filter_bits=filter_bits).orderBy("lang", "rank").collect()
    assert [tuple(r) for r in found] == every_phrase(rows, 9, top=top)


def test_no_documents_give_no_phrases(spark):
    found = collocations(spark.createDataFrame([], "lang string, text string, n long"))
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"] and not found.head()
