"""Source divergence against plain Python."""

import random
import re
from collections import Counter, defaultdict

from tidepool.llm.source_divergence import source_divergence

TERMS = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def divergence_of(rows, top):
    """The expected rows for ``(text, lang, source)``, straight from the definitions."""
    used, documents = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        terms = TERMS.findall((text or "").translate(LOWER))
        used[lang or "", source or ""].update(terms)
        documents[lang or ""].update(set(terms))
    found = []
    for lang in documents:
        kept = [t for t, n in documents[lang].items() if n >= 3]
        sources = {s: c for (own, s), c in used.items() if own == lang}

        def shares(counts, kept=kept):
            total = sum(counts[t] for t in kept)
            return {t: 1 + 10**9 * (counts[t] + 1) // (total + len(kept)) for t in kept}

        def apart(p, q):
            return (p - q) ** 2 // q

        share, whole = {s: shares(c) for s, c in sources.items()}, shares(sum(sources.values(), Counter()))
        for s, p in share.items():
            pairs = [(o, sum(apart(p[t], q[t]) for t in kept)) for o, q in share.items() if o != s]
            terms = [(t, apart(p[t], whole[t])) for t in kept if sources[s][t] and p[t] > whole[t]]
            for part, items in (("pair", pairs), ("term", terms)):
                ranked = sorted(items, key=lambda x: (-x[1], x[0].encode()))[: top if part == "term" else None]
                found += [(lang, s, part, item, value, rank) for rank, (item, value) in enumerate(ranked, 1)]
    return Counter(found)


def test_divergence_equals_its_definition(spark, odd_docs):
    rng = random.Random(2)
    words = ["The", "the,", "the/a", "a", "b.b", "Çedille", "çedille", "x1y", "--", "zz", "漢字", "l'eau"] + [f"u{i:b}".replace("0", "o").replace("1", "i") for i in range(30)]
    rows = [(" ".join(rng.choices(words, k=rng.randint(0, 12))), rng.choice(["en", "fr", None]), rng.choice(["p", "q", "r", None])) for _ in range(150)]
    rows += [(None, "en", "empty"), ("", "de", "alone"), ("rare words only", "it", "p"), ("http://x/1 http://x/2", "nl", "p"), ("http://y", "nl", "q"), ("(http", "nl", "q")]
    docs = spark.createDataFrame(rows, "text string, lang string, source string").repartition(3)
    for top in (200, 3):
        assert Counter(map(tuple, source_divergence(docs, top).collect())) == divergence_of(rows, top)


def test_no_documents(spark):
    assert source_divergence(spark.createDataFrame([], "text string, lang string, source string, term string")).isEmpty()
