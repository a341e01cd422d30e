"""Token alignment against the tokenizer libraries and plain Python."""

import os
import random
from collections import Counter

import numpy as np
import pytest

from tidepool.llm import token_alignment
from tidepool.llm.packing import tokenizer_file

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")


def alignment_of(rows):
    """The expected rows for ``(doc_id, text)``, token by token."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    first = Tokenizer.from_file(tokenizer_file(token_alignment.BYTE_TOKENIZER))
    first.encode_special_tokens = True
    second = SentencePieceProcessor(model_file=tokenizer_file(token_alignment.PIECE_TOKENIZER))
    alphabet = token_alignment.byte_level_alphabet()

    def piece(i):
        name = second.id_to_piece(i)
        return bytes([int(name[3:5], 16)]) if second.is_byte(i) else name.replace("▁", " ").encode()

    aligned, counts = [], Counter()
    for doc_id, text in rows:
        whole = f" {text or ''}".encode()
        a = first.encode(f" {text or ''}", add_special_tokens=False).ids
        b = second.encode(text or "")
        a_bytes, b_bytes = [bytes(alphabet[c] for c in first.id_to_token(i)) for i in a], [piece(i) for i in b]
        if not text or not b"".join(a_bytes) == b"".join(b_bytes) == whole:
            a = b = a_bytes = b_bytes = []
        a_ends = dict(zip(np.cumsum([len(t) for t in a_bytes]).tolist(), range(1, len(a) + 1)))
        b_ends = dict(zip(np.cumsum([len(t) for t in b_bytes]).tolist(), range(1, len(b) + 1)))
        groups, i, j = [], 0, 0
        for end in sorted(a_ends.keys() & b_ends.keys()):
            groups.append((a[i : a_ends[end]], b[j : b_ends[end]]))
            i, j = a_ends[end], b_ends[end]
        links = [(x[-1], y[-1]) for x, y in groups]
        counts.update(links)
        aligned.append((doc_id, len(a), len(b), links, ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)))
    most = Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    return Counter(
        (d, n_a, n_b, len(links), len(links), sum(counts[x] == most[x[1]] for x in links), sum(counts[x] for x in links), groups)
        for d, n_a, n_b, links, groups in aligned)


@pytest.mark.parametrize("links", [token_alignment.BLOCK_LINKS, 100])
def test_alignment_of_odd_and_random_texts(spark, odd_docs, monkeypatch, links):
    """Random strings made up for the test, with special tokens' names, odd spaces and B's own space mark."""
    monkeypatch.setattr(token_alignment, "BLOCK_LINKS", links)
    rng = random.Random(3)
    letters = [*"abcAB 12'.,!\n\t", *" " * 6, "　", "\xa0", "é", "漢", "’", "<|endoftext|>", "<s>", "'s", "\x85", "\x00"]
    texts = ["".join(rng.choices(letters + ["▁"] * (i % 9 == 0), k=rng.randint(0, 60))) for i in range(800)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").unionByName(odd_docs.select("doc_id", "text")).repartition(3)
    assert Counter(map(tuple, token_alignment.align_tokens(docs).collect())) == alignment_of(map(tuple, docs.collect()))


def test_no_documents(no_docs):
    assert token_alignment.align_tokens(no_docs).isEmpty()


def test_bitmaps_keep_places(spark):
    keys = np.repeat([1, 2, 5], [3000, 10, 1])
    places = np.concatenate([np.arange(0, 9000, 3), np.arange(10), [32767]])
    found, packed = token_alignment.bitmaps(keys, places)
    back, rows = token_alignment.set_places(packed)
    assert sorted(zip(found[rows].tolist(), back.tolist())) == list(zip(keys.tolist(), places.tolist()))
    table = spark.createDataFrame([(i, bytes(b.as_py())) for i, b in enumerate(packed)], "i int, bitmap binary")
    assert [r.n for r in table.select("i", token_alignment.set_bits(table.bitmap).alias("n")).orderBy("i").collect()] == [3000, 10, 1]
