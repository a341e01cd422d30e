"""The corpus operators on odd rows, against plain Python versions."""

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tidepool.llm import (
    byte_pairs, components, exact_duplicates, fuzzy_lines, language, language_model, near_duplicates, packing, quality,
    sharding, token_files, units, words,
)
from tidepool.session import new_work_dir, stage

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")

needs_tokenizers = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")


def rows_of(df):
    return [(r.doc_id, r.text) for r in df.collect()]


def test_word_hashes_follow_words():
    texts = ["Aa b", "", None, "b aA", " x\x0by ", "ab", "c"]
    hashes, rows = words.word_hashes(pa.array(texts))
    found = [w.translate(LOWER) for t in texts for w in WORD.findall(t or "")]
    assert np.diff(rows).tolist() == [len(WORD.findall(t or "")) for t in texts]
    assert len(set(zip(found, hashes.tolist()))) == len(set(found)) == len(set(hashes.tolist()))


def test_connected_components(spark):
    edges = [(5, 4), (4, 3), (9, 8), (8, 9), (7, 7), (20, 3), (None, 1)]
    found = components.connected_components(spark.createDataFrame(edges, "a long, b long"))
    assert {tuple(r) for r in found.collect()} == {(5, 3), (4, 3), (3, 3), (20, 3), (9, 8), (8, 8)}


def test_exact_duplicates(odd_docs, no_docs):
    groups = defaultdict(list)
    for doc_id, text in rows_of(odd_docs):
        groups[(text or "").translate(LOWER)].append(doc_id)
    expected = Counter()
    for text, ids in groups.items():
        keep = max((i for i in ids if i is not None), default=None)
        for i in ids:
            expected[i, keep, len(ids), i == keep, hashlib.sha256(text.encode()).hexdigest()] += 1
    assert Counter(tuple(r) for r in exact_duplicates.exact_duplicates(odd_docs).collect()) == expected
    kept = exact_duplicates.drop_exact_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns
    assert Counter((r.text or "").translate(LOWER) for r in kept.collect()) == Counter(dict.fromkeys(groups, 1))
    assert exact_duplicates.exact_duplicates(no_docs).isEmpty()


def test_chunks_follow_content():
    data = np.random.default_rng(1).integers(0, 256, 200_000).astype(np.uint8)
    ends = exact_duplicates.chunk_ends(data)
    assert ends[-1] == len(data) and max(np.diff([0, *ends])) <= exact_duplicates.MOST
    moved = exact_duplicates.chunk_ends(np.concatenate([data[:100], data]))
    assert len({len(data) - e for e in ends} & {len(data) + 100 - e for e in moved}) > len(ends) // 2


def test_linked_members_of_a_bucket_are_not_compared(spark):
    """One bucket of 3,000 made-up members, all but three of them linked."""
    members = spark.range(3000).selectExpr("1L as bucket", "id as node", "if(id < 2997, 0L, id) as component", "3000L as members")
    facing = near_duplicates._facing(near_duplicates._with_largest(members), ["node", "component"])
    pairs = facing.selectExpr("explode(left) as l", "right").selectExpr("l", "explode(right) as r").where("l.component != r.component")
    assert pairs.selectExpr("least(l.node, r.node)", "greatest(l.node, r.node)").distinct().count() == 3 * 2997 + 3
    assert facing.selectExpr("sum(size(left) * size(right))").first()[0] == 3 * 2997 + 9


def test_near_duplicates(odd_docs, no_docs):
    found = {(r.doc_id, r.n_shingles): r for r in near_duplicates.near_duplicate_groups(odd_docs, 3, 85).collect()}
    sets = {}
    for doc_id, text in rows_of(odd_docs.where("doc_id is not null")):
        w = WORD.findall((text or "").translate(LOWER))
        sets[doc_id] = {tuple(w[i : i + 3]) for i in range(max(1, len(w) - 2))} if w else set()
    group = {i: i for i in sets}
    for _ in sets:
        for i, a in sets.items():
            for j, b in sets.items():
                if a and b and 100 * len(a & b) >= 85 * len(a | b):
                    group[i] = min(group[i], group[j])
    assert {k: found[k, len(s)].component_id for k, s in sets.items()} == group
    assert all(r.kept == (r.doc_id == r.component_id) for r in found.values())
    assert near_duplicates.near_duplicate_groups(no_docs).isEmpty()


def test_bands_suit_the_limit():
    for percent in (70, 80, 85, 95, 100):
        assert (1 - (percent / 100) ** near_duplicates.ROWS) ** near_duplicates.band_count(percent) < 1e-6


def test_quality_counts_and_certificate(spark, odd_docs, no_docs):
    measured = {r.doc_id: r for r in quality.text_measures(odd_docs.select("doc_id", "lang", "text")).collect()}
    for doc_id, text in rows_of(odd_docs.where("doc_id is not null")):
        w = WORD.findall(text or "")
        windows = Counter(tuple(w[i : i + 3]) for i in range(len(w) - 2))
        twice = {i + k for i in range(len(w) - 2) if windows[tuple(w[i : i + 3])] > 1 for k in range(3)}
        assert (measured[doc_id].n_words, measured[doc_id].word_chars, measured[doc_id].n_repeat_words) == (len(w), sum(map(len, w)), len(twice))
    labels = spark.createDataFrame([(7, 1), (None, 1)], "doc_id long, quality int")
    assert quality.keep_good(odd_docs, labels).columns == odd_docs.columns
    assert quality.keep_good(no_docs, labels).isEmpty()


def test_cutoffs_hold_in_their_own_stratum_only(spark):
    columns = "doc_id long, lang string, n_words long, word_chars long, n_symbols long, n_capitals long, n_dup_lines long, n_repeat_words long"
    clean = [(i, None, 100, 500, 0, 0, 0, 0) for i in range(1000)]
    noisy = [(1000 + i, lang, 100, 500, 90, 400, 50, 40) for i, lang in enumerate([None, "xx"])]
    labels = spark.createDataFrame([(i, 1) for i in range(1000)], "doc_id long, quality int")
    judged = quality.quality_verdicts(spark.createDataFrame(clean + noisy, columns), labels)
    assert {r.lang: r.kept for r in judged.where("doc_id >= 1000").collect()} == {None: False, "xx": True}


def test_binomial_tail(spark):
    from math import comb

    from pyspark.sql import functions as F

    cases = [(0, 30, 0.1), (2, 50, 0.1), (25, 400, 0.1)]
    for k, n, p in cases:
        got = spark.range(1).select(quality.binomial_at_most(F.lit(k).cast("long"), F.lit(n).cast("long"), p)).first()[0]
        assert got == pytest.approx(sum(comb(n, i) * p**i * (1 - p) ** (n - i) for i in range(k + 1)), rel=1e-9)


def test_languages(spark, odd_docs, no_docs):
    english, german = "the house and the garden are with the people there", "das haus und der garten sind mit den menschen dort"
    docs = spark.createDataFrame([(i, (english, german)[i % 2] + f" {i}", ("en", "de")[i % 2]) for i in range(40)], "doc_id long, text string, lang string")
    found = language.predict_languages(docs).collect()
    assert all(r.lang_pred == ("en", "de")[r.doc_id % 2] and 0 <= r.score <= 1 for r in found)
    odd = {r.doc_id: r.lang_pred for r in language.predict_languages(odd_docs).collect()}
    assert odd[0] == odd[1] == odd[13] == "und" and odd[7] == "en"
    assert language.predict_languages(no_docs).isEmpty()


def test_language_model(odd_docs, no_docs):
    found = language_model.score_texts(odd_docs).collect()
    assert len(found) == odd_docs.count() and all(r.score < 0 and r.base_score < 0 and r.n_known <= r.n_tokens for r in found)
    assert {r.n_tokens for r in found if r.doc_id in (0, 1, 2)} == {1}
    assert language_model.score_texts(no_docs).isEmpty()


def suffix_tree_scores(rows, depth=5, prior=8.0):
    """The log10 probability of each text of ``(text, held_out)`` rows."""
    streams = [b"\x0b" * depth + b"".join(w.translate(LOWER).encode() + b" " for w in WORD.findall(t or "")) + b"\n" for t, _ in rows]
    after = defaultdict(Counter)
    for stream, (_, held_out) in zip(streams, rows):
        for i in range(depth, len(stream) if not held_out else 0):
            for k in range(depth + 1):
                after[stream[i - k : i]][stream[i]] += 1
    total = sum(after[b""].values())
    retained = {
        c for c, seen in after.items() if c and sum(
            n * np.log(n / seen.total() / (after[c[1:]][b] / after[c[1:]].total())) for b, n in seen.items()) > 0.5 * np.log(total) * len(seen)}

    def chance(context, byte):
        if not context:
            return (after[b""][byte] + 0.5) / (total + 128)
        shorter = chance(context[1:], byte)
        return (prior * shorter + after[context][byte]) / (after[context].total() + prior) if context in retained else shorter

    return [sum(np.log10(chance(s[i - depth : i], s[i])) for i in range(depth, len(s))) for s in streams]


@pytest.mark.parametrize("most", [language_model.FREQUENT_GRAMS, 50])
def test_scores_follow_the_suffix_tree(odd_docs, monkeypatch, most):
    monkeypatch.setattr(language_model, "FREQUENT_GRAMS", most)
    docs = odd_docs.where("length(text) < 1000 or text is null")
    held_out = {r.doc_id: r.held_out for r in docs.select("doc_id", language.held_out(5).alias("held_out")).collect()}
    rows = rows_of(docs)
    expected = sorted(suffix_tree_scores([(text, held_out[doc_id]) for doc_id, text in rows]))
    assert any(held_out.values()) and sorted(r.score for r in language_model.score_texts(docs).collect()) == pytest.approx(expected)


def test_rare_contexts_are_learned(spark):
    """Made-up texts: a word that makes up less than a hundred-thousandth of all bytes is still predicted."""
    docs = spark.createDataFrame([(i, "ab " * 60_000 + "xyzvw " * (i < 10)) for i in range(12)] + [(12, "xyzvw")], "doc_id long, text string")
    score = {r.doc_id: r.score for r in language_model.score_texts(docs).collect()}[12]
    assert score > -12


def test_gram_chances_are_a_distribution(spark):
    counts = spark.createDataFrame([(int.from_bytes(b"ababab"), 500), (int.from_bytes(b"bababa"), 500), (int.from_bytes(b"ababaa"), 0)], "code long, n long")
    known = {r.code.to_bytes(6): 10**r.chance for r in language_model.gram_chances(counts, 1000).collect()}
    assert [known[b"ababab"], known[b"bababa"]] == pytest.approx([1, 1], abs=0.02)
    assert 0 < known[b"ababaa"] < 0.02 and known[b"ababaa"] + known[b"bababa"] <= 1


def test_lookup_finds_every_code():
    codes = np.random.default_rng(1).permutation(100_000).astype(np.uint64)
    found = language_model.Lookup(codes[:50_000], codes[:50_000] / 2).find(codes)
    assert (found[:50_000] == codes[:50_000] / 2).all() and np.isnan(found[50_000:]).all()


@needs_tokenizers
def test_packing(odd_docs, no_docs):
    pieces = packing.pack_documents(odd_docs.where("doc_id is not null").dropDuplicates(["doc_id"])).collect()
    sequences, documents = defaultdict(list), defaultdict(list)
    for p in pieces:
        sequences[p.sequence_id].append((p.offset, len(p.ids) // 4))
        documents[p.doc_id].append((p.start, bytes(p.ids), p.doc_tokens))
    for spans in sequences.values():
        ends = np.cumsum([n for _, n in sorted(spans)])
        assert [o for o, _ in sorted(spans)] == [0, *ends[:-1]] and ends[-1] <= 2048 and ends[-1] & (ends[-1] - 1) == 0
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(packing.tokenizer_file(packing.WORD_TOKENIZER))
    for doc_id, text in rows_of(odd_docs.where("doc_id is not null")):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert b"".join(i for _, i, _ in sorted(documents[doc_id])) == np.array(ids, "<u4").tobytes()
    assert packing.pack_documents(no_docs).isEmpty()


@needs_tokenizers
def test_byte_pairs_round_trip(odd_docs):
    import tiktoken

    path = packing.tokenizer_file(byte_pairs.RANKS)
    known = tiktoken.Encoding("test", pat_str=byte_pairs.PATTERN, mergeable_ranks=byte_pairs.read_ranks(path), special_tokens={})
    texts = Counter(t or "" for _, t in rows_of(odd_docs))
    coded = byte_pairs.decode_ids(byte_pairs.encode_texts(odd_docs)).collect()
    assert Counter(bytes(r.decoded).decode() for r in coded) == texts
    assert all(np.frombuffer(r.ids, "<u4").tolist() == known.encode_ordinary(bytes(r.decoded).decode()) for r in coded)


@needs_tokenizers
def test_token_files(spark, odd_docs):
    folder = new_work_dir(spark, "test-tokens")
    ordinals = token_files.write_token_files(odd_docs, folder)
    whole = token_files.count_document_tokens(spark, folder)
    small = token_files.count_document_tokens(spark, folder, block=7)
    assert Counter(map(tuple, whole.collect())) == Counter(map(tuple, small.collect()))
    assert whole.join(ordinals, ["file", "ordinal"]).count() == odd_docs.count()


def test_shards(odd_docs, no_docs):
    names = [f"s{i}" for i in range(7)]
    table, fewer = sharding.fill_table(names, 1009), sharding.fill_table(names[:-1], 1009)
    assert max(Counter(table).values()) - min(Counter(table).values()) <= 1
    assert sum(a != b for a, b in zip(table, fewer)) < 1009 * 0.35
    assert sharding.assign_shards(odd_docs, names, 1009).count() == odd_docs.count()
    assert sharding.assign_shards(no_docs, names, 1009).isEmpty()


def test_fuzzy_lines(spark, no_docs):
    line = "this line is long enough to have many character shingles in it, number"
    docs = spark.createDataFrame([(1, f"{line} 1\nother\n\n{line} 1"), (2, f"{line} 2\nOTHER"), (3, None)], "doc_id long, text string")
    found = {(r.doc_id, r.line_no): (r.keep_doc_id, r.keep_line_no, r.kept) for r in fuzzy_lines.fuzzy_line_groups(docs).collect()}
    assert found == {(1, 0): (1, 0, True), (1, 1): (1, 1, True), (1, 3): (1, 0, False), (2, 0): (1, 0, False), (2, 1): (1, 1, False)}
    assert fuzzy_lines.fuzzy_line_groups(no_docs).isEmpty()


def test_short_lines_that_differ_in_a_letter_are_linked(spark):
    lines = [f"{i:03} " + hashlib.sha256(str(i).encode()).hexdigest()[:60] for i in range(40)]
    docs = spark.createDataFrame([(1, "\n".join(lines)), (2, "\n".join(f"{x[:30]}#{x[31:]}" for x in lines))], "doc_id long, text string")
    found = {(r.doc_id, r.line_no): (r.keep_doc_id, r.keep_line_no) for r in fuzzy_lines.fuzzy_line_groups(docs).collect()}
    assert found == {(d, i): (1, i) for d in (1, 2) for i in range(40)}


def test_fuzzy_lines_write_little_beside_the_texts(spark, monkeypatch):
    lines = ["".join(hashlib.sha256(f"{i} {j}".encode()).hexdigest() for j in range(8)) for i in range(1000)]
    docs = spark.createDataFrame([(i, f"{x}\n{x[:99]}#{x[100:]}") for i, x in enumerate(lines)], "doc_id long, text string")
    written = []

    def measured(df, name):
        table = stage(df, name)
        written.append(sum(os.path.getsize(f.removeprefix("file://")) for f in table.inputFiles()))
        return table

    monkeypatch.setattr(fuzzy_lines, "stage", measured)
    rows = fuzzy_lines.fuzzy_line_groups(docs).collect()
    assert {(r.doc_id, r.line_no): (r.keep_doc_id, r.keep_line_no) for r in rows} == {(d, i): (d, 0) for d in range(1000) for i in (0, 1)}
    assert sum(written) < 2 * 2000 * len(lines[0])


def test_few_pairs_of_a_crowd_of_unlinked_lines_are_compared(spark, monkeypatch):
    # Made-up lines that share about 30 of 40 words, so that any two are similar but below the limit.
    word = lambda *x: hashlib.sha256(repr(x).encode()).hexdigest()[:8]
    own = [random.Random(i).sample(range(40), 5) for i in range(100)]
    lines = [" ".join(word(i, j) if j in own[i] else word(j) for j in range(40)) for i in range(100)]
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    compared = []

    def counted(df, name):
        table = stage(df, name)
        if name == "rest":
            compared.append(table.count())
        return table

    monkeypatch.setattr(fuzzy_lines, "stage", counted)
    assert all(r.kept for r in fuzzy_lines.fuzzy_line_groups(docs).collect())
    assert sum(compared) < len(lines)


def test_lines_meet_only_if_they_are_similar():
    # Made-up lines; each has a partner with a fifth of the shingles in common and one with four fifths.
    text = lambda *x: "".join(hashlib.sha256(repr((x, i)).encode()).hexdigest() for i in range(4))[:204]
    lines = [text(i) for i in range(2000)]
    far = [x[:70] + text(i, "other")[70:] for i, x in enumerate(lines)]
    near = ["".join("#" if j in (40, 80, 120, 160) else c for j, c in enumerate(x)) for x in lines]

    def bands(lines):
        rows = pa.RecordBatch.from_pylist([{"doc_id": i, "line_no": 0, "k1": i, "k2": i, "line": x} for i, x in enumerate(lines)])
        return [x for b in fuzzy_lines._sketch(iter([rows])) for x in b.column("bands").to_pylist()]

    own, far, near = bands(lines), bands(far), bands(near)
    meets = lambda a, b: any(x == y for x, y in zip(a, b))
    assert sum(map(meets, own, near)) >= 1998
    assert sum(map(meets, own, far)) < 100


def test_partners_are_compared_across_batches():
    line = "a line that is long enough to have many shingles, number"
    rows = [(1, 1, f"{line} 1"), (2, 1, f"{line} 2"), (3, 1, "something else"), (4, 1, f"{line} 4"), (5, 5, "abc"), (6, 5, "abc"), (7, 5, "abd")]
    for size in (1, 2, 3, 7):
        batches = [pa.RecordBatch.from_pylist([dict(zip(("a", "b", "line"), r)) for r in rows[i:i + size]]) for i in range(0, len(rows), size)]
        found = [tuple(r.values()) for b in fuzzy_lines._compare(iter(batches)) for r in b.to_pylist()]
        assert found == [(2, 1), (4, 1), (6, 5)]


def test_units_cover_text():
    data, offsets = words.flat_text(pa.array(["a b  c\n\nd", " x", ""]))
    starts, ends = units.units_with_space(data, offsets)
    assert [data[a:b].tobytes() for a, b in zip(starts, ends)] == [b"a", b" b", b" ", b" c", b"\n", b"\n", b"d", b" x"]
