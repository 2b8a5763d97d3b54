"""Token alignment, lexical search and quality rules against plain versions. All texts are made up for the test."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tokenizers

from daybook.llm import lexical_search, quality_rules, rule_statistics, token_alignment
from daybook.llm.rule_statistics import measure

SCHEMA = "doc_id long, text string, found string"
SIGNS = ["a", "the", " house", " ", "\n", "\x85", "é", "漢", "🙂", "'s", "17", "²", "-", "<|endoftext|>", "<s>", "<0x0A>", "\0"]


def table(spark, texts):
    return spark.createDataFrame([(i, t, "x") for i, t in texts], SCHEMA)


def token_bytes(tokenizer):
    """Bytes of each entry of a byte-level vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    signs = {chr(b): b for b in plain}
    signs |= {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in plain)}
    return {k: bytes(signs.get(c, 63) for c in entry) for entry, k in tokenizer.get_vocab().items()}


def plain_groups(text, byte_level, spelled, pieces):
    a, b = byte_level.encode(" " + text, add_special_tokens=False).ids, pieces.encode(text)
    said = [[spelled[k] for k in a], [bytes([int(pieces.id_to_piece(k)[3:5], 16)]) if pieces.is_byte(k) else pieces.id_to_piece(k).replace("▁", " ").encode() for k in b]]
    if any(b"".join(s) != b" " + text.encode() for s in said):
        return [], [], []
    ends = [np.cumsum([len(t) for t in s]).tolist() for s in said]
    groups, start = [], 0
    for cut in sorted(set(ends[0]) & set(ends[1])):
        groups.append(tuple([k for k, e in zip(ids, own, strict=True) if start < e <= cut] for ids, own in zip((a, b), ends, strict=True)))
        start = cut
    return a, b, groups


def test_alignment_equals_plain_cuts(spark):
    paths = token_alignment.tokenizer_paths()
    byte_level, pieces = tokenizers.Tokenizer.from_file(paths[0]), sentencepiece.SentencePieceProcessor(model_file=paths[1])
    byte_level.encode_special_tokens = True
    spelled, rng = token_bytes(byte_level), random.Random(1)
    texts = [(k, "".join(rng.choices(SIGNS, k=rng.randrange(40)))) for k in range(150)]
    texts += [(900, None), (901, ""), (902, "a▁b"), (903, "the house " * 2000), (903, "the house " * 2000), (None, "the house")]
    aligned = token_alignment.align_texts(table(spark, texts), *paths, name="out")
    got = token_alignment.rate_links(aligned.select("doc_id", "text", "found", "out.*")).collect()
    assert len(got) == len(texts)
    linked, held = {}, Counter()
    for _, text in texts:
        groups = plain_groups(text, byte_level, spelled, pieces)[2] if text else []
        linked[text] = Counter((p, q) for a, b in groups for p in a for q in b)
        held.update(linked[text].keys())
    highest = Counter()
    for (p, _), n in held.items():
        highest[p] = max(highest[p], n)
    for row in got:
        a, b, groups = plain_groups(row.text, byte_level, spelled, pieces) if row.text else ([], [], [])
        links = linked[row.text]
        assert (row.n_a, row.n_b, row.n_groups, row.n_links) == (len(a), len(b), len(groups), links.total())
        assert row.groups == ";".join(f"{','.join(map(str, p))}|{','.join(map(str, q))}" for p, q in groups)
        assert row.n_best == sum(n for link, n in links.items() if held[link] == highest[link[0]])
        assert row.count_sum == sum(n * held[link] for link, n in links.items())


def test_large_groups_count_every_link():
    # Two tokenizers that never cut at the same place before the end: 100 tokens of 3 bytes, and 1, 3, ..., 3, 2 bytes.
    a_ends, b_ends = np.arange(3, 303, 3), np.array([1, *range(4, 301, 3), 300])
    a = token_alignment.Tokens(np.arange(100, dtype=np.int32) % 7, a_ends - 3, a_ends, np.array([0, 100]))
    b = token_alignment.Tokens(np.arange(101, dtype=np.int32) % 5, np.append(0, b_ends[:-1]), b_ends, np.array([0, 101]))
    n_a, n_b, n_groups, n_links, _, links = (x.to_pylist()[0] for x in token_alignment.align(a, b, 5))
    assert (n_a, n_b, n_groups, n_links) == (100, 101, 1, 100 * 101)
    wanted = Counter((int(p), int(q)) for p in a.ids for q in b.ids)
    assert {(s["a"], s["b"]): s["times"] for s in links} == wanted


def test_alignment_of_nothing(spark):
    aligned = token_alignment.align_texts(table(spark, []), *token_alignment.tokenizer_paths(), name="out")
    assert token_alignment.rate_links(aligned.select("doc_id", "out.links")).count() == 0


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


@pytest.mark.parametrize("block_terms", [1 << 20, 12])
def test_search_equals_scoring_every_document(spark, block_terms):
    rng = random.Random(2)
    known = [f"w{k}" for k in range(30)] + ["É", "é", "B"]
    docs = [(k, rng.choice([" ", ", ", "\n"]).join(rng.choices(known, k=rng.randrange(1, 40)))) for k in range(120)]
    docs += [(200 + k, docs[k % 3][1].upper()) for k in range(40)]  # many copies of few bags
    docs += [(500, None), (501, ""), (502, "B " * 3000), (7, docs[7][1])]
    items = [(0, "w1 w2 w2 É"), (1, None), (2, ""), (3, "nowhere"), (4, " ".join(known)), (4, "b"), (None, "W3")]
    got = lexical_search.top_documents(table(spark, [*docs, (None, "w1 w2")]), spark.createDataFrame(items, "item_id long, text string"), k=10, block_terms=block_terms).collect()
    bags = [(i, Counter(words(t))) for i, t in [*docs, (None, "w1 w2")]]
    n_docs, n_words, held = sum(bool(b) for _, b in bags), sum(b.total() for _, b in bags), Counter(w for _, b in bags for w in b)
    wanted = []
    for item, text in items:
        scores = []
        for i, bag in bags:
            m = 10 + 90 * bag.total() * n_docs // n_words
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[w] + 1))) * (10**9 * bag[w] // (1000 * bag[w] + 8 * m)) for w in set(words(text)) if w in bag)
            if score and i is not None:
                scores.append((-score, i))
        wanted += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:10], 1)]
    # Items without an id are found by nobody else, so they compare equal too.
    assert Counter(map(tuple, got)) == Counter(wanted)


def test_search_in_nothing(spark):
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert lexical_search.top_documents(table(spark, []), items).count() == 0
    assert lexical_search.top_documents(table(spark, [(1, "a")]), items.limit(0)).count() == 0


def test_rule_statistics_equal_plain_counts():
    rng = random.Random(3)
    signs = ["a", "b", "a b", "é", " ", "\n", "\n", "\t", "\x85", "#", "|", "\r\n", "same line\n"]
    texts = [None, "", " ", "\n\n", "a a a", "x y z\nx y z", *("".join(rng.choices(signs, k=rng.randrange(60))) for _ in range(400))]
    got = measure(pa.array(texts))
    for k, text in enumerate(t or "" for t in texts):
        said = re.findall(r"[^\x20\x09-\x0D]+", text)
        runs = Counter(tuple(said[i : i + 3]) for i in range(len(said) - 2))
        repeated = {i + j for i in range(len(said) - 2) if runs[tuple(said[i : i + 3])] > 1 for j in range(3)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        wanted = len(said), sum(map(len, said)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)
        assert tuple(int(got[c][k]) for c in rule_statistics.COUNTS[:5]) == wanted, text


def prose(rng, n):
    return " ".join("".join(rng.choices("aeioubcdfg", k=rng.randrange(2, 9))) for _ in range(n)).capitalize() + "."


def test_forests_reject_what_labels_confirm(spark):
    rng = random.Random(4)
    clean = [(k, prose(rng, 120)) for k in range(600)]
    noisy = [(1000 + k, prose(rng, 120).replace(" ", "%%% ")) for k in range(60)]
    long_words = [(2000 + k, prose(rng, 100).replace(" ", "") * 2 + " " + prose(rng, 60)) for k in range(40)]  # unusual, but labelled as good
    labels = [(i, 0 if i // 1000 == 1 else 1) for i, _ in [*clean, *noisy, *long_words] if i % 2] + [(1, None), (None, 0)]
    docs = table(spark, [*clean, *noisy, *long_words, (5000, None), (5001, "too short"), (5002, "again and " * 60)])
    labels = spark.createDataFrame(labels, "doc_id long, quality int")
    got = {r.doc_id: r.rules for r in quality_rules.judge_by_rules(docs, labels).collect()}
    assert [got[i].kept for i in (5000, 5001, 5002)] == [False] * 3 == [not got[i].base_failed for i in (5000, 5001, 5002)]
    held_out = [(i, i // 1000 == 1) for i, _ in [*clean, *noisy, *long_words] if i % 2 == 0]
    assert np.mean([got[i].kept for i, poor in held_out if poor]) < 0.05
    assert np.mean([got[i].kept for i, poor in held_out if not poor]) > 0.98


def test_every_labelled_document_counts(spark):
    """Five poor texts, as many as a forest needs, decide among 30,000 good ones."""
    rng = random.Random(6)
    usual = [prose(rng, 55) for _ in range(50)]
    noisy = [prose(rng, 60).replace(" ", "%%% ") for _ in range(6)]
    docs = table(spark, [*((k, usual[k % 50]) for k in range(30_000)), *((30_005 + k, t) for k, t in enumerate(noisy))])
    labels = spark.range(30_010).where("id NOT BETWEEN 30000 AND 30004").selectExpr("id AS doc_id", "int(id < 30000) AS quality")
    got = quality_rules.judge_by_rules(docs, labels).groupBy("rules.kept").count().collect()
    assert dict(got) == {True: 30_000, False: 6}


def test_rules_without_labels_or_documents(spark):
    none = spark.createDataFrame([], "doc_id long, quality int")
    rng = random.Random(5)
    got = quality_rules.judge_by_rules(table(spark, [(1, prose(rng, 60)), (2, "#" * 60)]), none).collect()
    assert [(r.rules.kept, r.rules.path_length) for r in got] == [(True, None), (False, None)]
    assert quality_rules.judge_by_rules(table(spark, []), none).count() == 0
