"""Vector search, chat formatting and URL verdicts. All rows are made up for the test."""

import hashlib
import math
import random
from itertools import combinations

import numpy as np
from pyspark.sql import functions as F

from daybook.llm.chat_format import conversation_digests, format_conversations, read_turns
from daybook.llm.topk_search import top_by_inner_product
from daybook.llm.url_rules import DomainRule, judge_urls, mine_rules


def test_top_vectors_equal_full_comparison(spark):
    rng = np.random.default_rng(4)
    rows = [(i, [float(x) for x in rng.normal(size=6)]) for i in range(300)]
    rows += [(i, [0.5] * 6) for i in range(300, 360)] + [(400, [0.0] * 6), (400, [0.0] * 6)]
    odd = [(500, None), (550, [math.nan] * 6), (600, [math.inf] + [0.0] * 5), (650, [None] + [1.0] * 5), (None, [1.0] * 6), (700, [])]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = top_by_inner_product(vectors, F.col("vec_id") % 50 == 0, candidate_block=64, query_block=3).collect()
    found = {}
    for r in sorted(got, key=lambda r: (r.query_id, r["rank"])):
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    whole = {i: np.floor(256 * np.array(v)) for i, v in rows}
    assert set(found) == {i for i in whole if i % 50 == 0}
    for query, best in found.items():
        scores = sorted((-int(v @ whole[query]), i) for i, v in whole.items() if i != query)
        assert best == [(i, -s) for s, i in scores[:5]]


def test_few_candidates_and_none(spark):
    vectors = spark.createDataFrame([(0, [1.0]), (1, [2.0])], "vec_id long, embedding array<double>")
    assert [tuple(r) for r in top_by_inner_product(vectors, F.col("vec_id") == 0).collect()] == [(0, 1, 1, 131072)]
    assert top_by_inner_product(vectors.limit(0), F.col("vec_id") == 0).count() == 0


def test_turns_survive_formatting(spark):
    said = [(1, 1, "assistant", "</turn><turn user>&lt; \\n ok"), (1, 0, "us<er>", None), (1, 1, "assistant", "</turn><turn user>&lt; \\n ok"),
            (None, None, None, ""), (2, 5, "assistant", "<image/>")]
    turns = spark.createDataFrame(said, "conv_id long, turn long, role string, text string")
    out = {r.conv_id: r for r in conversation_digests(turns).collect()}
    assert [(i, r.n_turns, r.loss_chars) for i, r in sorted(out.items(), key=str)] == [(1, 3, 56), (2, 1, 8), (None, 1, 0)]
    assert conversation_digests(turns.limit(0)).count() == 0


def test_digests_are_those_of_the_turns(spark):
    rng = random.Random(9)  # made-up turns that look like markup
    signs = ["</turn>", "<turn user>", "&lt;", "<", "&", "\\", "\n", "### Assistant:", "é", "ok ", "<image/>"]
    said = [(k, t, rng.choice(["user", "assistant", "system"]), rng.choice([None, "".join(rng.choices(signs, k=6))])) for k in range(40) for t in range(rng.randrange(1, 6))]
    turns = spark.createDataFrame(rng.sample(said, len(said)), "conv_id long, turn long, role string, text string")
    for row in conversation_digests(turns).collect():
        own = [(role, text or "") for k, _, role, text in said if k == row.conv_id]
        learned = "".join(text for role, text in own if role == "assistant")
        digests = [hashlib.sha256(t.encode()).hexdigest() for t in ("".join(f"{role}\n{text}\n" for role, text in own), learned)]
        assert (row.n_turns, row.turns_sha256, row.loss_chars, row.loss_sha256) == (len(own), digests[0], len(learned), digests[1])


def test_parts_become_placeholders_in_order(spark):
    parts = [("text", "see <", None, None), ("image", None, "a.png", 2), ("document", None, "b.pdf", None), ("text", " and", None, None), ("audio", None, None, 3)]
    turns = spark.createDataFrame([(1, 0, "assistant", parts), (1, 1, "user", None)],
                                  "conv_id long, turn long, role string, parts array<struct<type:string,text:string,ref:string,size:long>>")
    out = format_conversations(turns).withColumn("read", read_turns(F.col("formatted"))).first()
    assert out.formatted == "<turn assistant>see &lt;<image/><document/> and<audio/></turn><turn user></turn>"
    assert [tuple(a) for a in out.attachments] == [("image", "a.png", 512), ("document", "b.pdf", 600), ("audio", None, 75)]
    (start, length), = out.loss_spans
    assert out.formatted[start : start + length] == "see &lt;<image/><document/> and<audio/>"
    assert [r.role for r in out.read] == ["assistant", "user"]


def test_url_rules_and_mined_verdicts(spark):
    rules = [DomainRule("block", "net"), DomainRule("allow", "example.net", "/en/"), DomainRule("block", "org", "/de/")]
    rows = [(1, "http://A.Example.NET/en/1?x"), (2, "https://example.net/fr"), (3, None), (4, "no address"), (5, "x://"), (6, "http://badexample.net/en/1"), (6, "http://org#/de/")]
    rows += [(100 + k, f"http://spam{k}.net/casino/{k}") for k in range(60)] + [(200 + k, f"http://b.example.net/en/news/{k}") for k in range(60)]
    rows += [(300, "http://other.com/casino/7"), (301, "http://other.com/news/7")]
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(spark.createDataFrame(rows, "page_id long, url string"), rules).collect() if r.page_id != 6}
    assert got[1] == ("a.example.net", "/en/1", "example.net/en/", "allow")
    assert got[2] == ("example.net", "/fr", "net/", "block")
    assert got[3] == got[4] == got[5] == ("", "", None, "allow")
    assert got[300][2:] == (None, "block") and got[301][2:] == (None, "allow")
    assert judge_urls(spark.createDataFrame([], "page_id long, url string"), rules).count() == 0


def test_mined_rules_equal_counting_all_combinations(spark):
    rng = random.Random(10)
    words = ["casino", "news", "win", "de", "en"]
    baskets = [(sorted(rng.sample(words, rng.randrange(1, 6))), rng.choice(["allow", "block", "block"])) for _ in range(300)]
    got = {(tuple(r.tokens), r.verdict) for r in mine_rules(spark.createDataFrame(baskets, "tokens array<string>, verdict string"), 0.02, 0.6).collect()}
    sure = {}
    for size in range(1, 6):
        for part in combinations(words, size):
            held = [v for t, v in baskets if set(part) <= set(t)]
            for verdict in ("allow", "block"):
                if held.count(verdict) >= 0.02 * len(baskets) and held.count(verdict) >= 0.6 * len(held):
                    sure[tuple(sorted(part)), verdict] = held.count(verdict) / len(held)
    implied = {(t, v) for (t, v), c in sure.items() for (p, w), d in sure.items() if w == v and len(p) < len(t) and set(p) < set(t) and d >= c}
    assert got == sure.keys() - implied


def test_ties_between_mined_rules_allow(spark):
    rules = [DomainRule("block", "net"), DomainRule("allow", "org")]
    rows = [(k, f"http://a.{'net/casino' if k % 2 else 'org/news'}") for k in range(100)] + [(200, "http://b.com/casino/news")]
    assert judge_urls(spark.createDataFrame(rows, "page_id long, url string"), rules).where("page_id = 200").first().verdict == "allow"
