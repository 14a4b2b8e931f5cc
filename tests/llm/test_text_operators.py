"""The text operators against plain Python versions of what they promise, on small made-up rows."""

from __future__ import annotations

import base64
import os
import random
import re
from collections import Counter
from hashlib import sha256

import pytest
import tiktoken
from pyspark.sql import functions as F

from medianfold.llm import byte_bpe, line_dedup, mixing, near_dups, personal_data, quality, queries, repeated_passages, toxicity

WORD = re.compile("[^\x20\x09-\x0D]+")


def _docs(seed: int, n: int = 120) -> list[tuple]:
    """Made-up texts with few different words, so that lines, runs and whole texts repeat; with nulls,
    empty and blank texts, a very long one and a second column that operators use as a name."""
    rng = random.Random(seed)
    words = ["one", "two", "Three", "été", "#x", "a*b", "y", "<z>", "ß"]
    texts = [" ".join(rng.choices(words, k=rng.choice([1, 3, 8, 40]))) for _ in range(n)]
    texts = [t if rng.random() < 0.6 else t.replace(" ", "\n", 3) for t in texts]
    texts += texts[:10] + [None, "", " \t\n", "x " * 30_000, texts[3] + " new"]
    return [(i, t, None if i % 11 == 0 else f"s{i % 4}", "clash") for i, t in enumerate(texts)]


SCHEMA = "doc_id long, text string, source string, id string"


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(_docs(1), SCHEMA).repartition(4)


@pytest.fixture(scope="module")
def texts():
    return {row[0]: row[1] for row in _docs(1)}


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_plain_personal_data_matches_simple_patterns():
    rng = random.Random(5)
    digits = lambda t: re.sub(r"\D", "", t)
    for _ in range(3000):
        text = "".join(rng.choices("a1.@-+ 25(", k=rng.choice([5, 40])))
        found = personal_data.find_plain(text)
        assert found["email"] == [m.span() for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        assert found["ip"] == [m.span() for m in re.finditer(r"[0-9]+(\.[0-9]+){3}", text)
                               if all(int(p) < 256 for p in m[0].split("."))]
        assert found["phone"] == [m.span() for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text)
                                  if 8 <= len(digits(m[0])) <= 15]


# Invented addresses and numbers.
@pytest.mark.parametrize("text, kind, expected", [
    ("mail joe (at) foo dot com now", "email", "joe (at) foo dot com"),
    ("mail jo at foo dot co dot uk.", "email", "jo at foo dot co dot uk"),
    ("to jоe@fоo.com", "email", "jоe@fоo.com"),
    ("call plus one five five five one two three four", "phone", "plus one five five five one two three four"),
    ("card 4111 1111 1111 1111!", "card", "4111 1111 1111 1111"),
    ("host 10 dot 0 dot 0 dot 1", "ip", "10 dot 0 dot 0 dot 1"),
    ("we met at home. the dot is red", "email", None),
    ("ask jane at example.com", "email", "jane at example.com"),
    ("ask jane at example (dot) com", "email", "jane at example (dot) com"),
    ("look at example.com or find us at example.org", "email", None),
    ("details at example.com, tickets at example.org", "email", None),
    ("Watch at example.net or sign-up at example.com", "email", None),
    ("contact us at example.com", "email", None),
    ("by jane.doe at example.com", "email", "jane.doe at example.com"),
    ("jane at example (dot) com", "email", "jane at example (dot) com"),
    ("we met at home.Then we left", "email", None),
    ("call +four.one.five.five.five.one.two.three", "phone", "+four.one.five.five.five.one.two.three"),
    ("call +four  one  five  five  five  one  two  three", "phone", "+four  one  five  five  five  one  two  three"),
])
def test_disguised_personal_data_maps_back(text, kind, expected):
    plain = personal_data.find_plain(text)
    spans = plain[kind] + personal_data.find_disguised(text, plain).get(kind, [])
    assert [text[a:b] for a, b in spans] == ([expected] if expected else [])


def test_personal_data_rows(docs, nothing):
    assert personal_data.find_personal_data(docs).count() == docs.count()
    assert personal_data.find_personal_data(nothing).count() == 0


def test_bpe_matches_the_reference_tokenizer(spark, docs, texts, nothing, monkeypatch):
    ranks = queries.read_ranks()
    pairs = map(bytes.split, ranks.splitlines())
    expected = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT, special_tokens={},
                                 mergeable_ranks={base64.b64decode(a): int(b) for a, b in pairs})
    got = {r.doc_id: r.ids for r in byte_bpe.encode_documents(docs, ranks).collect()}
    assert got == {i: expected.encode_ordinary(t or "") for i, t in texts.items()}
    for row in byte_bpe.encoding_digests(docs, ranks).collect():
        assert row.decoded_sha256 == sha256((texts[row.doc_id] or "").encode()).hexdigest()
        assert row.n_tokens == len(got[row.doc_id])
    assert byte_bpe.encode_documents(nothing, ranks).count() == 0
    bpe = byte_bpe.vocabulary(ranks)
    long = "abcdefgh" * 200 + " été" * 3 + "  \n" * 9
    monkeypatch.setattr(byte_bpe, "BLOCK_CHARS", 7)
    assert bpe.encode(long).tolist() == expected.encode_ordinary(long)
    endings = "we're they've I'll it's 'tis '' 're" * 3
    for size in range(1, 12):
        monkeypatch.setattr(byte_bpe, "BLOCK_CHARS", size)
        assert bpe.encode(endings).tolist() == expected.encode_ordinary(endings)


def test_quality_counts(docs, texts, nothing):
    for row in quality.judge_quality(docs).collect():
        text = texts[row.doc_id] or ""
        words = WORD.findall(text)
        runs = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        times = Counter(runs)
        repeated = {i + k for i, run in enumerate(runs) if times[run] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        assert tuple(row)[1:6] == (len(words), sum(map(len, words)), sum(map(text.count, "#*$%&|<>")),
                                   len(lines) - len(set(lines)), len(repeated))
        assert row.base_failed == (len(words) < 50 or 2 * len(repeated) > len(words))
        assert not (row.kept and row.base_failed)
    assert quality.judge_quality(nothing).count() == 0


def test_long_texts_are_not_poor_for_their_length(spark):
    # Made-up texts: a book's length of words from one vocabulary, and one passage over and over.
    rng = random.Random(3)
    words = [f"word{i}" for i in range(8000)]
    rows = [(0, " ".join(rng.choices(words, k=100_000)), None, "x"), (1, " ".join(words[:60] * 100), None, "x")]
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("words", F.split("text", " ")).withColumn("n_words", F.size("words"))
    few = next(r.rejects for r in quality.default_rules() if r.name == "few_words")
    assert {r.doc_id: r.few for r in docs.select("doc_id", few.alias("few")).collect()} == {0: False, 1: True}


def test_scripts_without_spaces_are_not_poor_for_long_words(spark):
    # Made-up lines: different runs of Chinese characters, and runs of Latin letters that no language has.
    rng = random.Random(5)
    lines = ["\n".join("".join(chr(rng.randrange(first, last)) for _ in range(30)) for _ in range(80))
             for first, last in ((0x4E00, 0x9FA0), (0x61, 0x7B))]
    docs = spark.createDataFrame([(i, t, None, "x") for i, t in enumerate(lines)], SCHEMA)
    assert {r.doc_id: r.failed_rule for r in quality.judge_quality(docs).collect()} == {0: None, 1: "word_length"}


def test_rule_order_never_changes_the_verdict(docs):
    rules = quality.default_rules()
    verdict = lambda order: {r.doc_id: r.kept for r in quality.judge_quality(docs, rules=order).collect()}
    assert verdict(rules) == verdict(rules[::-1])


@pytest.mark.parametrize("window, anchor", [(6, 3), (5, 5)])
def test_repeated_passages(docs, texts, nothing, window, anchor):
    words = {i: WORD.findall(t or "") for i, t in texts.items()}
    times = Counter(tuple(w[i:i + window]) for w in words.values() for i in range(len(w) - window + 1))
    for row in repeated_passages.remove_repeated_passages(docs, window=window, anchor=anchor).collect():
        mine = words[row.doc_id]
        gone = {i + k for i in range(len(mine) - window + 1) if times[tuple(mine[i:i + window])] > 1 for k in range(window)}
        assert (row.n_words, row.n_removed) == (len(mine), len(gone))
        assert row.kept_text == " ".join(w for i, w in enumerate(mine) if i not in gone)
    assert repeated_passages.remove_repeated_passages(nothing).count() == 0


@pytest.mark.parametrize("size", [1, 2])
def test_near_duplicates(docs, texts, nothing, size):
    sets = {}
    for i, text in texts.items():
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[k:k + size]) for k in range(len(words) - size + 1)} or ({tuple(words)} if words else set())
    root = {i: i for i in sets}

    def top(i):
        return i if root[i] == i else top(root[i])

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((top(a), top(b)))
                root[high] = low
    got = {r.doc_id: r for r in near_dups.near_duplicates(docs, shingle_words=size).collect()}
    assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in got.items()} == {
        i: (len(s), top(i), top(i) == i) for i, s in sets.items()}
    assert near_dups.drop_near_duplicates(docs, shingle_words=size).count() == sum(r.kept for r in got.values())
    assert near_dups.near_duplicates(nothing).count() == 0


def test_copies_alike_only_through_their_original_are_one_group(spark):
    # Made-up texts: copies with 3 of 200 words changed, and some with 11, which only the original is like.
    rng = random.Random(4)
    original = [f"w{i}" for i in range(200)]
    rows = []
    for i in range(600):
        words = list(original)
        for k in rng.sample(range(200), rng.choice([3, 3, 3, 11])):
            words[k] = f"new{i}x{k}"
        rows.append((i, " ".join(words), None, "x"))
    rows.append((600, " ".join(original), None, "x"))
    got = near_dups.near_duplicates(spark.createDataFrame(rows, SCHEMA), shingle_words=2)
    assert got.select("component_id").distinct().count() == 1


def test_a_shared_template_hides_no_pair(spark, monkeypatch):
    # Made-up texts: all share 174 of 200 words, a similarity of 0.77; each pair shares 7 more, 0.83.
    template = [f"w{i}" for i in range(174)]
    rows = []
    for i in range(200):
        words = template + [f"pair{i // 2}x{k}" for k in range(7)] + [f"own{i}x{k}" for k in range(19)]
        rows.append((i, " ".join(words), None, "x"))
    # Without any pair from the hubs, the rarest shingles alone must find all.
    hubs = near_dups._candidates
    monkeypatch.setattr(near_dups, "_candidates", lambda *given: hubs(*given).limit(0))
    got = near_dups.near_duplicates(spark.createDataFrame(rows, SCHEMA), shingle_words=1).collect()
    assert {r.doc_id: r.component_id for r in got} == {i: i - i % 2 for i in range(200)}


def test_boilerplate_lines_go_on_their_own_site_only(spark, nothing):
    # Made-up pages: "menu" is on every page of site a and on one page of b.
    pages = [(i, f"menu\nstory {i}\n\nmenu ", "a", "x") for i in range(8)] + [(8, None, "a", "x")]
    pages += [(10 + i, f"tale {i}" + "\nmenu" * (i == 0), "b", "x") for i in range(12)] + [(30, "menu", None, "x")]
    frame = spark.createDataFrame(pages, SCHEMA.replace("source", "site"))
    out = line_dedup.drop_boilerplate(frame, "site", ratio=0.5)
    assert out.columns == frame.columns
    got = {r.doc_id: r.text for r in out.collect()}
    assert got[3] == "story 3\n" and got[8] is None and got[10] == "tale 0\nmenu" and got[30] == "menu"
    assert len(got) == len(pages)
    assert line_dedup.drop_boilerplate(nothing, "source").count() == 0


def test_boilerplate_of_small_sites(spark):
    # Made-up pages: every page of a site has its menu, and two of three share a story.
    sites = {"one": 1, "two": 2, "three": 3, "five": 5}
    pages = [(10 * k + i, f"menu of the site\nstory {min(i, 1)} is shared by some\nown words of page {k} {i}", site, "x")
             for k, (site, n) in enumerate(sites.items()) for i in range(n)]
    out = line_dedup.drop_boilerplate(spark.createDataFrame(pages, SCHEMA), "source").collect()
    text = {r.doc_id: r.text for r in out}
    for doc_id, before, site, _ in pages:
        shared = "menu of the site\n" if sites[site] >= 3 else ""
        if site == "five" and doc_id % 10:
            shared += "story 1 is shared by some\n"
        assert text[doc_id] == before.removeprefix(shared)


def test_lines_of_a_much_copied_text_stay(spark):
    # Made-up pages: a third are exact or near copies of one text, and every page has the same menu.
    copied = [f"line {k} of the text that others copy, word for word" for k in range(20)]
    pages = []
    for i in range(300):
        lines = [f"tale {i} goes on like no other, part {k}" for k in range(5)]
        if i % 3 == 0:
            lines = list(copied)
            if i % 2:
                lines[i % 20] = f"line changed by copy {i}"
        pages.append((i, "\n".join(["menu", *lines]), "a", "x"))
    frame = spark.createDataFrame(pages, SCHEMA)
    got = {r.doc_id: r.text for r in line_dedup.drop_boilerplate(frame, "source").collect()}
    assert got == {i: text.removeprefix("menu\n") for i, text, *_ in pages}
    few = [(i, "\n".join(copied) if i < 4 else f"tale {i}", "a", "x") for i in range(30)]
    got = line_dedup.drop_boilerplate(spark.createDataFrame(few, SCHEMA), "source").collect()
    assert {r.doc_id: r.text for r in got} == {i: text for i, text, *_ in few}


def test_page_text(spark):
    html = "<html><head><title>t</title></head><body><nav>go</nav><p>a &amp; b<br>c</p><script>x<y</script></body></html>"
    row = spark.createDataFrame([(html, "HTTP://me@Ex.org:80/p?q")], "h string, u string").select(
        line_dedup.page_lines(F.col("h")), line_dedup.host_of(F.col("u"))).first()
    assert tuple(row) == ("go\na & b\nc", "ex.org")


def test_mix_reaches_its_targets(spark, nothing):
    rng = random.Random(2)
    rows = [(i, " ".join(["w"] * rng.randint(0, 60)), None if i % 7 == 0 else f"s{i % 5}", "x") for i in range(1500)]
    frame = spark.createDataFrame(rows, SCHEMA)
    plan = mixing.plan_mix(frame).join(frame.select("doc_id", "source"), "doc_id").collect()
    total = sum(r.size for r in plan)
    sources = sorted({r.source for r in plan}, key=lambda s: (s is None, s))
    size = {s: sum(r.size for r in plan if r.source == s) for s in sources}
    target, open_, left = {}, dict(zip(sources, [1, 2, 3, 1, 2, 3])), total
    while open_:
        level = left / sum(open_.values())
        full = [s for s, w in open_.items() if level * w > 3 * size[s]]
        for s in full or list(open_):
            target[s] = 3 * size[s] if full else level * open_[s]
            left -= target[s] if full else 0
            del open_[s]
    for s in sources:
        mine = [r for r in plan if r.source == s]
        assert {r.source_size for r in mine} == {size[s]}
        assert mine[0].target == pytest.approx(target[s])
        assert abs(sum(r.taken for r in mine) - target[s]) <= 60
        assert all(r.taken <= 3 * r.size and r.taken == r.size * len(r.shards) for r in mine)
    again = {r.doc_id: r.taken for r in mixing.plan_mix(frame.repartition(3)).collect()}
    assert again == {r.doc_id: r.taken for r in plan}
    assert mixing.mix(frame).columns == frame.columns
    assert mixing.mix(frame).count() == sum(len(r.shards) for r in plan)
    assert mixing.plan_mix(nothing).count() == 0


def test_toxicity_on_held_out_documents(spark, data_dir, nothing):
    folder = os.path.join(data_dir, "sf0.1")
    rows = queries.toxicity_scores(spark, folder).where("held_out").join(
        spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").join(
        spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang"), "doc_id").collect()
    for lang in ("de", "en", "es", "fr"):
        clean, toxic = ([r.predicted for r in rows if (r.lang, r.toxic) == (lang, y)] for y in (0, 1))
        assert sum(clean) <= 0.02 * len(clean), lang
        assert sum(toxic) >= 0.75 * len(toxic) > 0, lang
    unlabelled = toxicity.fit_toxicity(nothing, spark.createDataFrame([], "doc_id long, toxic int"))
    assert toxicity.drop_toxic(nothing, unlabelled).columns == nothing.columns


def test_toxicity_compresses_every_window(monkeypatch):
    seen = []
    monkeypatch.setattr(toxicity, "_Lengths", lambda content: lambda window: seen.append(window) or len(window))
    words = [*(f"word{'abcdefghij'[i % 10]}" for i in range(50)), "grumblefish"]  # the marking word is made up
    model = toxicity.ToxicityModel(b" ", b" grumblefish", frozenset({"grumblefish "}), (0.0, 0.0, 0.0, 0.0))
    toxicity._savings([" ".join(words)], model)
    assert len(seen) == 2 * 7 and b" ".join(w.strip() for w in seen[::2]).decode().split() == words
