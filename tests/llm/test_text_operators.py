"""Each text operator against a brute-force version or an exact round trip, on small rows built here."""

from __future__ import annotations

import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from upkeep.llm import decontamination, language, packing, simhash, suffix_tree, surrogates, token_counts, toxicity, url_rules, vantage

random.seed(5)
COMMON = "the of and to in is that for with as on are this be from".split()
WORDS = COMMON * 20 + ["".join(random.choices(["ba", "ko", "ri", "tu", "ne"], k=3)) for _ in range(200)]
LONG = " ".join(random.choices(WORDS, k=30_000))
#: Made-up texts: odd white space, symbols, other scripts, special strings, copies, one very long text.
TEXTS = [
    None, "", " \n\t ", "one", "One TWO three", "one two three", "a  b   c \n\n d\n  e ", "x y 　z ", "Ärger, ÑANDÚ! 日本語 text 123 don't",
    "ends here<|endoftext|> and goes on", "😀 😀😀  !?", LONG, *[" ".join(random.choices(WORDS, k=random.randint(5, 200))) for _ in range(60)],
]
ROWS = [(i, t, "clash", 7) for i, t in enumerate(TEXTS)] + [(3, "one", "clash", 7), (None, "no id here", None, None)]
TEXT_OF = {i: t or "" for i, t, *_ in ROWS}
VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, "doc_id bigint, text string, score string, n_words int").repartition(3)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.where("false")


def tokens(text: str) -> list[int]:
    from tokenizers import Tokenizer

    return Tokenizer.from_file(VOCABULARY).encode(text, add_special_tokens=False).ids


def test_token_counts_equal_the_library(spark, docs, empty):
    rows = token_counts.count_tokens(spark, docs, VOCABULARY).collect()
    assert len(rows) == len(ROWS)
    assert all((r.n_bytes, r.n_tokens) == (len(TEXT_OF[r.doc_id].encode()), len(tokens(TEXT_OF[r.doc_id]))) for r in rows)
    assert token_counts.count_tokens(spark, empty, VOCABULARY).count() == 0


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "piece_bpe_32k.model"])
def test_other_vocabularies_are_counted_by_their_library(spark, docs, name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    if name.endswith(".model"):
        from sentencepiece import SentencePieceProcessor

        count = lambda t, m=SentencePieceProcessor(model_file=path): len(m.encode(t))
    else:
        from tokenizers import Tokenizer

        count = lambda t, m=Tokenizer.from_file(path): len(m.encode(t, add_special_tokens=False))
    assert all(r.n_tokens == (count(TEXT_OF[r.doc_id]) if TEXT_OF[r.doc_id] else 0) for r in token_counts.count_tokens(spark, docs, path).collect())


def test_packed_pieces_give_the_texts_back(spark, docs, empty):
    rows = packing.pack_texts(spark, docs.where("doc_id is not null").dropDuplicates(["doc_id"]), VOCABULARY, length=64).collect()
    pieces = {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        assert r.start == sum(map(len, pieces.setdefault(r.doc_id, [])))
        pieces[r.doc_id].append(np.frombuffer(r.ids, "<u4").tolist())
    assert {i: sum(p, []) for i, p in pieces.items()} == {i: [*tokens(t), 1] for i, t in TEXT_OF.items() if i is not None}
    ends = Counter()
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends[r.sequence_id]
        ends[r.sequence_id] += r.length
    assert sorted(ends) == list(range(len(ends))) and all(ends[s] == 64 for s in range(len(ends) - 1))
    assert packing.pack_texts(spark, empty, VOCABULARY).count() == 0


def test_near_duplicates_equal_all_pairs(spark, docs, empty):
    # Variants of one text, so that there are links of every kind.
    base = TEXTS[20].split() * 4
    rows = [(100 + i, " ".join([*base[:i], "changed", *base[i + 1 :]])) for i in range(0, 80, 2)]
    every = docs.select("doc_id", "text").where("doc_id is not null").union(spark.createDataFrame(rows, "doc_id bigint, text string"))
    found = {r.doc_id: r for r in simhash.near_duplicates(spark, every).collect()}
    texts = {i: t for i, t in TEXT_OF.items() if i is not None} | dict(rows)
    prints = {i: simhash.fingerprint(t.encode(), 3) & (1 << 64) - 1 for i, t in texts.items()}
    assert {i: r.fingerprint for i, r in found.items()} == {i: f"{p:016x}" for i, p in prints.items()}
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 2 and group[b] < group[a]:
                    group[a], changed = group[b], True
    assert {i: r.component_id for i, r in found.items()} == group
    assert len({g for i, g in group.items() if i >= 100}) < 40
    assert simhash.near_duplicates(spark, empty).count() == 0


def test_fingerprint_bits_follow_the_majority():
    import xxhash

    words = "a b c d a b c".split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]), 42) for i in range(5)]
    expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > 5)
    assert simhash.fingerprint(b"A b\tc d a  b c", 3) & (1 << 64) - 1 == expected
    assert simhash.fingerprint(b" \n", 3) == 0


def test_passages_equal_a_search_at_every_word(spark, docs, empty, monkeypatch):
    passage = TEXTS[30].split()
    items = [("b", " ".join(passage[:15])), ("a", TEXTS[31]), ("short", "one two"), ("none", "!?"), (None, TEXTS[32]), ("b", TEXTS[33]), ("void", None), ("long", " ".join(LONG.split()[9_000:9_040]))]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    windows = {}
    for name, text in items:
        words = split(text)
        for i in range(max(1, len(words) - 12) if words else 0):
            windows.setdefault(tuple(words[i : i + 13]), set()).add(name)

    def expected(text):
        words, hit, names = split(text), set(), set()
        for n in {len(w) for w in windows}:
            for i in range(len(words) - n + 1):
                if owners := windows.get(tuple(words[i : i + n])):
                    hit.update(range(i, i + n))
                    names |= owners - {None}
        return len(words), len(hit), sorted(names)

    want = {i: expected(t) for i, t in TEXT_OF.items()}
    assert want[11][1] >= 40
    for at_once in (5_000, 3):  # the second needs several passes
        monkeypatch.setattr(decontamination, "ITEMS_AT_ONCE", at_once)
        found = decontamination.find_passages(spark, docs, benchmark)
        assert found.columns == [*docs.columns, "passages"]
        assert {r.doc_id: tuple(r.passages) for r in found.collect()} == want
    assert decontamination.find_passages(spark, docs, benchmark.where("false")).where("passages.n_hit > 0").count() == 0
    assert decontamination.find_passages(spark, empty, benchmark).count() == 0


def test_nearest_vectors_equal_all_pairs(spark):
    rng = np.random.default_rng(1)
    matrix = rng.standard_normal((300, 8)).astype(np.float32)
    matrix[100:200] = matrix[0]  # many equal vectors
    rows = [(i, v.tolist()) for i, v in enumerate(matrix)] + [(900, None), (901, [0.0] * 8), (902, [None, *[1.0] * 7]), (903, [math.nan] * 8), (904, [math.inf] * 8), (905, []), (906, [1.0, 2.0])]
    vectors = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    found = {}
    for r in vantage.nearest_vectors(spark, vectors, F.col("vec_id") % 10 == 0).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    wide = matrix.astype(float)
    norms = np.sqrt((wide * wide).sum(1))
    for q in range(0, 300, 10):
        scores = (wide * wide[q]).sum(1) / (norms * norms[q])
        scores[q] = -2
        assert found.pop(q) == np.lexsort((np.arange(300), -scores))[:5].tolist()
    assert not found
    assert vantage.nearest_vectors(spark, vectors.where("false"), F.lit(True)).count() == 0


def test_relaxed_search_visits_less_and_still_finds_most():
    rng = np.random.default_rng(2)
    points = rng.standard_normal((4_000, 6))
    points /= np.linalg.norm(points, axis=1)[:, None]
    tree = vantage.VantageTree(points)
    exact, relaxed = (tree.search(points[:200], 5, relax)[0] for relax in (1.0, 0.6))
    assert np.mean([len(set(a) & set(b)) / 5 for a, b in zip(exact.tolist(), relaxed.tolist())]) >= 0.9


def test_language_model_counts_and_probabilities(spark, docs, empty):
    held_out = F.coalesce(F.col("doc_id") % 5 == 0, F.lit(True))
    rows = suffix_tree.score_texts(spark, docs, held_out).collect()
    split = lambda t: [*t.encode().lower().split(), b"\n"]
    learned = Counter(w for i, t, *_ in ROWS if i is not None and i % 5 for w in split(t or ""))
    n, v = sum(learned.values()), len(learned)
    assert len(rows) == len(ROWS)
    for r in rows:
        words = split(TEXT_OF[r.doc_id])
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(w in learned for w in words), n)
        assert r.base_score == pytest.approx(sum(math.log10((learned[w] + 0.1) / (n + 0.1 * (v + 1))) for w in words))
        assert r.score <= 0
    assert suffix_tree.score_texts(spark, empty, F.lit(False)).count() == 0
    assert {r.score for r in suffix_tree.score_texts(spark, docs, F.lit(True)).collect()} == {0.0}


def next_word_model(texts: list[list[str]], discount: float):
    """A plain suffix tree over lists of words: the probability of a word after others, and the contexts kept."""
    seen = [Counter(tuple(t[i : i + k]) for t in texts for i in range(len(t) - k + 1)) for k in range(suffix_tree.DEPTH + 2)]
    n = sum(seen[1].values())
    nexts = {}
    for k in range(2, suffix_tree.DEPTH + 2):
        for run, m in seen[k].items():
            if m >= suffix_tree.NEXT_SEEN:
                nexts.setdefault(run[:-1], {})[run[-1]] = m
    kept = {}

    def p(context, word):
        while context and context not in kept:
            context = context[1:]
        if not context:
            return (seen[1][(word,)] - discount) / n
        follow, left, total = kept[context]
        return left * p(context[1:], word) + (follow[word] / total if word in follow else 0)

    for context in sorted(nexts, key=len):
        follow, often = nexts[context], seen[len(context)][context]
        if often < suffix_tree.CONTEXT_SEEN:
            continue
        total = often + len(follow)
        left = (total - sum(follow.values())) / total
        before = {w: p(context[1:], w) for w in follow}
        after = {w: left * q + follow[w] / total for w, q in before.items()}
        gain = sum(after[w] * math.log(after[w] / before[w]) for w in follow) + left * math.log(left) * max(0, 1 - sum(before.values()))
        if often * gain >= suffix_tree.GAIN * len(follow):
            kept[context] = follow, left, total
    return p, kept


@pytest.mark.parametrize("frequent_runs", [suffix_tree.FREQUENT_RUNS, 300])
def test_suffix_tree_equals_a_plain_one_over_the_whole_vocabulary(spark, monkeypatch, frequent_runs):
    monkeypatch.setattr(suffix_tree, "FREQUENT_RUNS", frequent_runs)
    # 1,500 words that tell the next one, all about equally frequent, and pairs of words that tell a third.
    rng = random.Random(0)
    texts = []
    for _ in range(400):
        words = []
        for _ in range(110):
            i = rng.randrange(1_500)
            words += [f"left{i}", f"right{i}"] if rng.random() < 0.95 else [f"left{i}"]
        for _ in range(15):
            a, b = rng.choice("xyz"), rng.choice("uvw")
            words += [a, b, a + b, rng.choice(COMMON)]
        texts.append(words)
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id bigint, text string").repartition(3)
    learned = [[*t, "\n"] for i, t in enumerate(texts) if i % 10]
    counts = Counter(Counter(w for t in learned for w in t).values())
    p, kept = next_word_model(learned, counts[1] / (counts[1] + 2 * counts[2]) if counts[1] and counts[2] else 0.5)
    assert sum(c[0].startswith("left") for c in kept) > 1_100 and ("x", "u") in kept
    vocabulary = {w for t in learned for w in t}
    for context in [("left7",), ("x",), ("x", "u")]:
        assert sum(p(context, w) for w in vocabulary) == pytest.approx(1, abs=0.02)
    found = {r.doc_id: r.score for r in suffix_tree.score_texts(spark, docs, F.col("doc_id") % 10 == 0).collect()}
    for i, words in enumerate(texts):
        words = [*words, "\n"]
        assert found[i] == pytest.approx(sum(math.log10(p(tuple(words[max(0, j - suffix_tree.DEPTH) : j]), w)) for j, w in enumerate(words)), rel=1e-6)


def test_language_model_is_the_same_in_many_parts_and_with_rare_words(spark, docs, monkeypatch):
    scored = lambda: sorted(tuple(r) for r in suffix_tree.score_texts(spark, docs, F.coalesce(F.col("doc_id") % 5 == 0, F.lit(True))).fillna(-1, "doc_id").collect())
    expected = scored()
    least = suffix_tree._least_frequent
    monkeypatch.setattr(suffix_tree, "PART_TOKENS", 5_000)
    monkeypatch.setattr(suffix_tree, "SPREAD_SEEN", 500)
    # Only a few words and runs are broadcast; all others are looked up in their parts.
    monkeypatch.setattr(suffix_tree, "_least_frequent", lambda rows, count, most: least(rows, count, 10))
    found = scored()
    assert [r[:5] for r in found] == [r[:5] for r in expected]
    assert np.array([r[5:] for r in found]) == pytest.approx(np.array([r[5:] for r in expected]), rel=1e-9)


def test_runs_travel_packed(spark):
    rng = np.random.default_rng(0)
    codes = rng.zipf(1.3, 20_000).clip(max=suffix_tree.RARE).astype("<i4")
    packed = suffix_tree._packed(codes)
    assert len(packed) < codes.nbytes / 2 and (suffix_tree._unpacked(packed, "<i4") == codes).all()
    assert len(suffix_tree._unpacked(suffix_tree._packed(codes[:0]), "<i4")) == 0
    keys = rng.integers(-(1 << 63), (1 << 63) - 1, 5_000)
    marks = suffix_tree._marks(spark.createDataFrame([(int(k),) for k in keys], "key bigint").repartition(3))
    assert (marks == suffix_tree._add_marks(suffix_tree._no_marks(), keys)).all() and suffix_tree._marked(marks, keys).all()


def test_toxicity_is_learned_and_calibrated(spark):
    # Made-up texts; "grumpf..." stands for an insult that no list holds.
    rng = random.Random(3)
    rows = []
    for i in range(900):
        words = rng.choices(WORDS, k=60)
        toxic = i % 3 == 0
        if toxic:
            words[rng.randrange(60)] = rng.choice(["idiot", "grumpfal", "grumpfen", "grumpfor"])
        rows.append((i, " ".join(words), int(toxic)))
    rows += [(1000, None, None), (1001, "", 0), (1002, LONG, 0)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    model = toxicity.train(spark, docs, docs.where("doc_id % 4 <> 0").select("doc_id", "toxic"))
    found = {r.doc_id: r for r in toxicity.score_toxicity(spark, docs, model).collect()}
    held = [(found[i].predicted, y) for i, _, y in rows if i % 4 == 0 and y is not None]
    assert np.mean([p == y for p, y in held]) > 0.95 and all(0 <= r.score <= 1 for r in found.values())
    assert found[1000].score == found[1001].score < 0.5
    assert toxicity.train(spark, docs, docs.where("false").select("doc_id", "toxic")).trees is None


def test_languages_are_told_apart_on_held_out_texts(spark):
    rng = random.Random(4)
    words = {"en": COMMON, "de": "der die und nicht auch für über schön ist ein".split(), "fr": "le la les été où une dans être est vous".split()}
    rows = [(i, " ".join(rng.choices(words[k], k=rng.randint(8, 300))), k) for i, k in enumerate(list(words) * 60)]
    rows += [(1000, None, "en"), (1001, "123 !?", "en"), (1002, "", None), (1003, "der und die auch nicht über", None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    found = {r.doc_id: r.language for r in language.identify_languages(spark, docs, F.col("doc_id") % 4 != 2).collect()}
    assert np.mean([found[i].lang_pred == k for i, _, k in rows[:180] if i % 4 == 2]) > 0.95
    assert [found[i].lang_pred for i in (1000, 1001, 1002, 1003)] == ["und", "und", "und", "de"]
    assert {r.language.lang_pred for r in language.identify_languages(spark, docs, F.lit(False)).collect()} == {"und"}


def test_pipeline_keeps_clean_texts_without_any_label(spark):
    docs = spark.createDataFrame([(1, "a clean text", None), (2, None, None), (3, "12 !?", "en"), (4, "", None)], "doc_id bigint, text string, lang string")
    kept = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert kept.columns == docs.columns and [r.doc_id for r in kept.collect()] == [1]


def test_urls_get_the_longest_rule_else_the_patterns(spark):
    rules = [("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/")]
    cases = {
        "http://A.Example.NET/en/x?y": ("example.net/en/", "allow"), "http://example.net/fr/": ("net/", "block"), "http://badexample.net": (None, "allow"),
        "https://m.example.com/de/1#x": ("example.com/de/", "block"), "https://m.example.com/de": (None, "allow"), "https://x.org/fr/": ("org/fr/", "allow"),
        "https://www.cheap-pills.example.com/fr/1": (None, "block"), "https://cheap-pills.x.org/fr/1": ("org/fr/", "allow"), "no url": (None, "allow"), None: (None, "allow"), "": (None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate([*cases, "no url"])], "page_id bigint, url string, rule string")
    found = url_rules.judge_urls(spark, pages, rules).orderBy("page_id").collect()
    assert [(r.rule, r.verdict) for r in found] == [*cases.values(), (None, "allow")]
    assert (found[0].host, found[0].path, found[9].host, found[9].path) == ("a.example.net", "/en/x", "", "")
    assert url_rules.judge_urls(spark, pages.where("false"), rules).count() == 0


def test_junk_is_blocked_in_any_word_order(spark):
    junk = [
        "m.casino-win.example.com/", "win-casino.example.com/", "bestcasino365.example.com", "free-bets.example.com/en/1", "ads-track.example.com", "adult-x.example.com", "pills-cheap.example.com",
        "spam-farm.example.com", "x.example.com/buy-viagra.html", "x.example.com/Ads/1.gif", "x.example.com/poker_online", "track-click.example.com",
    ]
    clean = ["specialist.example.com/", "essex.example.com/", "alphabets.example.com/", "adult-education.example.com/", "roads.example.com/loads/1", "news.example.com/casino-fire", "x.example.com/race-track", "m.example.com/?x=casino"]
    pages = spark.createDataFrame([(i, f"http://{u}") for i, u in enumerate(junk + clean)], "page_id bigint, url string")
    found = [r.verdict for r in url_rules.judge_urls(spark, pages, []).orderBy("page_id").collect()]
    assert found == ["block"] * len(junk) + ["allow"] * len(clean)


def test_indexed_patterns_find_what_testing_all_of_them_finds(spark):
    words = sorted({w for _, needed in url_rules.PATTERNS for w in needed} | {"ad", "best", "buy", "links", "a1", "Education", "Ünder", "news"})
    chance = random.Random(4)
    urls = ["http://" + "".join(chance.choice(words) + chance.choice(["", "s", "-", "_", ".", "/", "7"]) for _ in range(chance.randint(1, 4))) for _ in range(2_000)]
    pages = spark.createDataFrame(list(enumerate([*urls, "http://" + "a" * 200_000 + "casino"])), "page_id bigint, url string")
    indexed, tested = (url_rules.judge_urls(spark, pages, [], patterns).select("page_id", "verdict").collect() for patterns in (url_rules.PATTERNS, [(p, []) for p, _ in url_rules.PATTERNS]))
    assert sorted(indexed) == sorted(tested) and {r.verdict for r in tested} == {"allow", "block"}


def test_only_fetched_patterns_are_tested(spark):
    # The expression fits every URL, but is tested only where its word stands.
    pages = spark.createDataFrame([(1, "http://xcasinox.com"), (2, "http://cas.ino.com")], "page_id bigint, url string")
    assert {r.page_id: r.verdict for r in url_rules.judge_urls(spark, pages, [], [("", ["casino"])]).collect()}[1] == "block"
    none = url_rules.judge_urls(spark, pages, [], [("", ["poker"])])
    assert [r.verdict for r in none.collect()] == ["allow", "allow"]
    with pytest.raises(ValueError):
        url_rules.judge_urls(spark, pages, [], [("", ["ad"])])


def test_surrogates_keep_form_identity_and_distinctness(spark):
    # Made-up personal data.
    texts = [
        "Write to ann.lee7@mail.example.com or +1 (988) 555-2485, again ANN.LEE7@MAIL.EXAMPLE.COM and 988-555-2485.",
        "Card 4539 1488 0343 6467, not 4539148803436468; from 10.20.30.40!", "Frau Anna Weber met Mr. Bob Stone and Mr Bob Stone", "Господин Иван Петров", "plain", "", None,
    ]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate([*texts, texts[0]])], "doc_id bigint, text string, mention string")
    found = surrogates.replace_personal_data(spark, docs, "key", count="n")
    assert found.columns == [*docs.columns, "n"]
    new = [r.text for r in found.orderBy("doc_id").collect()]
    first = re.fullmatch(r"Write to (\S+@\S+\.example\.com) or \+1 \((\d{3})\) (\d{3})-(\d{4}), again (\S+) and (\d{3})-(\d{3})-(\d{4})\.", new[0])
    assert first and first[1].upper() == first[5] and first.groups()[1:4] == first.groups()[5:] and "ann.lee" not in new[0]
    card = re.match(r"Card (4\d{3} \d{4} \d{4} \d{4}), not 4539148803436468; from (\S+)!", new[1])
    digits = [int(c) for c in card[1].replace(" ", "")][::-1]
    assert sum(digits[::2]) % 10 == -sum(2 * d - 9 * (d > 4) for d in digits[1::2]) % 10 and card[2] != "10.20.30.40"
    names = re.fullmatch(r"Frau (\w+) (\w+) met Mr\. (\w+ \w+) and Mr (\w+ \w+)", new[2])
    assert names[3] == names[4] and names[1] in surrogates.GIVEN["latin"]["f"] and names[3].split()[0] in surrogates.GIVEN["latin"]["m"]
    assert re.fullmatch(r"Господин [а-яА-Я]+ [а-яА-Я]+", new[3]) and new[4:7] == texts[4:7] and new[7] == new[0]
    many = spark.range(3_000).selectExpr("id as doc_id", "concat('Mr Q', translate(string(id), '0123456789', 'abcdefghij')) as text")
    assert surrogates.replace_personal_data(spark, many, "key").select("text").distinct().count() == 3_000


def test_people_keep_different_family_names_and_long_secrets_go(spark):
    # Made-up people, address and key.
    name = "translate(string(id), '0123456789', 'abcdefghij')"
    many = spark.range(20_000).selectExpr("id as doc_id", f"concat('Mr Bob Q', {name}, ' and Mr Q', {name}) as text")
    new = surrogates.replace_personal_data(spark, many, "key").selectExpr("split(text, ' ') as w").selectExpr("w[2] as family", "w[5] as alone").distinct().collect()
    assert len({r.family for r in new}) == 20_000 and all(r.family == r.alone for r in new)
    docs = spark.createDataFrame([(1, "to " + "a1" * 90 + "@mail.example.com now"), (2, "key " + "0f" * 150 + " end")], "doc_id bigint, text string")
    mail, key = (r.text for r in surrogates.replace_personal_data(spark, docs, "key").orderBy("doc_id").collect())
    assert "a1a1" not in mail and re.fullmatch(r"to \S+@\S+ now", mail)
    assert re.fullmatch("key [0-9a-f]{300} end", key) and "0f0f0f" not in key


def test_names_are_replaced_wherever_their_text_repeats_them(spark):
    # Made-up people.
    texts = ["Mr Bob Stone called. Bob Stone said that Mr Stone's car is Stone red, not Stonewall.", "Mrs Stone and Mr Bob Stone", "Bob Stone without a title"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    new = [r.text for r in surrogates.replace_personal_data(spark, docs, "key").orderBy("doc_id").collect()]
    found = re.fullmatch(r"Mr (\w+) (\w+) called\. (\w+) (\w+) said that Mr (\w+)'s car is (\w+) red, not Stonewall\.", new[0])
    assert found and found[1] == found[3] != "Bob" and {found[2]} == {found[i] for i in (4, 5, 6)} != {"Stone"}
    other = re.fullmatch(r"Mrs (\w+) and Mr (\w+ \w+)", new[1])
    assert other[2] == f"{found[1]} {found[2]}" and other[1] not in (found[2], "Stone") and new[2] == texts[2]


def test_thousands_of_names_in_one_text(spark):
    # Made-up people: each comes after a title once, and by family name alone once.
    name = "initcap(translate(string(id), '0123456789', 'abcdefghij'))"
    people = spark.range(1_000, 4_000).selectExpr(f"concat('Ms Eve Q', {name}) as titled", f"concat('Q', {name}) as alone")
    docs = people.selectExpr("1L as doc_id", "titled", "alone").groupBy("doc_id").agg(F.expr("array_join(collect_list(titled || ' saw ' || alone), '. ') as text"))
    new = surrogates.replace_personal_data(spark, docs, "key").first()["text"].split(". ")
    pairs = [re.fullmatch(r"Ms \w+ (\w+) saw (\w+)", sentence) for sentence in new]
    assert all(p and p[1] == p[2] for p in pairs) and len({p[1] for p in pairs}) == 3_000


def test_checksum_of_ids(spark):
    ids = np.array([1, 50_000], "<u4").tobytes()
    assert spark.createDataFrame([(bytearray(ids),)], "ids binary").select(F.crc32("ids")).first()[0] == zlib.crc32(ids)


def test_nearest_vectors_with_repeated_rows_and_many_ties(spark, monkeypatch):
    monkeypatch.setattr(vantage, "LEAF", 8)
    rng = np.random.default_rng(11)
    # Multiples by powers of two have exactly the same cosine to everything.
    base = rng.normal(size=16)
    rows = [(i, (base * 2.0 ** (i % 40 - 20)).tolist()) for i in range(1, 101)] + [(i, rng.normal(size=16).tolist()) for i in range(101, 300)]
    every = rows * 3
    rng.shuffle(every)
    vectors = spark.createDataFrame([(int(i), [float(x) for x in v]) for i, v in every], "vec_id bigint, embedding array<double>").withColumn("rank", F.lit("clash"))
    found: dict[int, list] = {}
    for r in vantage.nearest_vectors(spark, vectors, F.col("vec_id") % 10 == 0).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    matrix = np.array([v for _, v in rows])
    norms = np.sqrt((matrix * matrix).sum(1))
    for query in range(10, 300, 10):
        scores = (matrix * matrix[query - 1]).sum(1) / (norms * norms[query - 1])
        want = sorted((-s, i) for s, (i, _) in zip(scores.tolist(), rows) if i != query)[:5]
        assert found[query] == [i for _, i in want], query


def test_a_language_is_learned_from_many_copies_of_one_text(spark):
    rows = [(i, "der die und nicht auch für über schön ist ein", "de") for i in range(300)] + [(i, f"the of and to in is that {i}", "en") for i in range(300, 330)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string").withColumn("predicted", F.lit("clash"))
    assert language.train(docs, F.lit(True)).languages == ["de", "en"]
    only = docs.where("lang = 'de'")
    assert {r.language.lang_pred for r in language.identify_languages(spark, only, F.lit(True)).collect()} == {"de"}
    assert language.identify_languages(spark, docs.where("false"), F.lit(True)).count() == 0
