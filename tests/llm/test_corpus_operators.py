"""Source mixing, token alignment and ranked search against plain Python versions, on small rows built here."""

from __future__ import annotations

import itertools
import math
import os
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from upkeep.llm import alignment, mixing, ranked_search

FOLDER = os.environ["TOKENIZER_DIR"]
BYTE_VOCABULARY, PIECE_VOCABULARY = (os.path.join(FOLDER, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))

#: Made-up texts: odd white space, symbols, other scripts, special strings, runs without a common token end, copies.
CHOICE = random.Random(7)
WORDS = "the of and to in is that for with Straße naïve 日本 don't 2024 x1 Kilo-watt unbelievably".split()
TEXTS = [
    None, "", " ", " \n\t ", "one", "One TWO three", "  two  leading", "trailing  ", "a  b   c \n\n d\n  e ", "x y 　z ", "half▁width", "\x00 nul",
    "ends here<|endoftext|> and goes on</s> again<unk>", "😀 😀😀  !?", "a" * 3_001, "=" * 999, " ".join(CHOICE.choices(WORDS, k=20_000)),
    *[" ".join(CHOICE.choices(WORDS, k=CHOICE.randint(1, 80))) for _ in range(150)],
]
SOURCES = [None, "", "a", "b", "z", "ü", "日"]
ROWS = [(i, t, "a" if i % 3 == 0 else SOURCES[i % len(SOURCES)], 7) for i, t in enumerate(TEXTS)]
ROWS += [ROWS[5], ROWS[30], (None, "no id here", None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    # The extra columns bear names that the operators use themselves.
    return spark.createDataFrame(ROWS, "doc_id bigint, text string, source string, row int").withColumn("size", F.lit("clash")).repartition(3)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.where("false")


# --- mixing ----------------------------------------------------------------------

def plain_targets(sizes: dict, weights: tuple[int, ...], share: float, most: int) -> dict:
    """Share by weight, again and again, what capped sources cannot take."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target, left, free = dict.fromkeys(order, 0.0), share * sum(sizes.values()), set(order)
    while left > 1e-9 and free:
        total = sum(weight[s] for s in free)
        given = {s: min(left * weight[s] / total, most * sizes[s] - target[s]) for s in free}
        for s, words in given.items():
            target[s] += words
        left -= sum(given.values())
        free = {s for s in free if target[s] < most * sizes[s] - 1e-9}
    return target


def size_of(text: str | None) -> int:
    return len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def test_each_source_comes_near_its_target_and_no_document_is_taken_too_often(spark, docs):
    rows = mixing.taken_words(mixing.mix_sources(spark, docs, (5, 2, 1), 1.5)).collect()
    source = {i: s for i, _, s, _ in ROWS}
    sizes = Counter()
    for _, text, name, _ in ROWS:
        sizes[name] += size_of(text)
    want = plain_targets(sizes, (5, 2, 1), 1.5, 2)
    assert Counter((r.doc_id, r.size) for r in rows) == Counter((i, size_of(t)) for i, t, *_ in ROWS)
    taken = Counter()
    for r in rows:
        assert (r.source_size, r.target) == (sizes[source[r.doc_id]], pytest.approx(want[source[r.doc_id]]))
        assert 0 <= r.taken <= 2 * r.size
        taken[source[r.doc_id]] += r.taken
    assert all(abs(taken[s] - want[s]) < 1 for s in want)


def test_the_mix_deals_sources_evenly_and_cuts_texts_without_gaps(spark, docs):
    mix = mixing.mix_sources(spark, docs, (5, 2, 1), 1.5)
    number = {r.row: r.number for r in mix.documents.collect()}
    targets = {r.number: r.words for r in mix.sources.collect()}
    pieces = mix.pieces.collect()
    total = sum(p.length for p in pieces)
    first_half, last = Counter(), max(p.slot for p in pieces if p.slot < mixing.LEAST_SLOTS)
    for p in pieces:
        if p.slot <= last / 2:
            first_half[number[p.row]] += p.length
    for source, words in targets.items():
        assert first_half[source] / total == pytest.approx(words / total / 2, abs=0.01)
    covered = Counter()
    for p in pieces:
        covered.update((p.row, w) for w in range(p.start, p.start + p.length))
    assert max(covered.values()) == 2 and min(covered.values()) == 1


def test_mixing_repeats_itself_and_takes_empty_tables(spark, docs, empty):
    runs = [sorted(map(str, mixing.taken_words(mixing.mix_sources(spark, d, (5, 2, 1), 1.5)).collect())) for d in (docs, docs.repartition(5))]
    assert runs[0] == runs[1]
    assert mixing.taken_words(mixing.mix_sources(spark, empty, (5, 2, 1), 1.5)).count() == 0
    wordless = mixing.taken_words(mixing.mix_sources(spark, docs.where("doc_id < 4"), (5, 2, 1), 1.5))
    assert [r.taken for r in wordless.collect()] == [0] * 4


# --- alignment ---------------------------------------------------------------------

def plain_alignment(text: str | None) -> list[tuple[list[int], list[int]]]:
    """Groups between the places where tokens of both libraries end together."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    from upkeep.llm.encoding import _byte_alphabet

    if not text:
        return []
    a_model, b_model = Tokenizer.from_file(BYTE_VOCABULARY), SentencePieceProcessor(model_file=PIECE_VOCABULARY)
    a_model.encode_special_tokens = True
    alphabet = _byte_alphabet()
    sides = []
    for ids, token in (
        (a_model.encode(" " + text, add_special_tokens=False).ids, lambda i: bytes(alphabet[c] for c in a_model.id_to_token(i))),
        (b_model.encode(text), lambda i: bytes([int(b_model.id_to_piece(i)[3:5], 16)]) if b_model.is_byte(i) else b_model.id_to_piece(i).replace("▁", " ").encode()),
    ):
        tokens = [token(i) for i in ids]
        if b"".join(tokens) != (" " + text).encode():
            return []
        sides.append((ids, list(itertools.accumulate(map(len, tokens)))))
    (a, a_ends), (b, b_ends) = sides
    groups, i, j = [], 0, 0
    for end in sorted(set(a_ends) & set(b_ends)):
        i_end, j_end = a_ends.index(end, i) + 1, b_ends.index(end, j) + 1
        groups.append((a[i:i_end], b[j:j_end]))
        i, j = i_end, j_end
    return groups


@pytest.mark.parametrize("broadcast_pairs", [1 << 18, 40])
def test_alignment_equals_common_token_ends(spark, docs, monkeypatch, broadcast_pairs):
    monkeypatch.setattr(alignment, "BROADCAST_PAIRS", broadcast_pairs)
    monkeypatch.setattr(alignment, "AT_ONCE", 5_000)
    aligned = alignment.align_texts(spark, docs, BYTE_VOCABULARY, PIECE_VOCABULARY)
    strength = {r.row: r for r in alignment.link_strength(spark, aligned, PIECE_VOCABULARY).collect()}
    plain = {text: plain_alignment(text) for _, text, *_ in ROWS}
    links = {text: [pair for a, b in groups for pair in itertools.product(a, b)] for text, groups in plain.items()}
    held_by, most = Counter(), Counter()
    for _, text, *_ in ROWS:
        held_by.update(set(links[text]))
    for (a, _), n in held_by.items():
        most[a] = max(most[a], n)
    text_of = {i: t for i, t, *_ in ROWS}
    rows = aligned.collect()
    assert len(rows) == len(ROWS)
    for r in rows:
        text = text_of[r.doc_id]
        groups = plain[text]
        assert r.groups == ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        assert (r.n_a, r.n_b, r.n_groups, r.n_links) == (sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), len(links[text]))
        got = strength.get(r.row)
        want = (sum(held_by[x] == most[x[0]] for x in links[text]), sum(held_by[x] for x in links[text]))
        assert ((got.n_best, got.count_sum) if got else (0, 0)) == want


def test_alignment_of_no_texts(spark, empty):
    aligned = alignment.align_texts(spark, empty, BYTE_VOCABULARY, PIECE_VOCABULARY)
    assert aligned.count() == 0 and alignment.link_strength(spark, aligned, PIECE_VOCABULARY).count() == 0


# --- ranked search --------------------------------------------------------------------

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
ITEMS = [(1, "the unbelievably NAÏVE x1"), (2, "日本 2024"), (3, "nobody knows this"), (4, None), (5, " "), (1, "kilo"), (2, "日本 2024"), (None, "one of three")]


def terms(text: str | None) -> list[str]:
    return TERM.findall(re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))


def plain_search(rows: list[tuple], query: set[str], k: int) -> list[tuple]:
    counts = [(i, Counter(terms(t))) for i, t, *_ in rows]
    n_docs, total = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    scored = []
    for doc, found in counts:
        norm = 10 + 90 * found.total() * n_docs // total if total else 0
        score = 0
        for term in query & set(found):
            weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * sum(term in c for _, c in counts) + 1)))
            score += weight * (10**9 * found[term] // (1000 * found[term] + 8 * norm))
        if score:
            scored.append((-score, doc is None, doc))
    return [(rank, doc, -score) for rank, (score, _, doc) in enumerate(sorted(scored)[:k], 1)]


@pytest.mark.parametrize("short, at_once, postings, item_bytes", [(64, 64, 1 << 20, 1 << 24), (1, 1, 1 << 20, 1 << 24), (2, 3, 50, 30)])
def test_ranked_search_equals_scoring_every_document(spark, docs, monkeypatch, short, at_once, postings, item_bytes):
    for name, value in (("SHORT", short), ("AT_ONCE", at_once), ("BLOCK_POSTINGS", postings), ("ITEM_BYTES", item_bytes)):
        monkeypatch.setattr(ranked_search, name, value)
    items = spark.createDataFrame(ITEMS, "item_id bigint, text string").withColumn("rank", F.lit("clash"))
    found: dict = {}
    for r in ranked_search.rank_documents(spark, docs, items, k=7).collect():
        found.setdefault(r.item_id, []).append((r.rank, r.doc_id, r.score))
    for item in {i for i, _ in ITEMS}:
        query = {t for i, text in ITEMS if i == item for t in terms(text)}
        assert sorted(found.get(item, [])) == plain_search(ROWS, query, 7), item


def test_ranked_search_of_empty_tables(spark, docs, empty):
    items = spark.createDataFrame(ITEMS, "item_id bigint, text string")
    assert ranked_search.rank_documents(spark, empty, items).count() == 0
    assert ranked_search.rank_documents(spark, docs, items.where("false")).count() == 0
