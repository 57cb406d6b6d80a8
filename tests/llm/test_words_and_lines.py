"""Spelling variants, token alignment and line quality against plain Python."""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from edgeprof.llm import alignment, corpus_queries, spelling
from edgeprof.llm.alignment import Encoders, align, alignment_quality, slices
from edgeprof.llm.common import read
from edgeprof.llm.line_quality import Chain, NEIGHBOURS, SIGNALS, LEVELS, classify, gather, messages, chance, text_levels
from edgeprof.llm.spelling import count_words, near_words, spelling_variants

DOCS = "doc_id long, text string, lang string, word string, n long, row string, levels string"


def documents(spark, texts):
    """Documents with clashing extra columns; ids count from 0."""
    return spark.createDataFrame([(k, t, None, "x", 1, "y", "z") for k, t in enumerate(texts)], DOCS)


def one_edit_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:k] + long[k + 1:] == short for k in range(len(long)))


def brute_variants(texts, slip_every):
    counts = Counter()
    for doc_id, text in enumerate(texts):
        for word in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = "".join(c.lower() if c < "a" else c for c in word)
            check = zlib.crc32(f"{doc_id}:{word}".encode())
            if slip_every and check % slip_every == 0:
                word = word[:check % len(word)] + word[check % len(word) + 1:]
            counts[word] += 1
    counts = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    near = {w: [x for x in counts if one_edit_apart(w, x)] for w in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda x: (-counts[x], x), default=None)
        if best and counts[best] >= 2 * counts[word]:
            form[word] = best

    def root(word):
        return root(form[word]) if word in form else word

    return {w: (form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()}


def odd_words():
    rng = np.random.default_rng(5)
    stems = ["".join(rng.choice(list("abÉéß×"), rng.integers(5, 9))) for _ in range(150)]
    return [None, "", "a-b 12 Ābcdef", "Chain " * 3 + "chains " * 6 + "chainss " * 12 + "chainsss " * 24,
            " ".join(stems * 3), " ".join(stems[:50] * 4), "HOUSE house\thouse," * 40 + "hous e", "x" * 500 + " " + "y" * 70]


@pytest.mark.parametrize("slip_every", [0, 3])
def test_spelling_variants_equal_all_pairs(spark, monkeypatch, slip_every):
    monkeypatch.setattr(spelling, "SLICE", 40)
    texts = odd_words() + odd_words()[3:5]
    found = spelling_variants(documents(spark, texts), slip_every=slip_every).collect()
    assert {r.word: tuple(r)[1:] for r in found} == brute_variants(texts, slip_every)
    assert len(found) == len({r.word for r in found})


def test_variants_of_nothing(spark):
    assert not spelling_variants(documents(spark, [None])).collect()


def test_near_words_by_every_kind_of_edit(spark):
    words = {"abcde", "bcdea"}
    for word in ("abcdefg", "abcdefgh", "aaaaa"):
        for k in range(len(word) + 1):
            words |= {word[:k] + word[k + 1:], word[:k] + "x" + word[k:], word[:k] + "x" + word[k + 1:]}
    words = {w for w in words if len(w) >= 5}
    found = near_words(spark.createDataFrame([(w, 1) for w in words], "word string, n long")).collect()
    pairs = [(r.word, r.near) for r in found]
    assert len(pairs) == len(set(pairs))
    assert set(pairs) == {(a, b) for a in words for b in words if one_edit_apart(a, b)}


def tokenizer_paths():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


ODD_TEXTS = ["a", "  two  blanks ", "<|endoftext|> </s> <s>x", "tab\t\tx\n\n  y ", "é€\U0001f600 漢字 x\x00y",
             "a" * 3000, " " * 12_000, "ﬁ ligature", "don't we'll 123 456,,, !!", "x  y"]


def brute_alignment(texts):
    a_path, b_path = tokenizer_paths()
    first, second = Tokenizer.from_file(a_path), SentencePieceProcessor(model_file=b_path)
    first.encode_special_tokens = True
    with open(a_path, encoding="utf-8") as a, open(b_path, "rb") as b:
        encoders = Encoders(a.read(), b.read())
    rows, counts = [], Counter()
    for text in texts:
        if not text or "▁" in text:
            rows.append(None)
            continue
        a, b = first.encode(" " + text, add_special_tokens=False).ids, second.Encode(text)
        a_ends = {int(e): k + 1 for k, e in enumerate(np.cumsum(encoders.a_sizes[a]))}
        b_ends = {int(e): k + 1 for k, e in enumerate(np.cumsum(encoders.b_sizes[b]))}
        i = j = 0
        groups, links = [], []
        for end in sorted(a_ends.keys() & b_ends.keys()):
            groups.append("|".join(",".join(map(str, x)) for x in (a[i:a_ends[end]], b[j:b_ends[end]])))
            i, j = a_ends[end], b_ends[end]
            links.append((a[i - 1], b[j - 1]))
        counts.update(links)
        rows.append((len(a), len(b), links, hashlib.sha256(";".join(groups).encode()).hexdigest()))
    most = defaultdict(int)
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    return [(0, 0, 0, 0, 0, 0, "") if row is None else
            (row[0], row[1], len(row[2]), len(row[2]), sum(counts[x] == most[x[1]] for x in row[2]),
             sum(counts[x] for x in row[2]), row[3]) for row in rows]


@pytest.mark.parametrize("bound", [0, 1_000_000])
def test_alignment_equals_a_search_for_common_ends(spark, monkeypatch, bound):
    monkeypatch.setattr(alignment, "MAX_BROADCAST_PAIRS", bound)
    texts = [None, "", "changed▁blank", *ODD_TEXTS, *ODD_TEXTS[:4], " ".join(ODD_TEXTS) * 20]
    found = alignment_quality(documents(spark, texts), *tokenizer_paths()).orderBy("doc_id").collect()
    assert [tuple(r)[1:] for r in found] == brute_alignment(texts)


def test_slices_of_a_long_text_have_the_same_tokens(monkeypatch):
    monkeypatch.setattr(alignment, "SLICE", 40)
    a_path, b_path = tokenizer_paths()
    with open(a_path, encoding="utf-8") as a, open(b_path, "rb") as b:
        encoders = Encoders(a.read(), b.read())
    text = " ".join(x for x in ODD_TEXTS if len(x) < 100) * 20
    parts = list(slices(text))
    assert len(parts) > 20 and " ".join(parts) == text
    for whole, *cut in zip(encoders.encode(text), *map(encoders.encode, parts)):
        assert np.concatenate(cut).tolist() == whole.tolist()


def test_overlaps_within_groups():
    found = align(np.array([2, 3, 1]), np.array([1, 2, 2, 1]))
    assert found.of_a.tolist() == [0, 0, 1] and found.of_b.tolist() == [0, 0, 0, 1]
    assert list(zip(found.pair_a, found.pair_b)) == [(0, 0), (0, 1), (1, 1), (1, 2), (2, 3)]
    assert found.together.tolist() == [False, False, False, True, True]


def test_chances_equal_a_sum_over_all_labellings():
    rng = np.random.default_rng(1)
    texts = [b"one line", b"A\nb c\n\n## ##\nA\n1 2 3", b"", b"x | y\nz"]
    chain = Chain(rng.normal(size=len(NEIGHBOURS) * len(SIGNALS) * (LEVELS + 1)) / 3, 0.3, np.array([0.7, 1.1]))
    lines = gather(*zip(*((a.tobytes(), b.tobytes()) for a, b in map(text_levels, texts))))
    found = chance(sum(messages(chain, lines)))
    own = chain.weights[lines.features].sum(axis=0) + chain.bias
    for start, count in zip(lines.starts, lines.counts):
        total, good = 0.0, np.zeros(count)
        for labelling in np.ndindex(*[2] * count):
            weight = np.exp(sum(own[start + k] for k in range(count) if labelling[k])
                            + sum(chain.stay[a] for a, b in zip(labelling, labelling[1:]) if a == b))
            total, good = total + weight, good + weight * np.array(labelling)
        assert np.allclose(found[start:start + count], good / total)


def test_line_quality_on_documents_held_out(spark, sf_mid):
    docs, labels = read(spark, sf_mid, "documents"), read(spark, sf_mid, "labels")
    judged = {r.doc_id: r for r in corpus_queries.line_quality_scores(spark, sf_mid).collect()}
    assert len(judged) == docs.count()
    assert all(r.held_out == (zlib.crc32(str(k).encode()) % 5 == 0) for k, r in judged.items())
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in judged.values())
    marks = [(r.quality, judged[r.doc_id].predicted) for r in labels.collect() if judged[r.doc_id].held_out]
    good, poor = ([p for q, p in marks if q == quality] for quality in (1, 0))
    assert np.mean(good) > 0.97 and np.mean(poor) < 0.2


def test_line_quality_of_odd_rows(spark):
    docs = documents(spark, [None, "", "\n\n", "a\n" * 3000, "x " * 50_000])
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert {r.score for r in classify(docs, none).collect()} == {0.5}
    assert not classify(docs.where("doc_id < 0"), none).collect()
    some = spark.createDataFrame([(1, 0), (1, 1), (2, None), (3, 1), (None, 1)], "doc_id long, quality int")
    scores = [r.score for r in classify(docs, some).orderBy("doc_id").collect()]
    assert scores[0] == scores[1] == scores[2] and all(0 <= s <= 1 for s in scores)


def test_words_count_each_repeated_row(spark):
    docs = documents(spark, ["letter letter"]).union(documents(spark, ["letter letter"]))
    assert [tuple(r) for r in count_words(docs).collect()] == [("letter", 4)]
