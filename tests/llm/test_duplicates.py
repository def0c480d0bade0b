"""Near duplicates, repeated strings and sentences, and fingerprints, against brute force."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import pytest

from starmart.llm import jaccard, sentence_spans, simhash, suffixes

SCHEMA = "doc_id long, text string, content string"


@pytest.fixture(scope="module")
def texts():
    """Invented words: copies, near copies, shared passages, empty and short texts."""
    draw = random.Random(3)
    words = ["".join(draw.choices("abcdeghiklmnorstuäé", k=draw.randint(2, 7))) for _ in range(400)]
    prose = lambda n: " ".join(draw.choice(words) + (". " if i % 9 == 8 else "") for i in range(n))
    base, passage, out = prose(200), prose(70), ["", None, "two words", "two words"]
    for i in range(40):
        near = base.split(" ")
        for _ in range(i % 12):
            near[draw.randrange(len(near))] = draw.choice(words)
        out += [" ".join(near), prose(60) + passage + prose(draw.randint(1, 50)), prose(90)]
    return out + [base, "x" * 300, "x" * 120]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "extra") for i, t in enumerate(texts)], SCHEMA).repartition(3)


def test_near_duplicate_classes(docs, texts):
    sets = {}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\W_]+", text or "")
        sets[i] = frozenset(tuple(words[j:j + 5]) for j in range(max(1, len(words) - 4))) if words else frozenset([i])
    links, root = defaultdict(set), list(range(len(texts)))
    for i in sets:
        for j in range(i):
            if len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]):
                links[i] |= {sets[j]} - {sets[i]}
                links[j] |= {sets[i]} - {sets[j]}
                root = [min(root[i], root[j]) if r in (root[i], root[j]) else r for r in root]
    rows = {r["doc_id"]: (r["class_id"], r["n_links"]) for r in jaccard.near_duplicates(docs).collect()}
    assert rows == {i: (root[i], len(links[i])) for i in sets}


def test_large_families_are_compared_in_chunks(docs, monkeypatch):
    whole = sorted(jaccard.near_duplicates(docs).collect())
    monkeypatch.setattr(jaccard, "CHUNK_DOCUMENTS", 8)
    assert sorted(jaccard.near_duplicates(docs).collect()) == whole


def test_repeated_strings_are_removed(docs, texts, monkeypatch):
    for size in (suffixes.GROUP_BYTES, 4000):
        monkeypatch.setattr(suffixes, "GROUP_BYTES", size)
        monkeypatch.setattr(suffixes, "BUCKET_BYTES", size)
        check_repeats(docs, dict(enumerate(texts)))


def check_repeats(docs, texts: dict[int, str | None]) -> None:
    """Compare with a plain search through every 50-byte string of all earlier texts."""
    rows, seen = {r["doc_id"]: r for r in suffixes.remove_repeats(docs).collect()}, set()
    for i, text in texts.items():
        raw = (text or "").encode()
        windows = [raw[j:j + 50] for j in range(len(raw) - 49)]
        gone = {k for j, w in enumerate(windows) if w in seen for k in range(j, j + 50)}
        seen.update(windows)
        assert bytes(rows[i]["kept"]) == bytes(b for k, b in enumerate(raw) if k not in gone)
        assert (rows[i]["n_removed"], rows[i]["content"]) == (len(gone), "extra")


def test_a_short_line_in_a_third_of_all_texts(spark, monkeypatch):
    """The line is no repeat by itself, but with the same words around it, it is."""
    monkeypatch.setattr(suffixes, "GROUP_BYTES", 4000)
    monkeypatch.setattr(suffixes, "COMMON", 16)
    draw = random.Random(9)  # invented words
    word = lambda: "".join(draw.choices("abdegiklmnorst", k=6))
    line = "This line stands in very many texts."
    texts = {}
    for i in range(600):
        around = [["then follows", "and before it"], [word(), word()]][i % 9 > 0]
        middle = f" {around[0]} {line} {around[1]} " if i % 3 == 0 else " "
        texts[i] = " ".join(word() for _ in range(20)) + middle + " ".join(word() for _ in range(20))
    check_repeats(spark.createDataFrame([(i, t, "extra") for i, t in texts.items()], SCHEMA), texts)


def test_repeated_sentences_are_removed(spark):
    shared = "First of all this. Then comes that. At last the end. "  # made up for the test
    rows = [(1, "Own start here. " + shared + "Own end.", "x"), (2, shared + "Another end.", "x"), (3, None, None), (4, "", "x"), (2, "Short.", "x")]
    found = sentence_spans.remove_repeated_sentences(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r["doc_id"], r["text"] or "", r["n_removed"]) for r in found) == [
        (1, rows[0][1], 0), (2, "Another end.", 3), (2, "Short.", 0), (3, "", 0), (4, "", 0)]


def test_passages_of_fifty_words_are_found_in_any_sentences(spark):
    draw = random.Random(5)  # invented words
    prose = lambda n, every: " ".join("".join(draw.choices("abdegiklmnorst", k=6)) + "." * (i % every == every - 1) for i in range(n))
    rows = []
    for i in range(60):
        passage = prose(50, (7, 13, 18, 19, 25, 32, 99)[i % 7]) if i % 10 else "spam " * 49 + "spam"
        for doc in (i, 100 + i):
            rows.append((doc, f"{prose(draw.randint(0, 40), 9 + i)} {passage} {prose(draw.randint(0, 40), 12)}", passage))
    found = {r["doc_id"]: r for r in sentence_spans.remove_repeated_sentences(spark.createDataFrame(rows, SCHEMA)).collect()}
    for doc, text, passage in rows:
        left = found[doc]["text"]
        if doc >= 100:
            assert len(text.split()) - len(left.split()) >= 32 and found[doc]["n_removed"] > 0
        elif doc % 10:
            assert left == text


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert jaccard.near_duplicates(none).count() == 0
    assert suffixes.remove_repeats(none).count() == 0
    assert sentence_spans.remove_repeated_sentences(none).count() == 0


def test_fingerprints(docs, texts):
    rows = {r["doc_id"]: r["fingerprint"] for r in simhash.fingerprints(docs, ["doc_id"]).collect()}
    assert len(rows) == len(texts) and rows[0] == rows[1] and rows[2] == rows[3] and len(rows[5]) == 32
    prints = docs.sparkSession.createDataFrame([(f,) for f in rows.values()] + [(None,)], "fingerprint string")
    for radius in (3, 12):
        found = {(r["fingerprint"], r["near"]) for r in simhash.within_radius(prints, prints, radius).collect()}
        apart = lambda a, b: (int(a, 16) ^ int(b, 16)).bit_count()
        assert found == {(a, b) for a in rows.values() for b in rows.values() if a != b and apart(a, b) <= radius}


def test_pieces_hold_the_values_of_their_runs():
    import numpy as np
    import pyarrow as pa
    values, counts = np.arange(7, dtype="<u4"), np.array([2, 0, 5])
    column = suffixes.pieces(values, counts)
    assert [np.frombuffer(x, "<u4").tolist() for x in column.to_pylist()] == [[0, 1], [], [2, 3, 4, 5, 6]]
    found, sizes = suffixes.joined(pa.chunked_array([column]), "<u4")
    assert found.tolist() == values.tolist() and sizes.tolist() == counts.tolist()
    assert suffixes.pieces(values[:0], counts[:0]).to_pylist() == []
