"""Personal data, token ids, packing and toxicity on small rows, against plain references."""

from __future__ import annotations

import os
import subprocess
import sys
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from starmart.llm import bpe, packing, pii, toxicity

SCHEMA = "doc_id long, text string, start string"
#: Made-up texts: odd blanks, long runs, other scripts, nulls and a repeated row.
TEXTS = ["", None, "a  b \n\n c", "x" * 5000, "it's 3.5, isn't it?  'quoted'... \t end ", "Ünï çödé 漢字 words, word. word\nword!", "same", "same",
         "<|endoftext|> is plain text", "one " * 3000]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "extra") for i, t in enumerate(TEXTS)] + [(7, "same", None)], SCHEMA)


def test_round_trip_of_ids(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANK_FILE)
    rows = bpe.decode(bpe.encode(docs, path, part_chars=100), path).collect()
    assert len(rows) == len(TEXTS) + 1
    for row in rows:
        text = TEXTS[row["doc_id"]] or ""
        assert bytes(row["decoded"]).decode() == text
        assert np.frombuffer(row["ids"], "<u4").tolist() == bpe.encoding(path).encode_ordinary(text)


def test_long_runs_of_blanks_encode_as_the_pattern_splits_them(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANK_FILE)
    plain, draw = bpe.encoding(path), random.Random(1)
    odd = ["".join(draw.choice(["a", "1", "'s", "!", "é"]) * draw.randint(0, 2) + draw.choice(" \n\t\u00a0\u3000\x1c") * draw.randint(0, 12)
                   for _ in range(12)) for _ in range(300)]
    ids = lambda rows, **options: [np.frombuffer(r["ids"], "<u4").tolist() for r in bpe.encode(
        spark.createDataFrame(list(enumerate(rows)), "doc_id int, text string").coalesce(1), path, **options).collect()]
    assert ids(odd, part_chars=4) == [plain.encode_ordinary(t) for t in odd]
    blank, word = plain.encode_ordinary(" "), plain.encode_ordinary(" word")
    assert plain.encode_ordinary(" " * 5000) == blank * 5000
    assert ids(["word" + " " * 3_000_000 + "word", " " * 3_000_000]) == [
        plain.encode_ordinary("word") + blank * 2_999_999 + word, blank * 3_000_000]


def test_packed_pieces_hold_every_id_once(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)
    plain = Tokenizer.from_file(path)
    plain.encode_special_tokens = True
    pieces = packing.pack_documents(docs.where("start is not null"), path).toPandas()
    for doc_id, text in enumerate(TEXTS):
        own = pieces[pieces.doc_id == doc_id].sort_values("start")
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, packing.END_ID]
        assert np.frombuffer(b"".join(own.ids), "<u4").tolist() == ids
        assert own.start.tolist() == [0, *own.length.cumsum()[:-1]]
    for _, window in pieces.sort_values("offset").groupby("sequence_id"):
        assert window.offset.tolist() == [0, *window.length.cumsum()[:-1]]
        total = int(window.length.sum())
        assert total <= 2048 and total & (total - 1) == 0


def test_personal_data_matches_plain_patterns(spark):
    # Invented contacts and numbers; the card numbers are public test numbers.
    text = ("a@b.com_x@y.org, 10.0.0.1.2.3.4.5 and 999.1.1.1, card 4111 1111 1111 1111 or 4111111111111112, "
            "call +1 (555) 010-9999 or +12, iban GB82 WEST 1234 5698 7654 32 @ @@x.y")
    found = {s["kind"]: text[s["start"]:s["end"]] for s in pii.scored_spans(text)}
    assert found == {"email": "_x@y.org", "ip": "2.3.4.5", "card": "4111 1111 1111 1111", "phone": "+1 (555) 010-9999",
                     "iban": "GB82 WEST 1234 5698 7654 32"}
    plain = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    for t in (text, "@" * 50, "a@b", "a@b.c@d.e", "x@-.-.", "é@b.co a.b+c@d.e.f."):
        assert list(pii.emails(t)) == [m.span() for m in plain.finditer(t)]
    rows = pii.mask_pii(spark.createDataFrame([(1, text, "x"), (1, None, None)], SCHEMA)).collect()
    assert "[card]" in rows[0]["text"] and "4111 1111" not in rows[0]["text"] and rows[0]["start"] == "x" and rows[1]["text"] is None


def test_context_withholds_the_mask_only_from_version_numbers():
    # Invented contacts; the card and account numbers are public test numbers.
    for text, kept in [("Invoice 2291, 4111 1111 1111 1111", "Invoice 2291, [card]"), ("your order? +44 20 7946 0958", "your order? [phone]"),
                       ("order, section, a@b.org", "order, section, [email]"), ("Invoice: GB82 WEST 1234 5698 7654 32", "Invoice: [iban]"),
                       ("your order came from 192.0.2.7", "your order came from [ip]"), ("server version 10.2.0.1", "server version 10.2.0.1"),
                       ("since that release a login from 192.0.2.7", "since that release a login from [ip]")]:
        assert pii.masked(text) == kept


def test_account_numbers_end_where_their_country_says():
    # Public example numbers in invented sentences.
    german, british = "DE89 3704 0044 0532 0130 00", "GB82 WEST 1234 5698 7654 32"
    for text, found in [(f"IBAN {german} BIC COBADEFFXXX", [german]), (f"{german} 2 days", [german]), (f"{german}, then", [german]),
                        (f"REF AB12 {german} {british} OK", [german, british]), (f"{german}7", []), ("DE89 3704 0044 0532 0130 01 BIC", [])]:
        assert [text[a:b] for a, b in pii.accounts(text)] == found


def test_toxicity_learns_from_labels_and_bears_odd_rows(spark):
    # Made-up insults stand for toxic terms.
    rows = [(i, ("you are a grobnak, go away " if i % 3 == 0 else "you are a good friend, stay here ") * (1 + i % 4), "x") for i in range(240)]
    docs = spark.createDataFrame([*rows, (900, None, None), (None, "", None)], SCHEMA)
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(150)] + [(None, 1), (3, None)], "doc_id long, toxic int")
    scored = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels)).collect()
    assert len(scored) == 242 and all(0 <= r["toxicity"] <= 1 for r in scored)
    assert all((r["toxicity"] >= 0.5) == (r["doc_id"] % 3 == 0) for r in scored if r["doc_id"] is not None and 150 <= r["doc_id"] < 240)
    unlabelled = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels.limit(0))).collect()
    assert {r["toxicity"] for r in unlabelled} == {0.5}


def test_toxicity_learns_pairs_of_neutral_terms():
    """Made-up terms: each is as common in either class, and only both together, or neither, is toxic."""
    draw = random.Random(3)
    common = [f"w{i}" for i in range(300)]

    def made(count: int) -> tuple[list[str], np.ndarray]:
        has = [(draw.random() < 0.5, draw.random() < 0.5) for _ in range(count)]
        return ([" ".join([*draw.sample(common, 20), *["those"] * a, *["people"] * b, "end"]) for a, b in has],
                np.array([float(a == b) for a, b in has]))
    (learnt, labels), (new, truth) = made(2000), made(600)
    found, first = toxicity.terms(pa.array(learnt))
    model = toxicity.fit(found, first.astype(np.int64), labels)
    right = lambda: ((model.score(pa.array(new)) >= 0.5) == truth).mean()
    assert right() > 0.95
    model.vectors[:] = 0  # what is left is linear
    assert right() < 0.8


def test_encoding_takes_little_memory_beside_the_texts():
    """A process of its own encodes 16 MB of made-up words; its peak grows by less than 100 MB."""
    code = """
import os, random, resource, sys
import pyarrow as pa
from starmart.llm import packing
peak = lambda: resource.getrusage(resource.RUSAGE_SELF).ru_maxrss // 1024
draw, encode = random.Random(1), packing.encoder(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE))
words = ["".join(draw.choices("abcdefghij", k=6)) for _ in range(200_000)]
rows = pa.RecordBatch.from_pydict({"text": [" ".join(draw.choices(words, k=300)) for _ in range(8000)]})
before = peak()
for _, texts in packing.text_blocks(iter([rows]), block_bytes=packing.BLOCK_BYTES):
    encode(texts)
print(peak() - before)
"""
    root = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    done = subprocess.run([sys.executable, "-c", code], env=os.environ | {"PYTHONPATH": root}, capture_output=True, text=True, check=True)
    assert int(done.stdout) < 100
