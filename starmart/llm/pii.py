"""Personal data in documents: patterns propose spans, checksums confirm them, context scores them.

E-mail addresses, IP addresses, payment cards (Luhn) and phone numbers are the
base kinds; bank account numbers (IBAN, modulo 97) are found besides them.  A
span's score starts from how much its pattern and checksum prove and moves with
the words just before it.  Positions count code points, ends are exclusive.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.blocks import text_blocks
from starmart.sources import read_table

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "iban")

LOCAL_PART = re.compile(r"[A-Za-z0-9._%+-]")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match never starts inside a run of digits, which keeps long runs linear.
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
IBAN_HEAD = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?= ?[A-Z0-9])")
#: Countries by the length of their account numbers.
IBAN_COUNTRIES = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST",
    26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV", 29: "BR EG PS QA UA",
    30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU"}
IBAN_REST = {country: re.compile(rf"(?: ?[A-Z0-9]){{{size - 4}}}(?![A-Za-z0-9])")
             for size, countries in IBAN_COUNTRIES.items() for country in countries.split()}
ANY_IBAN_REST = re.compile(r"(?: ?[A-Z0-9]){11,30}(?![A-Za-z0-9])")

BASE_SCORE = {"email": 0.8, "ip": 0.5, "card": 0.7, "phone": 0.6, "iban": 0.9}
CONTEXT_CHARS = 40
#: Words before a span that make its kind likelier, and words that speak for an ordinary number.
FOR = {
    "email": re.compile(r"\b(?:e-?mail|contact|write|mailto|correo|courriel)\b", re.I),
    "ip": re.compile(r"\b(?:ip|address|host|server|login|client)\b", re.I),
    "card": re.compile(r"\b(?:card|visa|mastercard|credit|debit|payment|karte|tarjeta|carte)\b", re.I),
    "phone": re.compile(r"\b(?:phone|call|tel|mobile|fax|telefon|llame|appelez)\b", re.I),
    "iban": re.compile(r"\b(?:iban|account|bank|konto|cuenta|compte)\b", re.I),
}
AGAINST = re.compile(r"\b(?:version|release|build|isbn|order|invoice|serial|section|chapter)\b", re.I)
#: Words before four numbers with dots that make them a version or a heading, unless a word for addresses comes between.
NUMBERED = re.compile(r"\b(?:version|release|build|section|chapter)\b(?!.*\b(?:ip|address|host|server|login|client)\b)", re.I | re.S)

SPANS = "array<struct<kind:string,start:long,end:long,score:double>>"
ARROW_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()),
                                  ("end", pa.int64()), ("score", pa.float64())]))


def luhn(digits: str) -> bool:
    """The check digit of payment cards holds."""
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(doubled) + sum(map(int, digits[-1::-2]))) % 10 == 0


def mod97(iban: str) -> bool:
    """The check digits of a bank account number hold."""
    return int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97 == 1


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from left to right, found from their ``@`` so that long runs of letters stay linear."""
    done, at = 0, text.find("@")
    while at >= 0:
        start, domain = at, DOMAIN.match(text, at + 1)
        while domain and start > done and LOCAL_PART.match(text[start - 1]):
            start -= 1
        if start < at:
            done = domain.end()
            yield start, done
        at = text.find("@", max(done, at + 1))


def accounts(text: str) -> Iterator[tuple[int, int]]:
    """Account numbers from left to right, of their country's length or else as long as capitals and digits go on."""
    done = 0
    for head in IBAN_HEAD.finditer(text):
        for rest in (IBAN_REST.get(head[0][:2]), ANY_IBAN_REST) if head.start() >= done else ():
            found = rest and rest.match(text, head.end())
            if found and mod97((head[0] + found[0]).replace(" ", "")):
                done = found.end()
                yield head.start(), done
                break


def proposals(text: str) -> Iterator[tuple[str, int, int]]:
    """Every confirmed span, by kind and then start."""
    for start, end in emails(text):
        yield "email", start, end
    for m in IP.finditer(text):
        parts = [p.lstrip("0") for p in m[0].split(".")]
        if all(len(p) <= 3 and int(p or 0) <= 255 for p in parts):
            yield "ip", *m.span()
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "") if len(m[0]) >= 16 else ""
        if 16 <= len(digits) <= 19 and luhn(digits):
            yield "card", *m.span()
    for m in PHONE.finditer(text):
        if 8 <= sum(map(m[0].count, "0123456789")) <= 15:
            yield "phone", *m.span()
    for start, end in accounts(text):
        yield "iban", start, end


def scored_spans(text: str) -> list[dict]:
    """The spans of one text, each with a score from 0 to 1."""
    found = []
    for kind, start, end in proposals(text):
        before = text[max(0, start - CONTEXT_CHARS):start]
        score = BASE_SCORE[kind] + 0.2 * bool(FOR[kind].search(before)) - 0.3 * bool(AGAINST.search(before))
        found.append({"kind": kind, "start": start, "end": end, "score": round(min(1.0, max(0.0, score)), 3)})
    return found


def find_pii(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text) as doc_id and ``pii``, the spans of each whole text.

    One row per input row, repeated rows included; a null or empty text has no
    spans.  Other columns are not read.
    """
    def spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_blocks(batches):
            found = pa.array([scored_spans(t) for t in texts.to_pylist()], ARROW_SPANS)
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), found], ["doc_id", "pii"])

    return docs.select("doc_id", "text").mapInArrow(spans, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, pii {SPANS}")


def masked(text: str) -> str:
    """The text with each confirmed span replaced by its kind in brackets; version numbers that look like IP addresses stay."""
    spans = sorted((start, -end, kind) for kind, start, end in proposals(text)
                   if kind != "ip" or not NUMBERED.search(text[max(0, start - CONTEXT_CHARS):start]))
    out, done = [], 0
    for start, end, kind in spans:
        if start >= done:
            out += [text[done:start], f"[{kind}]"]
        done = max(done, -end)
    return "".join(out) + text[done:]


def mask_pii(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data masked in ``text``; every row and column stays, null texts too.

    Of overlapping spans the first names the mask, and the mask covers them all.
    """
    names = docs.columns
    at = names.index("text")

    def mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, _ in text_blocks(batches):
            texts = [None if t is None else masked(t) for t in rows.column(at).to_pylist()]
            yield pa.RecordBatch.from_arrays([*rows.columns[:at], pa.array(texts, rows.schema.field(at).type),
                                              *rows.columns[at + 1:]], names)

    return docs.mapInArrow(mask, docs.schema)


def run_pii_spans(spark: SparkSession, root: str) -> DataFrame:
    """Personal data of every document: counts by kind, all spans as text, and a digest of the base spans."""
    listed = lambda spans: F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    count = lambda kind: F.size(F.filter("pii", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("pii", lambda s: s["kind"].isin(*BASE_KINDS))
    return find_pii(read_table(spark, root, "documents")).select(
        "doc_id", *(count(k) for k in KINDS), F.sha2(listed(base), 256).alias("base_sha256"),
        listed(F.col("pii")).alias("spans"), F.array_max(F.transform("pii", lambda s: s["score"])).alias("top_score"))
