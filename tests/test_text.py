"""Question normalizers: stated examples, and a reader that goes character by character."""

from __future__ import annotations

import pytest

from starmart.functions.text import normalize_question, normalize_search_text

EXAMPLES = [
    ("Where does the train stop???", "where does the train stop"),
    ("Is it late ? ? ??", "is it late"),
    ("Late?? Or\t early??", "late? or early?"),
    (" Wide  gaps  here ", "wide gaps here"),
    ("???", ""),
]


def blank(char: str) -> bool:
    # Python also counts four control characters as white space.
    return char.isspace() and not "\x1c" <= char <= "\x1f"


def trimmed(chars: list[str]) -> str:
    while chars and blank(chars[-1]):
        chars.pop()
    start = next((i for i, c in enumerate(chars) if not blank(c)), len(chars))
    return "".join(chars[start:])


def expected(text: str, one_space: bool) -> str:
    """Reads the text once: a mark after a mark is skipped, a mark after a blank takes the blank along."""
    kept, before = [], ""
    for char in text:
        if char == "?" and before == "?":
            continue
        if char == "?" and blank(before or "x"):
            kept.pop()
        else:
            kept.append(char)
        before = char
    if one_space:
        kept = [" " if blank(c) else c for i, c in enumerate(kept) if not (i and blank(c) and blank(kept[i - 1]))]
    found = trimmed(list("".join(kept).lower()))
    return trimmed([c for c in found if c != "?"]) if one_space and found.count("?") == 1 else found


def test_examples(spark):
    df = spark.createDataFrame(EXAMPLES, "q string, a string")
    assert all(r["got"] == r["a"] for r in df.select("a", normalize_question("q").alias("got")).collect())


@pytest.mark.parametrize("normalize,one_space", [(normalize_question, True), (normalize_search_text, False)])
def test_every_row_agrees(spark, sf01, normalize, one_space):
    texts = spark.read.parquet(f"{sf01}/conversations.parquet").select("text")
    odd = spark.createDataFrame([(t,) for t in ("Go \t?? on ?", "? ?", "", "A ?b", *(q for q, _ in EXAMPLES))], "text string")
    for text, got in texts.union(odd).where("text IS NOT NULL").select("text", normalize("text")).collect():
        assert got == expected(text, one_space)


def test_search_text_keeps_a_single_mark_and_inner_spacing(spark):
    df = spark.createDataFrame([("Two  blanks  stay??",), ("Gone ?",)], "q string")
    assert [r[0] for r in df.select(normalize_search_text("q")).collect()] == ["two  blanks  stay?", "gone"]
