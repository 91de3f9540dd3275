"""Texts with thousands of secrets, pages of broken or deeply nested tags, and shards of equal texts.  All rows are made up."""

import random
import re

import pytest
from pyspark.sql import functions as F

from tillroll.llm import page_text, secret_spans, shards


def test_a_long_list_of_secrets_is_found_and_redacted(spark):
    """Invented checksums and keys, some overlapping, over many pages and stretches."""
    choose = random.Random(1)
    sums = ["".join(choose.choices("0123456789abcdef", k=choose.choice((20, 40)))) for _ in range(3000)]
    text = "".join(f"Δ{'token=' if i % 7 == 0 else ''}{s}{' ' * (i % 3)}, " for i, s in enumerate(sums))
    docs = spark.createDataFrame([(1, text), (2, sums[0] * 2), (3, "AKIA" + "A" * 5000)], "doc_id bigint, text string")
    spans = {r.id: r._spans for r in secret_spans.find_secrets(docs, "doc_id", "text").select("_row.doc_id", "_spans").select(F.col("doc_id").alias("id"), "_spans").collect()}
    want = [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]{32,}", text)] + [(m.start(), 0, m.end()) for m in re.finditer("token=[0-9a-f]+", text)]
    assert [tuple(s) for s in spans[1]] == sorted(want)
    clean = {r.doc_id: r.text for r in secret_spans.redact(docs).collect()}
    assert clean == {1: re.sub("token=[0-9a-f]+|[0-9a-f]{32,}", "[secret]", text), 2: "[secret]", 3: "[secret]"}


def test_equal_texts_share_a_shard_unless_they_outgrow_it(spark):
    """Pairs of copies stay whole; 3,000 copies of one text are a third of all bytes and are divided."""
    rows = [(i, f"{i // 2:0100d}") for i in range(6000)] + [(i, "x" * 100) for i in range(6000, 9000)]
    placed = shards.shard_documents(spark.createDataFrame(rows, "doc_id bigint, text string"), "doc_id", "text", 9).collect()
    where, sizes = {}, [0] * 9
    for r in placed:
        where.setdefault(r.text_crc32, set()).add(r.shard)
        sizes[r.shard] += r["size"]
    assert sorted(map(len, where.values()))[-2:] == [1, max(map(len, where.values()))] and max(map(len, where.values())) >= 3
    assert max(sizes) - min(sizes) < 0.01 * sum(sizes) / 9


@pytest.mark.parametrize(
    "html, text",
    [
        ("<table><td>a<td>b<tr><td>ccc<td>d</table>", "a    b\nccc  d"),
        ("<table><tr><td><table><td>a<td>b</table><td>c</table>", "a  b  c"),
        ("one <b two", "one <b two"),
        ("one <a title=\"x>two</a> <i>three</i>", "one two three"),
        ("<div>" * 50_000 + "x" + "</p></i>" * 50_000, "x"),
        ("<a b " * 50_000, ("<a b " * 50_000).strip()),
        ("<div>x" * 30_000, "\n".join("x" * 30_000)),
    ],
)
def test_broken_pages(html, text):
    assert page_text.render(html) == text
