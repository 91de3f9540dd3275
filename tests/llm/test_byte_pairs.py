"""Byte-pair encoding against the tokenizer library, on texts made up for the tests."""

import os
import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillroll.llm import byte_pairs


@pytest.fixture(scope="module")
def model():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")) as file:
        return file.read()


def odd_texts():
    parts = [*" \n\t\r\x1c\x85\xa0aabcdeéèß'’sStT1234.,;<|>#日本՘₏\U00011de0", "<|endoftext|>", "'ll", "  ", " \n", "the", "ing", "é"]
    choose = random.Random(5)
    return ["".join(choose.choices(parts, k=choose.randint(1, 14))) for _ in range(5000)] + ["ab" * 30_000, "word " * 30_000, " " * 5000]


def test_ids_and_texts_are_those_of_the_library(spark, model):
    library = Tokenizer.from_str(model)
    texts = [None, "", *odd_texts()]
    docs = spark.createDataFrame([(i // 2, t, "x") for i, t in enumerate(texts)], "doc_id bigint, text string, ids string")
    got = byte_pairs.encode_texts(docs, F.col("text"), [F.col("doc_id"), F.col("text")], model, decoded=True).collect()
    assert len(got) == len(texts)
    for row in got:
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        assert (row.ids, row.decoded) == (ids, library.decode(ids, skip_special_tokens=False))


def test_ids_decode_on_their_own(spark, model):
    rows = spark.createDataFrame([(1, [15496, 995]), (2, []), (3, None), (4, [50256, 999_999, 0]), (5, [161])], "n int, ids array<int>")
    got = {r.n: r.decoded for r in byte_pairs.decode_ids(rows, F.col("ids"), [F.col("n")], model).collect()}
    # Id 161 is one byte of a longer character.
    assert got == {1: "Hello world", 2: "", 3: "", 4: "<|endoftext|>!", 5: "�"}


def test_other_kinds_of_tokenizers_are_refused():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")) as file, pytest.raises(ValueError):
        byte_pairs.BytePairs(file.read())
