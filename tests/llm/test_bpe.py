"""Encoding and decoding against the public tokenizers library, on documents and on texts made up for the test."""

import os
import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from roadflow.llm.bpe import decoded, encode_texts, read_definition, round_trip

ODD = [
    "", " ", None, "It's WE'LL  they're 'sup ''s", "a" * 300, "=" * 77 + "--" * 9, "<|endoftext|> x<|startoftext|><|endoftext|", "ΟΔΟΣ ΣΑΣ. İstanbul ǅ ß",
    "été Å ﬁ ½ ² ٣ 12345", "tab\tnew\nline\x0b\x1c\x85\xa0　end", "日本語のテキスト 한국어", "👩‍👩‍👧 🇫🇷!!!", "\x00\x01\x7f", "_a_b c_1", "</w> < / w >",
    "snake_case CamelCase http://x.y/z?q=1&r=2", "aaabaaab" * 20, "thethethe ininining",
]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_same_ids_and_texts_as_the_library(spark, path, sf001):
    pick = random.Random(3)
    noise = ["".join(pick.choice("aàbcde'ABÉ \n.,!?-<>|/1234ßΣσ中") for _ in range(200)) for _ in range(150)]
    written = [r["text"] for r in spark.read.parquet(f"{sf001}/documents.parquet").select("text").collect()]
    texts = ODD + noise + written
    library = Tokenizer.from_file(path)
    definition = read_definition(spark, path)
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = encode_texts(df, definition).withColumn("back", decoded(F.col("ids"), definition)).collect()
    together = df.select("doc_id", round_trip(F.col("text"), definition).alias("x")).select("doc_id", "x.*").collect()
    assert sorted(rows) == sorted(together)
    for row in rows:
        expected = library.encode(texts[row["doc_id"]] or "", add_special_tokens=False).ids
        assert row["ids"] == expected, texts[row["doc_id"]]
        assert row["back"] == library.decode(expected, skip_special_tokens=False)
