"""The sentence-piece table against the sentencepiece library, on made-up texts with odd ones among them."""

import os
import random
import time

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from orderflow.llm import sentence_pieces

ODD = [None, "", " ", "  ", "x", " x ", "▁", "▁ ▁x", "\n\t\n", "日本語 \U0001f600!", "\x00", "ﬁ　x", "<s> </s> <0x0A> <unk>",
       " " * 300, "=" * 300, "same text", "same text"]


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def table(model_file):
    return sentence_pieces.PieceTable(model_file)


def test_ids_and_text_equal_the_library(table, model_file):
    library, draw = SentencePieceProcessor(model_file=model_file), random.Random(2)
    bits = [" ", "  ", "\n", "a", "b", "e", "th", "in", "the", "é", "日", "ing", "0", "1", "=", "-", "/", "*", "."]
    texts = ODD + ["".join(draw.choice(bits) * draw.choice([1, 1, 1, 4]) for _ in range(draw.randint(1, 40)))
                   for _ in range(3000)]
    pieces = list(table.ids)
    texts += ["".join(draw.choice(pieces) for _ in range(10)) for _ in range(3000)]
    ids, rows = table.encode(pa.array(texts, pa.string()))
    for i, text in enumerate(texts):
        wanted = library.encode(text or "")
        assert ids[rows[i] : rows[i + 1]].tolist() == wanted, text
        assert table.decode(np.array(wanted, np.int64)) == library.decode(wanted), text


def test_decodes_any_ids_as_the_library(table, model_file):
    library, draw = SentencePieceProcessor(model_file=model_file), random.Random(4)
    for _ in range(2000):
        ids = [draw.choice([0, 1, draw.randrange(3, 259), draw.randrange(259, 32000)])]
        ids += [draw.choice([draw.randrange(3, 259), draw.randrange(259, 32000)]) for _ in range(5)]
        assert table.decode(np.array(ids)) == library.decode(ids), ids


def test_work_grows_with_a_word_not_with_its_square(table):
    draw = random.Random(6)
    word = "".join(draw.choice("abcdefghij") for _ in range(200_000))

    def seconds(text):
        start = time.process_time()
        table.encode_text(text)
        return time.process_time() - start

    seconds(word[:1000])
    assert seconds(word) < 20 * max(seconds(word[:50_000]), 0.01)


def test_documents_keep_every_row(spark, model_file):
    rows = [(i // 2, t, "kept") for i, t in enumerate(ODD)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, ids string").repartition(3)
    encoded = sentence_pieces.encode_documents(docs, model_file, decoded=True)
    texts = sorted((t or "").replace("▁", " ") for t in ODD)
    assert sorted(r["decoded"] for r in encoded.collect()) == texts
    assert sorted(r["text"] for r in sentence_pieces.decode_documents(encoded, model_file).collect()) == texts
    assert sentence_pieces.encode_documents(docs.limit(0), model_file).count() == 0
