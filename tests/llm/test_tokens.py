"""Token counts and stored ids against the tokenizers library on whole texts."""

import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from shoplens.llm.encoding import END_ID, WordEncoder, tokenizer_file
from shoplens.llm.token_counts import TokenCounter, count_tokens
from shoplens.llm.token_files import read_token_files, write_token_files
from shoplens.session import scoped_conf

WORDS = ["The", "quick", "fox's", "it'll", "<|endoftext|>", "12345", "###,", "a.b", "ünï", "日本語", "é",
         "x y", "\x7f", "\x00", "Σας", "ΟΔΟΣ", "<|ENDOFTEXT|>", "word,", "End.", "don't.", "　z", "🙂🙂", "...", ",,"]
GAPS = [" ", " ", " ", " ", "\n", "  ", " \n", "\n\n", "\t", "\r\n", "\n ", "   "]


def odd_texts(count, seed=3):
    rng = random.Random(seed)
    texts = ["", " ", "\n", "a", " a", "a ", "x" * 500, "ab " * 300, "é" * 300, " " * 300 + "b"]
    return texts + ["".join(rng.choice(WORDS) + rng.choice(GAPS) for _ in range(rng.randrange(1, 120)))
                    for _ in range(count)]


def test_counts_equal_the_library():
    path = tokenizer_file("byte_bpe_50k.json")
    whole = Tokenizer.from_file(path)
    texts = odd_texts(400)
    expected = [len(whole.encode(text, add_special_tokens=False)) for text in texts]
    for counter in (TokenCounter(path), TokenCounter(path, kept_pieces=5),
                    TokenCounter(path, chunk=40, overlap=3), TokenCounter(path, chunk=90, overlap=30)):
        assert [counter.count(text) for text in texts] == expected


def test_word_ids_equal_the_library():
    path = tokenizer_file("word_bpe_49k.json")
    whole = Tokenizer.from_file(path)
    for encoder in (WordEncoder(path), WordEncoder(path, kept_bytes=5)):
        for text in odd_texts(400):
            assert encoder.encode(text.encode()).tolist() == [*whole.encode(text, add_special_tokens=False).ids, END_ID]


def test_count_tokens_of_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, 5), (None, "", 5), (2, "Hello world", 5), (2, "Hello world", 5)],
                                 "doc_id long, text string, n_tokens long")
    rows = count_tokens(docs, tokenizer_file("byte_bpe_50k.json"), limit=1).collect()
    assert sorted((str(r.doc_id), r.n_bytes, r.n_tokens, r.over_limit) for r in rows) == [
        ("1", 0, 0, False), ("2", 11, 2, True), ("2", 11, 2, True), ("None", 0, 0, False)]


def test_files_round_trip(spark, tmp_path):
    texts = odd_texts(60)
    docs = spark.createDataFrame([(i * 3 % 71, text, 0) for i, text in enumerate(texts)],
                                 "doc_id long, text string, start long").repartition(5)
    path = tokenizer_file("word_bpe_49k.json")
    write_token_files(docs, f"{tmp_path}/ids", path)
    rows = {r.doc_id: r for r in read_token_files(spark, f"{tmp_path}/ids").collect()}
    whole, start = Tokenizer.from_file(path), 0
    for doc_id, text in sorted((i * 3 % 71, text) for i, text in enumerate(texts)):
        ids = [*whole.encode(text, add_special_tokens=False).ids, END_ID]
        assert (rows[doc_id].start, rows[doc_id].ids) == (start, ids)
        start += len(ids)
    assert read_token_files(spark, f"{tmp_path}/ids").where("doc_id = 7").count() == 1


def test_starts_when_a_task_writes_several_files(spark, tmp_path):
    docs = spark.createDataFrame([(i, "one two") for i in range(6)], "doc_id long, text string")
    with scoped_conf(spark, {"spark.sql.files.maxRecordsPerFile": "2"}):
        write_token_files(docs, f"{tmp_path}/ids", tokenizer_file("word_bpe_49k.json"))
    assert [r.start for r in read_token_files(spark, f"{tmp_path}/ids").orderBy("doc_id").collect()] == [0, 3, 6, 9, 12, 15]


def test_files_of_an_empty_table(spark, tmp_path):
    write_token_files(spark.createDataFrame([], "doc_id long, text string"), f"{tmp_path}/ids",
                      tokenizer_file("word_bpe_49k.json"))
    schema = "doc_id long, file_start long, n_tokens long, ids array<int>"
    assert spark.read.schema(schema).orc(f"{tmp_path}/ids").count() == 0


def test_checksum_bytes_are_little_endian():
    ids = np.array([1, 258], "<u4")
    assert zlib.crc32(ids) == zlib.crc32(b"\x01\x00\x00\x00\x02\x01\x00\x00")
