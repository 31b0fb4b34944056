"""Token files: the tokenizer's own ids come back, and readers can pick parts."""

import os
import zlib

import numpy as np
from tokenizers import Tokenizer

from salesdeck.llm.token_files import read_tokens, with_checksum, write_tokens
from tests.conftest import tables_dir

END = 2
# Made up for the test: spaces beyond ASCII, combining marks, special tokens and lone signs.
TEXTS = ["It's  HERE now, isn't\tit?\n", None, "", " \n ", "é ́x Ångström ΣΑΣ İ", "<|endoftext|> a<|endoftext|>b",
         "中文 \U0001f600‍\U0001f600 12345", "a\x0bb\x1cc\x85d e", "word " * 200_000]


def _tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_files_hold_the_ids_of_whole_texts(spark, scratch_dir):
    docs = spark.createDataFrame([(7 * i - 9, t, "x") for i, t in enumerate(TEXTS)], "doc_id bigint, text string, part string")
    folder = os.path.join(scratch_dir, "tokens")
    write_tokens(docs.repartition(3), folder, _tokenizer(), END)
    rows = read_tokens(spark, folder).orderBy("doc_id").collect()
    tokenizer, start = Tokenizer.from_file(_tokenizer()), 0
    for row, text in zip(rows, TEXTS, strict=True):
        want = tokenizer.encode(text or "", add_special_tokens=False).ids + [END]
        assert (row.ids, row.start, row.n_tokens) == (want, start, len(want)), (text or "")[:50]
        start += len(want)
    sums = {r.doc_id: r.ids_crc32 for r in with_checksum(read_tokens(spark, folder)).collect()}
    assert sums == {r.doc_id: zlib.crc32(np.array(r.ids, "<u4").tobytes()) for r in rows}


def test_landed_documents_keep_their_order(spark, scratch_dir):
    docs = spark.read.parquet(f"{tables_dir('odd')}/documents.parquet")
    folder = os.path.join(scratch_dir, "tokens")
    write_tokens(docs, folder, _tokenizer(), END)
    rows = read_tokens(spark, folder).orderBy("start").collect()
    assert len(rows) == docs.count() and [r.doc_id for r in rows] == sorted(r.doc_id for r in rows)
    tokenizer, start = Tokenizer.from_file(_tokenizer()), 0
    texts = {r.doc_id: r.text or "" for r in docs.where("doc_id % 10 = 0").collect()}
    for row in rows:
        assert row.start == start
        start += row.n_tokens
        if row.doc_id in texts:
            assert row.ids == tokenizer.encode(texts[row.doc_id], add_special_tokens=False).ids + [END]
    plan = read_tokens(spark, folder).where("doc_id = 5").select("n_tokens")._jdf.queryExecution().toString()
    assert "EqualTo(doc_id,5)" in plan and "ids" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_no_documents(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "tokens")
    write_tokens(spark.createDataFrame([], "doc_id bigint, text string"), folder, _tokenizer(), END)
    assert read_tokens(spark, folder).collect() == []
