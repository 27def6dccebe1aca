import random

import numpy as np

from spendcast.llm.byte_bpe import ByteBpe, decode_ids, default_rank_file, document_tokens, encode_texts


def test_joined_halves_equal_one_encoding():
    ranks = open(default_rank_file(), "rb").read()
    whole, tree = ByteBpe(ranks), ByteBpe(ranks, leaf_chars=3)
    rng = random.Random(5)
    parts = ["the", " ", "  ", "\n", "'", "'re", "s", "ll", "12", "é", "ß", "漢字", "🙂", "--", "\t", "Xx", " a", " ", "!", "́"]
    for _ in range(1500):
        text = "".join(rng.choices(parts, k=rng.randint(0, 40)))
        ids = tree.encode(text)
        assert ids.tolist() == whole.encode(text).tolist(), repr(text)
        assert tree.decode(ids) == text.encode()


def test_round_trip_of_odd_texts(spark):
    texts = [None, "", "a", "<|endoftext|> is plain text", "x" * 200_000, "word " * 50_000, "\x00\r\n"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, text string")
    rows = decode_ids(encode_texts(df, default_rank_file()), default_rank_file()).orderBy("id").collect()
    assert [bytes(r.decoded) for r in rows] == [(t or "").encode() for t in texts]
    assert len(rows[0].token_ids) == 0 and np.frombuffer(rows[2].token_ids, "<u4").tolist() == [64]


def test_documents_decode_to_themselves(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    want = docs.selectExpr("doc_id", "sha2(coalesce(text, ''), 256) decoded_sha256")
    out = document_tokens(spark, odd_dir)
    assert out.select("doc_id", "decoded_sha256").exceptAll(want).count() == 0
    assert out.count() == docs.count()
