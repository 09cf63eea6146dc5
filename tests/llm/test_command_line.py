"""CLI tests for the corpus operators. All documents are synthetic."""

from tests.llm import corpora
from tillwise.llm.__main__ import main


def test_encode_decode_and_pack_commands(spark, tmp_path):
    corpus = {1: "first text", 2: "zweiter  Text\n"}
    corpora.create_documents_df(spark, corpus, 1).write.parquet(f"{tmp_path}/docs")
    main(["encode", f"{tmp_path}/docs", f"{tmp_path}/ids"])
    main(["decode", f"{tmp_path}/ids", f"{tmp_path}/texts"])
    decoded = spark.read.parquet(f"{tmp_path}/texts")
    assert dict(decoded.select("doc_id", "text").collect()) == corpus

    main(["pack", f"{tmp_path}/texts", f"{tmp_path}/sequences"])
    (sequence,) = spark.read.parquet(f"{tmp_path}/sequences").collect()
    assert sequence.doc_ids == [2, 1]
