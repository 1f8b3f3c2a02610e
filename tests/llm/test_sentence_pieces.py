import sentencepiece

from roadstar.llm import sentence_pieces as sp
from roadstar.llm.tables import read_table


def test_pieces_equal_those_of_the_library(spark, data_dir):
    model = sentencepiece.SentencePieceProcessor(model_file=sp.default_model_file())
    pieces = sp.Pieces.load(sp.default_model_file())
    odd = [None, "", " ", "  a  b ", "hello\nworld\t x", "é漢𝒳漢", "a\0b", "x" * 3000, "=" * 70, "The end.\n\n    return  x", "ab" * 40, "▁x ▁"]
    texts = odd + [r.text for r in read_table(spark, f"{data_dir}/sf0.001", "documents").collect()]
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, pieces string")
    encoded = sp.encode(df, pieces, ["doc_id"])
    found = {r.doc_id: r.pieces for r in encoded.collect()}
    assert len(found) == len(texts)
    assert [i for i, t in enumerate(texts) if found[i] != model.encode(t or "")] == []
    back = {r.doc_id: r.decoded for r in sp.decode(encoded, pieces, ["doc_id"]).collect()}
    assert back == {i: (t or "").replace("▁", " ") for i, t in enumerate(texts)}
    assert sp.encode(df.limit(0), pieces, ["doc_id"]).collect() == []
