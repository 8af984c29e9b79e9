"""The chained stages on small made-up documents: rows that share an id or have none are documents too."""

import random

import pytest

import corpus_pipeline
from vitrina.llm.packing import pack_documents
from vitrina.llm.tokens import default_tokenizer

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def _text(seed: int, n: int = 60) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghijklmnop", k=rng.randint(3, 9))) for _ in range(n))


def _documents(spark, rows):
    return spark.createDataFrame([(i, t, "en", "made up", len(t)) for i, t in rows], SCHEMA)


@pytest.fixture()
def tables(spark, scratch):
    """A folder without labels and with one made-up benchmark item."""
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, _text(9, 30))], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    return scratch


def _rows(df):
    return sorted(((r.doc_id, r.text) for r in df.collect()), key=repr)


def test_all_documents_stay_if_labels_teach_nothing(spark, tables):
    docs = _documents(spark, [(1, _text(1)), (2, _text(2)), (None, "")])
    assert _rows(corpus_pipeline.keep_quality(spark, docs, tables)) == _rows(docs)
    spark.createDataFrame([(7, 1, 0)], "doc_id long, quality int, toxic int").write.mode("append").parquet(f"{tables}/labels.parquet")
    assert _rows(corpus_pipeline.keep_quality(spark, docs, tables)) == _rows(docs)


def test_rows_that_share_an_id_or_have_none(spark, tables):
    a, b, c, d, leak = _text(1), _text(2), _text(3), _text(4), f"{_text(5)} {_text(9, 30)}"
    docs = _documents(spark, [(None, a), (1, a), (1, a), (1, b), (None, c), (None, c), (None, leak), (2, d), (2, leak)])
    distinct = corpus_pipeline.keep_distinct(spark, docs, tables)
    assert distinct.columns == docs.columns
    assert [t for _, t in _rows(distinct)] == [t for _, t in _rows(_documents(spark, [(1, a), (1, b), (2, d), (2, leak), (None, c)]))]
    cut = _rows(corpus_pipeline.cut_repeats(spark, docs, tables))
    assert sorted(t for _, t in cut) == sorted(["", "", "", "", a, b, c, d, leak]) and (1, a) in cut and (2, leak) in cut
    clean = _rows(corpus_pipeline.keep_uncontaminated(spark, docs, tables))
    assert clean == _rows(docs.where(f"text <> '{leak}'"))


def test_every_text_of_repeated_rows_is_packed_once(spark, tables):
    a, b, c = _text(1), _text(2), _text(3)
    _documents(spark, [(1, a), (1, a), (1, b), (None, c), (None, c)]).write.parquet(f"{tables}/documents.parquet")
    packed = corpus_pipeline.run(spark, tables)
    expected = pack_documents(_documents(spark, [(1, a), (1, b), (None, c)]), default_tokenizer("word_bpe_49k.json"))
    pieces = ["doc_id", "start", "length", "ids_crc32"]
    assert sorted(map(repr, packed.select(pieces).collect())) == sorted(map(repr, expected.select(pieces).collect()))


def test_further_columns_pass_through(spark, tables):
    # Made-up columns with names that the stages use themselves.
    names = ["kept", "row_id", "top_probability", "expected_grade", "a.b"]
    docs = _documents(spark, [(i, _text(i)) for i in range(8)] + [(8, _text(1))]).selectExpr("*", *(f"concat('{n} ', doc_id) as `{n}`" for n in names))
    spark.createDataFrame([(i, i % 2, 0) for i in range(8)], "doc_id long, quality int, toxic int").write.mode("append").parquet(f"{tables}/labels.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        rows = stage(spark, docs, tables)
        assert rows.columns == docs.columns
        assert all(tuple(r)[5:] == tuple(f"{n} {r.doc_id}" for n in names) for r in rows.collect())
        assert stage(spark, docs.limit(0), tables).collect() == []
