"""Pipeline stages on small rows made up for these tests, repeated rows and odd columns included."""

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, size string, _text string, identifiers string"


@pytest.fixture
def rows(spark):
    words = [" ".join(f"w{i}x{j}" for j in range(30)) for i in range(6)]
    texts = [(0, words[0]), (1, words[0]), (2, words[1]), (2, words[1]), (2, words[2]), (None, words[3]), (None, words[3]), (5, None), (6, "")]
    return spark.createDataFrame([(i, t, "en", "s", len(t or ""), "big", "t", "x") for i, t in texts], SCHEMA)


def test_one_document_of_each_group_stays(spark, rows):
    kept = corpus_pipeline.drop_near_duplicates(spark, rows, "")
    assert kept.columns == rows.columns
    texts = [r.text or "" for r in kept.collect()]
    assert sorted(texts) == sorted({r.text or "" for r in rows.collect()})


def test_redaction_keeps_rows_and_columns(spark, rows):
    clean = corpus_pipeline.redact_personal_data(spark, rows, "")
    assert clean.schema.names == rows.columns
    assert sorted(map(str, clean.where("text is not null").collect())) == sorted(map(str, rows.where("text is not null").collect()))


def test_mix_keeps_columns_and_merges_repeated_rows(spark, rows):
    mixed = corpus_pipeline.mix_sources(spark, rows, "")
    assert mixed.columns == [*rows.columns, "copies"]
    found = mixed.collect()
    assert len({tuple(r)[:-1] for r in found}) == len(found)
    words = sum(len((r.text or "").split()) * r.copies for r in found)
    assert abs(words - 1.5 * 30 * 7) <= 30


@pytest.fixture
def stored(spark, rows, tmp_path):
    """Folders of tables: one with labels and a benchmark item, one with empty tables."""
    texts = [(100 + i, "you stupid idiot, what trash" if i % 10 == 0 else f"{i}harmless {i}words") for i in range(60)]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t), "big", "t", "x") for i, t in texts], SCHEMA).unionByName(rows)
    labels = spark.createDataFrame([(i, 1, int(i % 10 == 0)) for i, _ in texts], "doc_id long, quality int, toxic int")
    items = spark.createDataFrame([("item", " ".join(f"w1x{j}" for j in range(10, 22)))], "item_id string, text string")
    for name, table in {"documents": docs, "labels": labels, "benchmark": items}.items():
        table.write.parquet(f"{tmp_path}/full/{name}.parquet")
        table.limit(0).write.parquet(f"{tmp_path}/empty/{name}.parquet")
    return tmp_path


def test_toxic_documents_go_and_clashing_columns_stay(spark, stored):
    docs = spark.read.parquet(f"{stored}/full/documents.parquet").withColumnRenamed("size", "toxicity")
    kept = corpus_pipeline.drop_toxic(spark, docs, f"{stored}/full")
    assert kept.columns == docs.columns
    found = kept.collect()
    assert len(found) == 54 + 9 and not any("idiot" in (r.text or "") for r in found)
    assert {r.toxicity for r in found} == {"big"}


def test_benchmark_passages_go(spark, rows, stored):
    clean = corpus_pipeline.cut_benchmark_passages(spark, rows, f"{stored}/full")
    assert clean.columns == rows.columns
    texts = [r.text or "" for r in clean.collect()]
    assert not any("w1x12" in t for t in texts)
    assert sum("w0x0" in t for t in texts) == 2


def test_stages_take_empty_tables(spark, rows, stored):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, rows.limit(0), f"{stored}/empty").count() == 0
    assert corpus_pipeline.drop_toxic(spark, rows, f"{stored}/empty").count() == rows.count()
