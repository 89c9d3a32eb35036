"""From raw documents to a training mix, stage by stage.

``STAGES`` lists (name, function); each function takes the session, the documents
its predecessor kept and the folder of stored tables. ``run`` writes every stage's
documents before the next one reads them, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvault.llm import decontamination, jobs, mixing, personal_data, simhash, toxicity
from tickvault.llm.tables import read_table, stage


def _with_length(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity chain doesn't reject; without labels it rejects none."""
    rows = docs.select(F.struct(*docs.columns).alias("_doc"))
    scored = toxicity.with_toxicity(rows, jobs.toxicity_chain(spark, sf_dir), text_col="_doc.text")
    return scored.where(F.col("toxicity.toxic") < jobs.TOXIC_FROM).select("_doc.*")


def _by_content(docs: DataFrame) -> DataFrame:
    """(_row, _doc): every document as one struct, known by a hash of its content.

    Ids may be null or repeated, so the stages that join don't rely on them.
    """
    doc = F.struct(*docs.columns)
    return docs.select(F.xxhash64(doc).alias("_row"), doc.alias("_doc"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group; rows equal in every column are one document."""
    rows = _by_content(docs)
    groups = simhash.near_duplicate_groups(rows, id_col="_row", text_col="_doc.text")
    marks = groups.groupBy("_row", "component_id").agg((F.count(F.lit(1)) > 1).alias("_repeated"))
    marks = marks.withColumn("_copy", F.col("_row") != F.col("component_id")).drop("component_id")
    marked = rows.join(stage(marks.where("_copy or _repeated"), "near-duplicates"), "_row", "left")
    single = marked.where(F.col("_copy").isNull()).select("_doc.*")
    return single.unionByName(marked.where(~F.col("_copy")).select("_doc.*").distinct())


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without benchmark passages; those that are mostly benchmark text go."""
    return _with_length(decontamination.remove_contamination(docs, read_table(spark, sf_dir, "benchmark")))


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data and the terms that disclose it replaced."""
    return _with_length(personal_data.redact_personal_data(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the mix takes, with how many ``copies`` of each.

    Rows equal in every column come once, with the copies of all of them. A column
    named ``copies`` is replaced.
    """
    rows = _by_content(docs.drop("copies"))
    mix = mixing.mix_sources(rows, id_col="_row", text_col="_doc.text", source_col="_doc.source").groupBy("_row")
    mix = mix.agg(F.sum("copies").alias("copies"), (F.count(F.lit(1)) > 1).alias("_repeated")).where(F.col("copies") > 0)
    taken = rows.join(stage(mix, "source-mix"), "_row")
    single = taken.where(~F.col("_repeated")).select("_doc.*", "copies")
    return single.unionByName(taken.where("_repeated").select("_doc.*", "copies").distinct())


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark passages", cut_benchmark_passages),
    ("personal data", redact_personal_data),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The training mix of the stored documents."""
    docs = read_table(spark, sf_dir, "documents")
    for name, function in STAGES:
        docs = stage(function(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
