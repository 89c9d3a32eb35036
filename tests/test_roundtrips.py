"""Round trips and laws: audit CSV text, split then compact, upserts, sampling."""

from pyspark.sql import functions as F

from tickvault.operators import audit as A
from tickvault.operators import history as H
from tickvault.operators import merge as M
from tickvault.operators import sampling as SMP
from tickvault.operators.cleaning import dedup_ticks
from tickvault.plans import common, history_jobs, rebuild_jobs
from tickvault.session import load
from tickvault.sources import audit_text as AT

from .conftest import rows_of


def test_manifest_csv_round_trip(spark, data_root, tmp_path):
    data_dir = f"{data_root}/sf0.001"
    days = common.audit(spark, common.daily_rows(spark, data_dir))
    manifest = A.manifest(days)
    AT.write_csv(AT.manifest_text(manifest), str(tmp_path / "manifest.csv"))
    text = AT.read_manifest_csv(spark, str(tmp_path / "manifest.csv")).withColumn("line_no", F.lit(0).cast("long"))
    back = AT.read_prior_manifest(text).drop("line_no")
    assert rows_of(back) == rows_of(manifest)
    lines = (tmp_path / "manifest.csv").glob("part-*.csv")
    header = next(iter(sorted(lines))).read_text().splitlines()[0]
    assert header.startswith("symbol,date,rows,min_ts")


def test_prior_manifest_parsing(spark, odd):
    parsed = rebuild_jobs.read_prior_manifest(spark, odd)
    raw = load(spark, odd, "prior_manifest")
    assert parsed.count() == raw.count()
    bad_rows = raw.where(~F.col("rows").rlike("^[0-9]+$") | F.col("rows").isNull()).select("line_no")
    assert parsed.join(bad_rows, "line_no", "left_semi").where(F.col("rows").isNotNull()).count() == 0
    assert parsed.where(F.col("missing_hours").isNull() & F.col("date").isNotNull()).count() == 0


def test_upserts_are_idempotent(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    old = AT.read_prior_manifest(load(spark, data_dir, "prior_manifest"))
    new = A.manifest(common.audit(spark, common.daily_rows(spark, data_dir))).where(F.col("date") >= "2024-12-23")
    once = M.upsert_manifest(old, new)
    twice = M.upsert_manifest(once.withColumn("line_no", F.lit(0).cast("long")), new)
    assert rows_of(once) == rows_of(twice)
    report_old = AT.read_prior_report(load(spark, data_dir, "prior_report"))
    merged = M.upsert_report(report_old, report_old.withColumn("position", F.lit(0)))
    assert merged.count() == report_old.select("symbol", "date", "issue").distinct().count()


def test_split_then_compact_conserves_rows(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    history = load(spark, data_dir, "tick_history")
    accepted, rejected = H.split_rows(history)
    assert accepted.count() + rejected.count() == history.count()
    as_daily = accepted.select("symbol", "file_date", F.col("position").alias("seq"), *H.TICK_VALUES)
    combined = H.compact(dedup_ticks(as_daily))
    assert combined.count() == dedup_ticks(as_daily).count()
    per = combined.groupBy("symbol").agg(F.count("*").alias("n"), F.max("position").alias("hi"))
    assert per.where(F.col("hi") != F.col("n") - 1).count() == 0


def test_splice_order(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    out = history_jobs.splice_history(spark, data_dir)
    pieces = [r.piece for r in out.where(F.col("symbol") == "GBPUSD").orderBy("position").collect()]
    runs = [p for i, p in enumerate(pieces) if i == 0 or pieces[i - 1] != p]
    assert runs[:2] == ["base", "gap"] and runs[-1] == "extension"


def test_head_tail_sample(spark, data_root):
    history = load(spark, f"{data_root}/sf0.001", "tick_history")
    head = SMP.head(history, 3).where(F.col("symbol") == "GBPUSD").orderBy("rank").collect()
    assert [r.row_pos for r in head] == [0, 1, 2]
    tail = SMP.tail(history, 3).where(F.col("symbol") == "GBPUSD").orderBy("rank").collect()
    top = history.where(F.col("symbol") == "GBPUSD").agg(F.max("row_pos")).first()[0]
    assert [r.row_pos for r in tail] == [top - 2, top - 1, top]
    assert SMP.head(history, 0).count() == 0
    a = rows_of(SMP.sample(history, 5, 42))
    b = rows_of(SMP.sample(history.repartition(7), 5, 42))
    assert a == b and len(a) == 5 * history.select("symbol").distinct().count()
    big = SMP.sample(history, 10**6, 1)
    assert big.count() == history.count()


def test_empty_report_keeps_header(spark, tmp_path):
    empty = spark.createDataFrame([], "symbol string, date date, issue string, detail string, severity string")
    AT.write_csv(AT.report_text(empty), str(tmp_path / "validation_report.csv"))
    texts = [p.read_text() for p in (tmp_path / "validation_report.csv").glob("part-*")]
    assert texts == ["symbol,date,issue,detail,severity\n"]
