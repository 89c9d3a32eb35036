"""The saved trading calendar: read back from Parquet or CSV with the declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas


def load_calendar(spark: SparkSession, path: str) -> DataFrame:
    """A saved calendar; a CSV copy has its date parsed to a plain date (time part dropped)."""
    if path.rstrip("/").endswith(".csv"):
        text = spark.read.option("header", "true").csv(path)
        cols = [F.to_date(F.substring("date", 1, 10)).alias("date")]
        for f in schemas.CALENDAR.fields[1:]:
            c = F.col(f.name).cast(f.dataType)
            # A day without a holiday has the name '', which CSV cannot tell from a missing cell.
            cols.append((F.coalesce(c, F.lit("")) if f.name == "us_holiday_name" else c).alias(f.name))
        return text.select(*cols)
    return spark.read.schema(schemas.CALENDAR).parquet(path)
