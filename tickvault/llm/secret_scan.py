"""Secrets in text, told apart by who holds them across the corpus.

Patterns propose candidates. Each candidate's hash is then counted over distinct
owners and repositories, wherever the value stands: one that many owners hold is a
copied example, one that a single owner uses as a credential looks live. Values of live credentials are finally looked
for in all texts, also where nothing around them names them as a secret.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .spans import labelled, with_spans
from .tables import stage

_VALUE = "A-Za-z0-9+/_.=-"
#: The group holds the assigned value.
ASSIGN = rf"""(?i:password|passwd|secret|token|api_?key)["']?\x20*+[:=]\x20*+["']?([{_VALUE}]++)"""
ACCESS = r"AKIA[A-Z0-9]++"
HEX = r"[0-9a-f]{16,}+"
#: A bare word that is long enough to repeat a credential.
BARE = rf"(?<![{_VALUE}])[{_VALUE}]{{12,}}+"
#: The name in front of a value, as in DB_KEY=value; values themselves can end with "=".
NAME = "^.*=(?=[^=]{12})"

KINDS = ["assign", "access", "hex"]
#: From this many owners on, with or without a word that names it, a value is a copied example.
EXAMPLE_OWNERS = 3


def _value(s: Column) -> Column:
    """The credential in a span: the assigned value, without a name or a full stop that ends a sentence."""
    value = F.when(s["kind"] == "assign", F.regexp_extract(s["value"], ASSIGN, 1)).otherwise(s["value"])
    return F.regexp_replace(F.regexp_replace(value, "[.]+$", ""), NAME, "")


def with_candidates(docs: DataFrame, text_col: str) -> DataFrame:
    """``docs`` plus ``_direct``, the labelled spans of the patterns, and ``_bare``, words that may repeat them."""
    text = F.col(text_col)
    spans = with_spans(
        docs,
        text_col,
        {
            "_assign": (ASSIGN, text.rlike(r"(?i)(?:pass|secret|token|api_?key)")),
            "_access": (ACCESS, text.contains("AKIA")),
            "_hex": (HEX, text.isNotNull()),
            "_word": (BARE, text.isNotNull()),
        },
    )
    kept = {
        "assign": F.filter("_assign", lambda s: F.length(F.regexp_extract(s["value"], ASSIGN, 1)) >= 12),
        "access": F.filter("_access", lambda s: F.length(s["value"]) >= 18),
        "hex": F.col("_hex"),
    }
    spans = spans.withColumn("_direct", labelled(kept))
    apart = lambda s: ~F.exists("_direct", lambda d: (s["start"] < d["end"]) & (d["start"] < s["end"]))
    bare = F.transform(labelled({"repeat": F.filter("_word", apart)}), lambda s: s.withField("order", F.lit(len(KINDS))))
    return spans.withColumn("_bare", bare).drop("_assign", "_access", "_hex", "_word")


def exposure(mentions: DataFrame) -> DataFrame:
    """Per credential hash: distinct repositories and owners, and ``example``, ``shared`` or ``live``.

    ``mentions`` holds ``hash``, ``owner``, ``repository`` and ``kind``. All mentions
    count towards an example; a value is shared once several owners use it as a
    credential, so a bare repeat elsewhere leaves it live. Mentions are counted per
    repository first, so a value copied millions of times reaches one task as few rows.
    """
    per_repository = mentions.groupBy("hash", "owner", "repository").agg(
        F.count(F.lit(1)).alias("n"), F.max((F.col("kind") != "repeat").cast("int")).alias("uses")
    )
    per_owner = per_repository.groupBy("hash", "owner").agg(
        F.count(F.lit(1)).alias("repositories"), F.sum("n").alias("n"), F.max("uses").alias("uses")
    )
    held = per_owner.groupBy("hash").agg(
        F.sum("repositories").alias("n_repositories"),
        F.count(F.lit(1)).alias("n_owners"),
        F.sum("n").alias("n_copies"),
        F.sum("uses").alias("n_users"),
    )
    status = F.when(F.col("n_owners") >= EXAMPLE_OWNERS, "example").when(F.col("n_users") > 1, "shared").otherwise("live")
    return held.withColumn("status", status)


def find_secrets(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    owner: Column | None = None,
    repository: Column | None = None,
) -> DataFrame:
    """One row per document: its id and ``secrets``, spans {start, order, end, kind, status, n_owners}.

    Kinds are ``assign``, ``access`` and ``hex``, and ``repeat`` for a bare word equal
    to a live credential. By default the owner is column ``source`` and a
    repository is an owner's texts in one language. Null texts count as empty, null
    owners as one owner; repeated rows return repeated rows, an empty table an
    empty result. Credential values are compared as hashes and never returned.
    """
    owner = F.col("source") if owner is None else owner
    repository = F.col("lang") if repository is None else repository
    text = docs.select(
        F.col(id_col).alias("_id"),
        F.coalesce(owner.cast("string"), F.lit("")).alias("owner"),
        F.coalesce(repository.cast("string"), F.lit("")).alias("repository"),
        F.col(text_col).alias("_text"),
    )
    hashed = lambda spans: F.transform(
        spans,
        lambda s: F.struct(s["start"], s["order"], s["end"], s["kind"], F.sha2(_value(s), 256).alias("hash")),
    )
    found = stage(
        with_candidates(text, "_text").select(
            F.monotonically_increasing_id().alias("_row"),
            "_id",
            "owner",
            "repository",
            hashed("_direct").alias("direct"),
            hashed("_bare").alias("bare"),
        ),
        "secret-candidates",
    )
    direct = found.select("_row", "owner", "repository", F.inline("direct"))
    bare = found.select("_row", "owner", "repository", F.inline("bare"))
    candidates = stage(direct.select("hash").distinct(), "secret-hashes")
    mentions = stage(direct.unionByName(bare.join(candidates, "hash", "left_semi")), "secret-mentions")
    known = stage(exposure(mentions), "secret-exposure")
    judged = mentions.join(known, "hash").where((F.col("kind") != "repeat") | (F.col("status") == "live"))
    per_row = judged.groupBy("_row").agg(
        F.array_sort(F.collect_list(F.struct("start", "order", "end", "kind", "status", "n_owners"))).alias("secrets")
    )
    nothing = F.array().cast(per_row.schema["secrets"].dataType)
    return found.select("_row", "_id").join(per_row, "_row", "left").select(
        F.col("_id").alias(id_col), F.coalesce("secrets", nothing).alias("secrets")
    )
