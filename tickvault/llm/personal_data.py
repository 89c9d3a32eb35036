"""Personal data in text: patterns for direct identifiers, and information-theoretic
sanitisation of the terms that give them away.

A term next to a protected value tells something about it when the two keep
meeting: log2 P(value | term) / P(value) bits. Set against the -log2 P(value) bits
that single the value out, this is the share of its identity that the term
discloses. All counts are of documents, over the whole corpus. Terms above the lower threshold are
generalised, terms above the upper one removed, wherever they occur.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .spans import labelled, replace_spans, with_spans
from .tables import numbered_columns, stage

_LOCAL = "A-Za-z0-9._%+-"
EMAIL = rf"(?:\G|(?<![{_LOCAL}]))[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9]++(?:[\x20-][0-9]++)*+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"

KINDS = ["email", "ip", "card", "phone"]

#: Words before and after a protected value that count as its context.
CONTEXT_WORDS = 5
GENERALISE_AT = 0.75
REMOVE_AT = 0.9
TERM = r"[\p{L}\p{N}]{3,}+"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    n = F.length(digits)

    def add(total: Column, i: Column) -> Column:
        d = F.substring(digits, n - i, F.lit(1)).cast("int")
        doubled = F.when(d > 4, 2 * d - 9).otherwise(2 * d)
        return total + F.when(i % 2 == 1, doubled).otherwise(d)

    return F.aggregate(F.sequence(F.lit(0), n - 1), F.lit(0), add) % 10 == 0


def _is_card(s: Column) -> Column:
    digits = _digits(s["value"])
    return F.when(F.length(digits).between(14, 19), _passes_luhn(digits)).otherwise(False)


_KEEP = {
    "ip": lambda s: s["value"].rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$"),
    "card": _is_card,
    "phone": lambda s: F.length(_digits(s["value"])).between(10, 15),
}


def with_identifiers(docs: DataFrame, text_col: str, out_col: str = "_direct") -> DataFrame:
    """``docs`` plus the labelled spans of email addresses, IPv4 addresses, card and phone numbers."""
    text = F.col(text_col)
    spans = with_spans(
        docs,
        text_col,
        {
            "_email": (EMAIL, text.contains("@")),
            "_ip": (IP, text.rlike(r"[0-9]\.[0-9]")),
            "_card": (CARD, text.rlike(r"[0-9][\x20-]?[0-9]")),
            "_phone": (PHONE, text.contains("+")),
        },
    )
    kept = {k: F.filter(f"_{k}", _KEEP[k]) if k in _KEEP else F.col(f"_{k}") for k in KINDS}
    return spans.withColumn(out_col, labelled(kept)).drop(*(f"_{k}" for k in KINDS))


def _context_terms(text: Column, s: Column) -> Column:
    """The words next to a span, lower-cased, nearest part of the text only."""
    reach = 24 * CONTEXT_WORDS
    before = F.substring(text, F.greatest(F.lit(1), s["start"] + 1 - reach), F.least(F.lit(reach), s["start"]))
    after = F.substring(text, s["end"] + 1, F.lit(reach))
    words = lambda part: F.regexp_extract_all(F.lower(part), F.lit(TERM), F.lit(0))
    return F.concat(F.slice(F.reverse(words(before)), 1, CONTEXT_WORDS), F.slice(words(after), 1, CONTEXT_WORDS))


def disclosing_terms(docs: DataFrame, text_col: str, found_col: str, row_col: str) -> DataFrame:
    """(row, terms) for rows with terms that disclose a protected value; terms are {term, removed}.

    A term is judged once it accompanies the same value in two different texts;
    copies of one text are no evidence by themselves.
    """
    text = F.col(text_col)
    value = lambda s: F.xxhash64(s["kind"], s["value"]).cast("string")
    beside = lambda s: F.transform(_context_terms(text, s), lambda term: F.concat(value(s), F.lit(" "), term))
    # Each document holds a value, or a value with a term, once, however often it repeats them.
    contexts = docs.where(F.size(found_col) > 0).select(
        F.xxhash64(text).alias("text"),
        F.array_distinct(F.transform(found_col, value)).alias("values"),
        F.array_distinct(F.flatten(F.transform(found_col, beside))).alias("pairs"),
    )
    contexts = stage(contexts, "identifier-contexts")
    holding = contexts.select(F.explode("values").alias("value")).groupBy("value").agg(F.count(F.lit(1)).alias("n_value"))
    pairs = (
        contexts.select("text", F.explode("pairs").alias("pair"))
        .groupBy("pair")
        .agg(F.count(F.lit(1)).alias("n_both"), F.min("text").alias("first"), F.max("text").alias("last"))
        .where(F.col("first") < F.col("last"))
        .select(F.substring_index("pair", " ", 1).alias("value"), F.substring_index("pair", " ", -1).alias("term"), "n_both")
    )
    pairs = stage(pairs.join(holding, "value"), "accompanying-terms")
    # Only words that accompany some value are counted over the corpus.
    words = docs.select(
        row_col, F.explode(F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(TERM), F.lit(0)))).alias("term")
    )
    places = stage(words.join(pairs.select("term").distinct(), "term", "left_semi"), "term-places")
    spread = places.groupBy("term").agg(F.count(F.lit(1)).alias("n_term"))
    total = docs.count()
    own_bits = F.log2(F.lit(float(max(total, 2))) / F.col("n_value"))
    told_bits = own_bits + F.log2(F.least(F.lit(1.0), F.col("n_both") / F.col("n_term")))
    disclosing = (
        pairs.join(spread, "term")
        .where(own_bits > 0)
        .groupBy("term")
        .agg(F.max(told_bits / own_bits).alias("share"))
        .where(F.col("share") >= GENERALISE_AT)
        .select("term", (F.col("share") >= REMOVE_AT).alias("removed"))
    )
    return places.join(disclosing, "term").groupBy(row_col).agg(F.collect_list(F.struct("term", "removed")).alias("_terms"))


def find_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` plus ``identifiers`` (direct ones) and ``personal`` (with disclosing terms): labelled spans.

    Null text counts as empty; repeated rows are kept and counted; an empty table
    stays empty. Terms found inside a direct identifier are not reported again.
    Columns named ``identifiers`` or ``personal`` are replaced; names with a leading
    underscore are reserved.
    """
    rows = docs.withColumn("_row", F.xxhash64(*docs.columns))
    found = with_identifiers(rows, text_col, "identifiers")
    terms = stage(disclosing_terms(found, text_col, "identifiers", "_row"), "disclosing-terms")
    joined = found.join(terms, "_row", "left")
    quoted = lambda removed: F.filter("_terms", lambda t: t["removed"] == removed)
    either = lambda removed: F.concat(
        F.lit(r"(?iu)(?<![\p{L}\p{N}])(?:"), F.array_join(F.transform(quoted(removed), lambda t: t["term"]), "|"), F.lit(r")(?![\p{L}\p{N}])")
    )
    spans = with_spans(
        joined,
        text_col,
        {"_cut": (either(True), F.size(quoted(True)) > 0), "_vague": (either(False), F.size(quoted(False)) > 0)},
    )
    outside = lambda s: ~F.exists("identifiers", lambda d: (s["start"] < d["end"]) & (d["start"] < s["end"]))
    extra = labelled({"term": F.filter("_cut", outside), "context": F.filter("_vague", outside)})
    shifted = F.transform(extra, lambda s: s.withField("order", s["order"] + len(KINDS)))
    merged = F.array_sort(F.concat("identifiers", shifted))
    return spans.withColumn("personal", merged).drop("_row", "_terms", "_cut", "_vague")


def _stand_in(s: Column) -> Column:
    """What replaces a span: the kind of an identifier, a rough class for a generalised term, nothing for a removed one."""
    word = F.when(s["value"].rlike("[0-9]"), F.lit("[number]")).otherwise(F.lit("[word]"))
    return F.when(s["kind"] == "term", F.lit("")).when(s["kind"] == "context", word).otherwise(F.concat(F.lit("["), s["kind"], F.lit("]")))


def redact_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with personal data replaced in the text; every row and other column stays."""
    plain, text = numbered_columns(docs, text_col)
    found = find_personal_data(plain, text)
    clean = found.withColumn(text, replace_spans(F.col(text), F.col("personal"), _stand_in))
    return clean.select(plain.columns).toDF(*docs.columns)
