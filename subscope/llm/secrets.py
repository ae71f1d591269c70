"""Secrets in texts, and who owns them, with DataFrame expressions only.

Patterns find candidates.  How widely a value is spread over the corpus then
tells a published example from a live credential: the number of distinct
owners of each value's hash.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from subscope.llm.frames import written

# Kind, pattern, the group that holds the value, and the least length of that group.
# Kinds after the first three are reported only where they aren't shared examples.
KINDS: list[tuple[str, str, int, int]] = [
    ("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]+", 0, 24),
    ("private", r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]+", 0, 60),
    ("signed", r"eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 0, 30),
    ("prefixed", r"\b(?:gh[opsu]|xox[abp]|sk|rk|pk)[_-][A-Za-z0-9_-]+", 0, 20),
]
BASE_KINDS = 3
# A text without any of these holds no candidate; the check costs less than the patterns.
_MAY_HOLD = (r"(?i:password|passwd|secret|token|api_?key)|AKIA[A-Z0-9]{16}|[0-9a-f]{24}|-----BEGIN |eyJ|"
             r"\b(?:gh[opsu]|xox[abp]|sk|rk|pk)[_-]")


def may_hold_secrets(text: Column) -> Column:
    return F.coalesce(text.rlike(_MAY_HOLD), F.lit(False))


def _spans(text: str, order: int) -> Column:
    """Leftmost non-overlapping matches of one kind, too short ones dropped.

    The pieces between the matches and the matches themselves, measured in
    characters and summed up, give the positions.
    """
    kind, pattern, group, least = KINDS[order]
    quoted = pattern.replace("\\", "\\\\").replace("'", "\\'")
    return F.expr(f"""
        aggregate(
            arrays_zip(split({text}, '{quoted}', -1),
                       regexp_extract_all({text}, '{quoted}', 0),
                       regexp_extract_all({text}, '{quoted}', {group})),
            named_struct('at', 0, 'found', cast(array() as
              array<struct<start: int, ord: int, end: int, kind: string, value: string>>)),
            (a, x) -> if(x.`1` is null, a, named_struct(
              'at', a.at + length(x.`0`) + length(x.`1`),
              'found', if(length(x.`2`) < {least}, a.found, array_append(a.found, named_struct(
                'start', a.at + length(x.`0`), 'ord', {order},
                'end', a.at + length(x.`0`) + length(x.`1`), 'kind', '{kind}', 'value', x.`2`))))),
            a -> a.found)""")


def find_secrets(docs: DataFrame, owner: str = "source", most_owners: int = 2) -> DataFrame:
    """The secrets of every document, each marked as live or as a shared example.

    ``docs`` needs ``doc_id``, ``text`` and the ``owner`` column (a repository,
    site or account); other columns are ignored, and every row gives one row.  A
    value is taken for a published example (``shared``) if it occurs with more than
    ``most_owners`` owners.  In how many documents doesn't matter: a live token in the
    page template of one site stands on all of its pages.  Spans of all kinds are
    given, shared ones too; :func:`reported` says which of them belong in a report.

    Returns ``doc_id`` and ``secrets``: an array of ``start`` and ``end`` (in
    characters, end exclusive), ``ord``, ``kind`` and ``shared``, in order of start
    and kind.  Null and empty texts have none.  Rows without an owner count as
    one owner together.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       F.coalesce(F.col(owner).cast("string"), F.lit("")).alias("owner"), "text")
    every = F.flatten(F.array(*(_spans("text", k) for k in range(len(KINDS)))))
    scanned = written(docs.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", "owner",
        F.when(may_hold_secrets(F.col("text")), every).alias("spans"))
        .withColumn("spans", F.transform("spans", lambda s: F.struct(
            s["start"], s["ord"], s["end"], s["kind"], F.unhex(F.sha2(s["value"], 256)).alias("value")))), "candidates")
    candidates = scanned.select("row", "doc_id", "owner", F.explode("spans").alias("span")).select(
        "row", "doc_id", "owner", "span.*")

    usage = candidates.select("value", "owner").distinct().groupBy("value").agg(
        (F.count("*") > most_owners).alias("shared"))
    judged = (candidates.join(usage, "value")
              .groupBy("row").agg(F.array_sort(F.collect_list(
                  F.struct("start", "ord", "end", "kind", "shared"))).alias("secrets")))
    return scanned.select("row", "doc_id").join(judged, "row", "left").select(
        "doc_id", F.coalesce("secrets", F.expr(
            "cast(array() as array<struct<start: int, ord: int, end: int, kind: string, shared: boolean>>)")).alias("secrets"))


def reported(secrets: str = "secrets") -> Column:
    """The secrets that belong in a report: shared examples only of the first three kinds."""
    return F.filter(secrets, lambda s: ~s["shared"] | (s["ord"] < BASE_KINDS))


def mask_secrets(docs: DataFrame, **options) -> DataFrame:
    """The documents with every secret replaced, with all their columns.

    A live one becomes ``<secret>``, a shared example ``<example-secret>``; where
    secrets overlap, the first replaces them all.  ``n_chars``, if there is such
    a column, is counted anew where the text changes.  Only texts that may hold a
    secret are joined with what was found; the others pass through.  Rows
    without ``doc_id`` are masked too, as rows that repeat one are.
    """
    held = may_hold_secrets(F.col("text"))
    # The row travels as a whole, so its columns may have any names.
    touched = written(docs.where(held).select(F.monotonically_increasing_id().alias("id"), F.struct(*docs.columns).alias("doc")),
                      "may-hold-secrets")
    owner = options.get("owner", "source")
    found = find_secrets(touched.select(F.col("id").alias("doc_id"), F.col("doc.text").alias("text"),
                                        F.col("doc").getField(owner).alias(owner)), **options)
    masked = F.expr("""
        aggregate(secrets, named_struct('at', 0, 'text', ''),
          (a, s) -> if(s.start < a.at, named_struct('at', greatest(a.at, s.end), 'text', a.text),
            named_struct('at', s.end, 'text', concat(a.text, substring(doc.text, a.at + 1, s.start - a.at),
                                                     if(s.shared, '<example-secret>', '<secret>')))),
          a -> concat(a.text, substring(doc.text, a.at + 1)))""")
    changed = touched.join(found.where("size(secrets) > 0").toDF("id", "secrets"), "id", "left").select(
        "doc", F.when(F.col("secrets").isNotNull(), masked).alias("masked"))
    new = {"text": F.col("masked")}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.length("masked").cast(docs.schema["n_chars"].dataType)
    return docs.where(~held).unionByName(changed.select(*(
        F.coalesce(new.get(name, F.lit(None)), F.col("doc").getField(name)).alias(name) for name in docs.columns)))
