"""Credentials in texts, told apart by who owns them.

Fixed patterns find assignments to password-like names, access keys and long
hexadecimal strings. Beyond these, any long string of mixed letters and digits is a
candidate. A credential that is live stays with its owner, whereas sample keys from
manuals are copied all over; so the values of all matches are counted over the whole
corpus by distinct owners and repositories. What many of them hold is an example:
it is no finding of its own, and is left as it is where credentials are masked.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lifetide.llm.columns import unused
from lifetide.runtime import new_run_dir
from lifetide.sources.tables import read_table

#: kind: (pattern, group that holds the credential, its least length, words of which a text has one)
PATTERNS = {
    "assign": (
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12,
        ("password", "passwd", "secret", "token", "api_key", "apikey"),
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 18, ("akia",)),
    "hex": (r"[0-9a-f]{16,}", 0, 16, ()),
}
CANDIDATE = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}"
KINDS = (*PATTERNS, "owned")
SPANS = "array<struct<start:int,kind:int,stop:int,value:string>>"
MASK = "[credential]"


def matches(text: Column, kind: int, pattern: str, group: int, least: int) -> Column:
    """The matches whose credential has ``least`` characters, with their places in code
    points: what lies between matches and the matches themselves add up to the text."""
    whole, value = (F.regexp_extract_all(text, F.lit(pattern), F.lit(g)) for g in (0, group))
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), whole.alias("whole"), value.alias("value"))

    def following(so_far: Column, part: Column) -> Column:
        start = so_far["at"] + F.length(part["gap"])
        stop = start + F.length(part["whole"])
        span = F.struct(start.alias("start"), F.lit(kind).alias("kind"), stop.alias("stop"), part["value"].alias("value"))
        found = F.when(F.length(part["value"]) >= least, F.array(span)).otherwise(F.array().cast(SPANS))
        return F.struct(stop.alias("at"), F.concat(so_far["found"], found).alias("found"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("found"))
    return F.when(text.rlike(pattern), F.aggregate(parts, start, following)["found"]).otherwise(F.array().cast(SPANS))


def pattern_spans(text: Column) -> Column:
    """All spans of PATTERNS by start, then kind."""
    lower = F.lower(text)
    found = []
    for kind, (pattern, group, least, words) in enumerate(PATTERNS.values()):
        spans = matches(text, kind, pattern, group, least)
        if words:
            has = reduce(Column.__or__, [lower.contains(w) for w in words])
            spans = F.when(has, spans).otherwise(F.array().cast(SPANS))
        found.append(spans)
    return F.array_sort(F.concat(*found))


def candidate_spans(text: Column, base: Column) -> Column:
    """Long strings with small and capital letters and digits that no span in ``base`` touches."""
    mixed = lambda s: s["value"].rlike("[0-9].*[0-9]") & s["value"].rlike("[a-z]") & s["value"].rlike("[A-Z]")
    apart = lambda s: ~F.exists(base, lambda b: (b["start"] < s["stop"]) & (s["start"] < b["stop"]))
    return F.filter(matches(text, len(PATTERNS), CANDIDATE, 0, 20), lambda s: mixed(s) & apart(s))


def joined(spans: Column) -> Column:
    """Spans as ``kind:start:end`` with commas between."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["stop"])), ",")


def widely_copied(docs: DataFrame, max_owners: int, max_repositories: int) -> DataFrame:
    """(hash, examples): the values in a text that more owners and repositories hold than allowed.

    docs: (hash, owner, repository, value). A text found in several places counts only in
    the first of them, since copying a document does not publish what it holds.
    """
    # Copies of a text, then places of a value, are combined before values meet, so one found everywhere is cheap.
    texts = docs.groupBy("value", "hash").agg(F.min(F.struct("owner", "repository")).alias("place"))
    places = texts.select("value", "place.owner", "place.repository").distinct()
    held = places.groupBy("value").agg(F.count_distinct("owner").alias("owners"), F.count("*").alias("repositories"))
    examples = held.where((F.col("owners") > max_owners) & (F.col("repositories") > max_repositories))
    return docs.join(examples, "value", "left_semi").groupBy("hash").agg(F.collect_set("value").alias("examples"))


def with_secrets(
    docs: DataFrame, text: str = "text", owner: str = "source", repository: str | None = None,
    into: str = "secrets", max_owners: int = 10, max_repositories: int = 10,
) -> DataFrame:
    """Adds ``into``: the spans of credentials in each text, by start.

    Each is (start, kind, stop, value, live) in code points, kind an index into KINDS. A
    value is an example, not live, if more than ``max_owners`` owners hold it in more than
    ``max_repositories`` repositories of the whole table; without a column for these every
    distinct text is one. Spans of PATTERNS always count, candidates only if live. A null
    text has no spans, null owners count as one, repeated rows get equal spans. ``into``
    must not be a column of the table yet. The values found are written to the work folder.
    """
    if into.lower() in (c.lower() for c in docs.columns):
        raise ValueError(f"the table already has a column {into}")
    body, hashed = F.coalesce(F.col(text), F.lit("")), unused(docs, "text_hash")
    named = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    base = pattern_spans(body)
    spans = F.concat(base, candidate_spans(body, base))

    out = new_run_dir(docs.sparkSession, "credentials")
    docs.select(
        F.xxhash64(body).alias("hash"), named(owner).alias("owner"),
        (named(repository) if repository else F.xxhash64(body).cast("string")).alias("repository"),
        F.explode(F.array_distinct(F.transform(spans, lambda s: s["value"]))).alias("value"),
    ).write.parquet(out)
    common = widely_copied(docs.sparkSession.read.parquet(out), max_owners, max_repositories)

    keyed = docs.withColumn(hashed, F.xxhash64(body)).withColumn(into, spans)
    live = lambda s: ~F.coalesce(F.array_contains(common["examples"], s["value"]), F.lit(False))
    found = F.filter(F.transform(keyed[into], lambda s: s.withField("live", live(s))), lambda s: (s["kind"] < len(PATTERNS)) | s["live"])
    return keyed.join(common, keyed[hashed] == common["hash"], "left").select(*[keyed[c] for c in docs.columns], F.array_sort(found).alias(into))


def masked(text: Column, spans: Column) -> Column:
    """The text with every span replaced; spans that touch are replaced as one."""

    def following(so_far: Column, span: Column) -> Column:
        gap = F.concat(F.substring(text, so_far["at"] + 1, span["start"] - so_far["at"]), F.lit(MASK))
        new = span["start"] >= so_far["at"]
        return F.struct(
            F.greatest(so_far["at"], span["stop"]).alias("at"),
            F.when(new, F.concat(so_far["out"], gap)).otherwise(so_far["out"]).alias("out"),
        )

    done = F.aggregate(spans, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), following)
    return F.when(F.size(spans) > 0, F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text)))).otherwise(text)


def mask_secrets(docs: DataFrame, text: str = "text", length: str = "n_chars", **columns: str | int) -> DataFrame:
    """The same rows with the live credentials in their texts masked, and the length, if the table has it, counted anew.

    Examples that many owners hold stay as they are. columns: as for ``with_secrets``.
    """
    name = unused(docs, "secrets")
    found = with_secrets(docs, text=text, into=name, **columns)
    found = found.withColumn(name, F.filter(name, lambda s: s["live"]))
    found = found.withColumn(text, masked(F.col(text), F.col(name)))
    if length in docs.columns:
        found = found.withColumn(length, F.when(F.size(name) > 0, F.length(text)).otherwise(F.col(length)).cast(docs.schema[length].dataType))
    return found.select(*docs.columns)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of the credentials in every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "source", "lang")
    spans, base = F.col("secrets"), F.filter("secrets", lambda s: s["kind"] < len(PATTERNS))
    count = lambda kind: F.size(F.filter(spans, lambda s: s["kind"] == KINDS.index(kind))).cast("long").alias(f"n_{kind}")
    return with_secrets(docs).select(
        "doc_id", *map(count, PATTERNS), F.sha2(joined(base), 256).alias("base_sha256"), joined(spans).alias("spans"), count("owned"),
        F.size(F.filter(spans, lambda s: ~s["live"])).cast("long").alias("n_examples"),
    )
