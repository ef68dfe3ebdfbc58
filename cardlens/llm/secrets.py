"""A ledger of secret scans, so that each text is scanned once per rule version.

Every version of a document is addressed by the SHA-256 of its text. A scan
looks up which rules have already read that text and applies only the others.
The findings in the ledger are then joined back to every document with the text.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardlens.sources.tables import ensure_table


@dataclass(frozen=True)
class Rule:
    """A pattern that takes the longest run.

    The match, or its ``value`` group, has at least ``least`` characters, ``varied`` of them different, which leaves out
    placeholders. Texts without ``holds``, a part of every match, are passed over.
    """

    kind: str
    pattern: str
    version: int = 1
    value: int = 0
    least: int = 1
    varied: int = 1
    holds: str = ""


RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         value=2, least=6),
    Rule("access", r"AKIA[A-Z0-9]{16,}", holds="AKIA"),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----", holds="PRIVATE KEY-----"),
    # Formats that the issuers publish, so that leaked keys can be recognised.
    Rule("github", r"gh[oprsu]_([A-Za-z0-9]{36,})", value=1, varied=8, holds="_"),
    Rule("google", r"AIza([A-Za-z0-9_-]{35,})", value=1, varied=8, holds="AIza"),
    Rule("slack", r"xox[abprs]-([A-Za-z0-9-]{10,})", value=1, varied=6, holds="xox"),
    Rule("stripe", r"[rs]k_live_([A-Za-z0-9]{16,})", value=1, varied=8, holds="k_live_"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.([A-Za-z0-9_-]{20,})", value=1, varied=8, holds=".eyJ"),
    Rule("login_url", r"[a-z]{2,}://[A-Za-z0-9._-]+:([A-Za-z0-9!$%&*+._~-]{6,})@", value=1, varied=4, holds="://"),
)
LEDGER = "blob string, kind string, version int, spans array<struct<start:int,end:int>>"


def matches(text: Column, rule: Rule) -> Column:
    """The length of each match of a rule, the gap before it, and whether its value counts."""
    pattern = F.lit(rule.pattern)
    parts = F.arrays_zip(F.split(text, rule.pattern, -1).alias("gap"), F.regexp_extract_all(text, pattern, F.lit(0)).alias("match"),
                         F.regexp_extract_all(text, pattern, F.lit(rule.value)).alias("value"))

    def measured(part: Column) -> Column:
        kept = F.length(part["value"]) >= rule.least
        if rule.varied > 1:
            kept &= F.size(F.array_distinct(F.split(part["value"], ""))) >= rule.varied
        return F.struct(F.length(part["gap"]).alias("gap"), F.length(part["match"]).alias("size"), kept.alias("kept"))

    found = text.rlike(rule.pattern)
    if rule.holds:
        found = text.contains(rule.holds) & found
    return F.when(found, F.transform(parts, measured)).otherwise(F.array().cast("array<struct<gap:int,size:int,kept:boolean>>"))


def scan_new(docs: DataFrame, ledger: DataFrame | None = None, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Ledger rows (blob, kind, version, spans) for the pairs of text and rule that ``ledger`` lacks.

    Append them to the ledger. A text without findings gets rows with no spans, so it counts
    as scanned. ``docs`` needs a text column; a null text is an empty one.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    blobs = docs.select(F.sha2(text, 256).alias("blob"), text.alias("text"))
    seen = F.array().cast("array<string>")
    blobs = blobs.groupBy("blob").agg(F.first("text").alias("text"))
    if ledger is not None:
        current = F.concat_ws("/", "kind", "version").isin([f"{r.kind}/{r.version}" for r in rules])
        scanned = ledger.where(current).groupBy("blob").agg(F.collect_set("kind").alias("seen"))
        blobs = blobs.join(scanned, "blob", "left")
        seen = F.coalesce(F.col("seen"), seen)
    found = F.array(*(F.struct(F.lit(r.kind).alias("kind"), F.lit(r.version).alias("version"),
                               F.when(~F.array_contains(seen, r.kind), matches(F.col("text"), r)).alias("matches"))
                      for r in rules))
    scans = blobs.select("blob", F.inline(found)).where(F.col("matches").isNotNull())
    # Positions are running sums over the rows of a text, so the time grows with its findings and not with their square.
    pair = ["blob", "kind", "version"]
    placed = scans.select(*pair, F.posexplode_outer("matches").alias("place", "match")).select(*pair, "place", "match.*")
    end = F.sum(F.col("gap") + F.col("size")).over(Window.partitionBy(*pair).orderBy("place")).cast("int")
    span = F.when(F.col("kept"), F.struct((F.col("end") - F.col("size")).alias("start"), "end"))
    return placed.withColumn("end", end).groupBy(*pair).agg(F.sort_array(F.collect_list(span)).alias("spans"))


def update_ledger(docs: DataFrame, path: str, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Scans what the ledger stored at ``path`` lacks, and appends it; returns the whole ledger."""
    spark = docs.sparkSession
    schema = spark.createDataFrame([], LEDGER).schema
    ensure_table(spark, path, schema, [])
    scan_new(docs, spark.read.schema(schema).parquet(path), rules).write.mode("append").parquet(path)
    return spark.read.schema(schema).parquet(path)


def findings(docs: DataFrame, ledger: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """One row per document: doc_id and ``found``, the ledger's findings in its text.

    ``found`` is an array of (start, order, end, kind) in the order of start, then of ``rules``.
    Null ids and repeated rows keep their rows; a null text has no findings.
    """
    order = F.create_map(*(F.lit(x) for i, r in enumerate(rules) for x in (f"{r.kind}/{r.version}", i)))
    hits = (ledger.where(F.size("spans") > 0).withColumn("order", order[F.concat_ws("/", "kind", "version")])
            .where(F.col("order").isNotNull())
            .select("blob", "kind", "order", F.inline("spans")))
    hits = hits.groupBy("blob").agg(F.array_sort(F.collect_set(F.struct("start", "order", "end", "kind"))).alias("found"))
    paths = docs.select("doc_id", F.sha2(F.coalesce(F.col("text"), F.lit("")), 256).alias("blob"))
    none = F.array().cast(hits.schema["found"].dataType)
    return paths.join(hits, "blob", "left").select("doc_id", F.coalesce("found", none).alias("found"))
