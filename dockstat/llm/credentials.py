"""Secrets in texts, with multipart credentials linked across their parts.

Assignments of secrets, cloud access identifiers and long hexadecimal strings are secrets
by themselves. Other parts are weak evidence: a string that looks random, a login or client
identifier, an endpoint. They are reported only where complementary parts stand close to
each other: a random string near an identifier or an endpoint, and those two near a secret.
Near means in one scope, a stretch of 200 characters; the parts meet in an interval join on
document and scope, so each part meets a bounded number of others.

Defined results: a null text is empty; rows that share a ``doc_id`` count as one document;
other columns are ignored. Offsets count code points, ends are exclusive.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockstat import workspace

SCOPE = 200
#: Kind: pattern, the group that is measured, its least length.
STRONG = {
    "assign": (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]{16,}", 0, 16),
}
WEAK = {
    "random": (r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_-]{0,40}[0-9])(?=[0-9+/_-]{0,40}[A-Za-z])[A-Za-z0-9+/_-]{20,}={0,2}", 0, 20),
    "identifier": (r"""(?i:(client_?id|user_?name|login|account))["']?\x20*[:=]\x20*["']?([A-Za-z0-9_.@-]+)""", 2, 3),
    "endpoint": (r"(?:https?|ftp|jdbc:[a-z]+|postgres|mysql|mongodb|redis|amqp)://([A-Za-z0-9_.:@/-]+)", 1, 4),
}
KINDS = [*STRONG, *WEAK]
#: What makes a weak part worth reporting.
COMPLEMENTS = {
    "random": ("access", "identifier", "endpoint"),
    "identifier": ("assign", "hex", "random"),
    "endpoint": ("assign", "access", "hex", "random"),
}


def find_credentials(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``kind``, ``start``, ``end`` of every secret and linked part."""
    text = F.coalesce("text", F.lit(""))
    found = [
        F.when(text.rlike(pattern), _pieces(text, kind, pattern, group, least))
        for kind, (pattern, group, least) in (STRONG | WEAK).items()
    ]
    pieces = documents.select("doc_id", F.explode(F.array(*found)).alias("pieces")).where("pieces is not null")
    pieces = pieces.select("doc_id", F.posexplode("pieces").alias("place", "piece")).select("doc_id", "place", "piece.*")
    before = Window.partitionBy("doc_id", "kind").orderBy("place").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    spans = (
        pieces.dropDuplicates(["doc_id", "kind", "place"])
        .withColumn("end", F.sum(F.col("gap") + F.col("length")).over(before))
        .where("valid")
        .select("doc_id", "kind", (F.col("end") - F.col("length")).alias("start"), "end")
    )
    workspace.shared_dir(documents.sparkSession)
    return _linked(spans.checkpoint())


def _pieces(text: Column, kind: str, pattern: str, group: int, least: int) -> Column:
    """The matches in order, each with the length of the text between it and the last one."""
    matches, measured = (F.regexp_extract_all(text, F.lit(pattern), F.lit(i)) for i in (0, group))
    return F.transform(
        F.arrays_zip(F.split(text, pattern, -1).alias("gap"), matches.alias("match"), measured.alias("measured")),
        lambda x: F.struct(
            F.lit(kind).alias("kind"),
            F.length(x["gap"]).alias("gap"),
            F.coalesce(F.length(x["match"]), F.lit(0)).alias("length"),
            (F.coalesce(F.length(x["measured"]), F.lit(0)) >= least).alias("valid"),
        ),
    )


def _linked(spans: DataFrame) -> DataFrame:
    """All strong spans, and the weak ones near a complementary part and inside no strong one."""
    strong = spans.where(F.col("kind").isin(*STRONG))
    weak = spans.where(F.col("kind").isin(*WEAK)).withColumn("scope", F.expr(f"explode(sequence(start div {SCOPE} - 1, end div {SCOPE} + 1))"))
    other = spans.select("doc_id", *(F.col(c).alias(f"other_{c}") for c in ("kind", "start", "end")), F.expr(f"explode(sequence(start div {SCOPE}, end div {SCOPE}))").alias("scope"))
    near = (F.col("other_start") < F.col("end") + SCOPE) & (F.col("start") < F.col("other_end") + SCOPE)
    apart = (F.col("other_start") >= F.col("end")) | (F.col("start") >= F.col("other_end"))
    complement = F.lit(False)
    for kind, others in COMPLEMENTS.items():
        complement |= (F.col("kind") == kind) & F.col("other_kind").isin(*others)
    pairs = weak.join(other, ["doc_id", "scope"]).where(near)
    linked = (
        pairs.groupBy("doc_id", "kind", "start", "end")
        .agg(F.bool_or(complement & apart).alias("linked"), F.bool_or(~apart & F.col("other_kind").isin(*STRONG)).alias("covered"))
        .where("linked and not covered")
    )
    return strong.union(linked.select(*strong.columns))


def credential_report(documents: DataFrame) -> DataFrame:
    """One row for each document: the numbers of secrets by kind, and all spans in order as
    ``base`` and ``spans``, each ``kind:start:end``, comma-joined."""
    rank = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    span = F.struct("start", rank.alias("rank"), "end", F.concat_ws(":", "kind", "start", "end").alias("text"))

    def joined(condition: Column | None = None) -> Column:
        return F.array_join(F.sort_array(F.collect_list(span if condition is None else F.when(condition, span)))["text"], ",")

    counts = [F.count_if(F.col("kind") == kind).alias(f"n_{kind}") for kind in STRONG]
    report = find_credentials(documents).groupBy("doc_id").agg(*counts, joined(F.col("kind").isin(*STRONG)).alias("base"), joined().alias("spans"))
    return documents.select("doc_id").join(report, "doc_id", "left").na.fill(0).na.fill("")
