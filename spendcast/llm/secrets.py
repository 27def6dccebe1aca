"""Credentials in texts, with the weaker parts that lie beside them.

Some parts are secret enough on their own: assigned passwords and tokens, access
identifiers, long hexadecimal strings.  Others are common in harmless texts and
only matter as parts of a credential: a bare key of 40 characters beside an access
identifier, a service address beside an identifier or an assigned secret.  These
are reported only where the complementary part lies within `SCOPE_CHARS`, which an
interval join on buckets of that width finds out.

All steps are DataFrame expressions; no step needs Python on the executors.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendcast.llm.common import stored, table

#: By kind, in order of report: pattern, the group that must have a least length, and that length.
STRONG = {
    "assign": (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}
WEAK = {
    "key": (r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=_-])", 0, 40),
    "endpoint": (r"https?://[A-Za-z0-9.-]+(?::[0-9]+)?", 0, 1),
}
#: Which strong kinds make a weak part worth reporting.
COMPLEMENTS = {"key": ["access"], "endpoint": ["access", "assign"]}
KINDS = [*STRONG, *WEAK]
SCOPE_CHARS = 200
#: What any text with a strong part matches.
_ANY = r"(?i:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]|AKIA[A-Z0-9]{16}|[0-9a-f]{24}"
_TEXT = ["h1", "h2"]


def _parts(texts: DataFrame, kind: str, pattern: str, group: int, least: int) -> DataFrame:
    """All matches of one kind with their places, counted in code points.

    Matches and the text between them alternate, so their summed lengths are places.
    """
    found = F.arrays_zip(
        F.regexp_extract_all("text", F.lit(pattern), F.lit(0)).alias("match"),
        F.regexp_extract_all("text", F.lit(pattern), F.lit(group)).alias("value"),
        F.split("text", pattern).alias("before"),
    )
    rows = texts.select(*_TEXT, F.posexplode(found).alias("at", "part")).where("part.match is not null")
    so_far = Window.partitionBy(*_TEXT).orderBy("at")
    end = F.sum(F.length("part.before") + F.length("part.match")).over(so_far)
    placed = rows.select(*_TEXT, F.lit(kind).alias("kind"), (end - F.length("part.match")).alias("start"), end.alias("end"), F.length("part.value").alias("long"))
    return placed.where(F.col("long") >= least).drop("long")


def _beside(weak: DataFrame, strong: DataFrame) -> DataFrame:
    """The weak parts with a strong one at most `SCOPE_CHARS` before or after them."""
    bucket = lambda place: F.floor(place / SCOPE_CHARS)
    reach = F.explode(F.sequence(bucket(F.col("start")) - 1, bucket(F.col("end")) + 1))
    held = strong.select(*[F.col(c).alias(f"own_{c}") for c in (*_TEXT, "start", "end")], reach.alias("own_bucket"))
    near = [F.col(c) == F.col(f"own_{c}") for c in (*_TEXT, "bucket")]
    near += [F.col("start") - F.col("own_end") <= SCOPE_CHARS, F.col("own_start") - F.col("end") <= SCOPE_CHARS]
    both = F.explode(F.array_distinct(F.array(bucket(F.col("start")), bucket(F.col("end")))))
    return weak.withColumn("bucket", both).join(held, near, "left_semi").drop("bucket").distinct()


def find_secrets(df: DataFrame, text: str = "text", spans: str = "spans") -> DataFrame:
    """Add an array of (start, kind, end), ordered by start and then kind.

    Places count code points from 0; ends are exclusive.  Equal texts are searched
    once.  Null and empty texts, and those without a strong part, get an empty array.
    """
    hashes = [F.xxhash64(text).alias("h1"), F.xxhash64(F.lit(1), text).alias("h2")]
    suspects = df.where(F.col(text).rlike(_ANY)).select(*hashes, F.col(text).alias("text"))
    texts = stored(suspects.dropDuplicates(_TEXT), "suspect-texts")
    found = {kind: _parts(texts, kind, *how) for kind, how in (STRONG | WEAK).items()}
    strong = stored(reduce(DataFrame.union, [found[kind] for kind in STRONG]), "strong-parts")
    weak = [_beside(found[kind], strong.where(F.col("kind").isin(COMPLEMENTS[kind]))) for kind in WEAK]
    order = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    part = F.struct("start", order.alias("order"), "kind", "end")
    listed = reduce(DataFrame.union, weak, strong).groupBy(*_TEXT).agg(F.sort_array(F.collect_list(part)).alias("_parts"))
    marked = df.withColumns({"_h1": hashes[0], "_h2": hashes[1]})
    joined = marked.join(listed.withColumnsRenamed({"h1": "_h1", "h2": "_h2"}), ["_h1", "_h2"], "left")
    plain = F.transform("_parts", lambda x: F.struct(x["start"].alias("start"), x["kind"].alias("kind"), x["end"].alias("end")))
    return joined.withColumn(spans, F.coalesce(plain, F.array().cast("array<struct<start:bigint,kind:string,end:bigint>>"))).select(*df.columns, spans)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, digest and places of the credentials of every document."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    found = find_secrets(docs).drop("text")
    of = lambda *kinds: F.filter("spans", lambda span: span["kind"].isin(*kinds))
    listed = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    return found.select(
        "doc_id",
        *[F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in KINDS],
        F.sha2(listed(of(*STRONG)), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )
