"""Secret scan: known secret formats, and strings that pass a battery of randomness tests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from stockcount.llm.common import stored

# Known formats: pattern, its group with the secret, and that group's fewest characters.
FORMATS = {
    "assign": (r"(?i)(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 2, 8),
    "access": (r"AKIA[A-Z0-9]{12,}", 0, 16),
    "hex": (r"[0-9a-f]{32,}", 0, 32),
}
CANDIDATE = r"[A-Za-z0-9+/_-]{20,}"
KINDS = [*FORMATS, "random"]

# Encodings a candidate can be in, most special first: pattern, symbols, and how
# much more often than by chance two symbols of ordinary text agree.
ENCODINGS = [("^[0-9A-Fa-f]+$", 16, 0.6), ("^[A-Z2-7]+$", 32, 1.1), ("^[A-Za-z0-9+/_-]+$", 64, 3.0)]


def matches(text: Column, pattern: str, group: int, fewest: int, kind: str) -> Column:
    """The text cut at all leftmost, non-overlapping matches of ``pattern``; null if there are none.

    An array of ``rank`` (of the kind), ``place``, ``gap`` (characters before
    the match), ``content`` (the match; null behind the last one) and ``fits``, whether
    its ``group`` is long enough.
    """
    parts = F.arrays_zip(F.split(text, pattern).alias("gap"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("secret"))
    return F.when(text.rlike(pattern), F.transform(parts, lambda part, i: F.struct(
        F.lit(KINDS.index(kind)).alias("rank"), i.alias("place"), F.length(part["gap"]).alias("gap"),
        part["match"].alias("content"), (F.length(part["secret"]) >= fewest).alias("fits"))))


def spans(found: DataFrame) -> DataFrame:
    """``row``, ``start``, ``rank``, ``end`` and ``content`` of each fitting match in ``found`` (``row``, ``matches``).

    Positions count characters.  They are running sums over a text's matches and
    the gaps between them, so the work grows with their number, however long
    the text.
    """
    so_far = W.partitionBy("row", "rank").orderBy("place").rowsBetween(W.unboundedPreceding, 0)
    end = F.sum(F.col("gap") + F.coalesce(F.length("content"), F.lit(0))).over(so_far).cast("int")
    return found.select("row", F.inline("matches")).withColumn("end", end).where("fits").select(
        "row", (F.col("end") - F.length("content")).alias("start"), "rank", "end", "content")


def listed(found: Column) -> Column:
    """Spans as ``kind:start:end``, by start and kind, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(F.array_sort(found), lambda s: F.concat_ws(
        ":", F.get(names, s["rank"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def _upper_tail(z: Column) -> Column:
    # A logistic form of the normal distribution's upper tail; off by under 0.0002.
    return 1 / (1 + F.exp(F.least(1.5976 * z + 0.070566 * z * z * z, F.lit(600.0))))


def test_randomness(tokens: DataFrame) -> DataFrame:
    """Add to ``tokens`` (``content``) its ``encoding`` and ``p``, the chance that ordinary text looks as random.

    Chi-squared: uniform symbols agree less often than letters of words do.
    Runs: random strings change between digits, capitals and small letters
    more often than names do.  Serial correlation: neighbours in a random
    string are unrelated, unlike in alphabets and counters; a string that
    fails this test gets ``p`` 1.

    With few symbols, chi-squared alone can't tell a short random string from
    text, so hex and base32 strings are judged by the sum of both tests
    (Stouffer).  In the full alphabet names in mixed case change as often as
    random strings do, so there both tests have to agree.
    """
    symbols = F.split("content", "")
    tokens = tokens.withColumn("symbols", F.filter(symbols, lambda c: c != "")).withColumn("n", F.length("content"))
    encoding, size, excess = F.lit(2), F.lit(64), F.lit(ENCODINGS[-1][2])
    for i, (pattern, k, more) in reversed(list(enumerate(ENCODINGS[:-1]))):
        fits = F.col("content").rlike(pattern)
        encoding, size, excess = (F.when(fits, v).otherwise(o) for v, o in ((i, encoding), (k, size), (more, excess)))
    squares = F.aggregate(F.array_distinct("symbols"), F.lit(0.0), lambda total, c: total + F.pow(
        F.size(F.filter("symbols", lambda x: x == c)).cast("double"), F.lit(2.0)))
    degrees = size - 1
    chi = size / F.col("n") * squares - F.col("n")
    usual = degrees + (F.col("n") - 1) * excess
    spread = F.sqrt(2 * degrees + 4 * (F.col("n") - 1) * excess)
    classes = F.regexp_replace(F.regexp_replace(F.regexp_replace("content", "[0-9+/_-]+", "0"), "[A-Z]+", "A"), "[a-z]+", "a")
    changes = F.length(classes) - 1
    runs = (changes - 0.1 * (F.col("n") - 1)) / F.sqrt(0.09 * (F.col("n") - 1))
    codes = F.transform("symbols", F.ascii)
    mean = F.aggregate(codes, F.lit(0.0), lambda a, x: a + x) / F.col("n")
    tokens = tokens.select("*", encoding.alias("encoding"), ((usual - chi) / spread).alias("chi_z"), runs.alias("runs_z"),
                           codes.alias("codes"), mean.alias("mean"))
    off = F.transform("codes", lambda x: x - F.col("mean"))
    tokens = tokens.withColumn("off", off)
    dot = lambda a, b: F.aggregate(F.zip_with(a, b, lambda x, y: F.coalesce(x * y, F.lit(0.0))), F.lit(0.0), lambda s, x: s + x)
    serial = dot(F.slice("off", F.lit(2), F.col("n")), F.col("off")) / F.greatest(dot(F.col("off"), F.col("off")), F.lit(1e-9))
    unrelated = F.abs(serial) * F.sqrt("n") <= 3
    both = F.greatest(_upper_tail(F.col("chi_z")), _upper_tail(F.col("runs_z")))
    p = F.when(F.col("encoding") < len(ENCODINGS) - 1, _upper_tail((F.col("chi_z") + F.col("runs_z")) / 2 ** 0.5)).otherwise(both)
    return tokens.withColumn("p", F.when(unrelated, p).otherwise(1.0)).drop(
        "symbols", "n", "chi_z", "runs_z", "codes", "mean", "off")


def find_secrets(docs: DataFrame, false_share: float = 0.01) -> DataFrame:
    """Secrets in every row of ``docs`` (``doc_id``, ``text``).

    Known formats are always reported.  Other strings of 20 characters or more
    are tested for randomness, and reported if they pass at a level at which
    about ``false_share`` of them are ordinary text.  This level is set for
    each encoding and length apart (Benjamini-Hochberg over steps of a tenth
    of a decimal), since short strings look random by chance more often.

    Returns ``doc_id``, ``known`` and ``random``: arrays of ``start``, ``rank``
    (of the kind), ``end`` and ``content``.  A null text is empty, repeated rows
    are scanned each, and an empty table gives no rows.
    """
    text = F.coalesce("text", F.lit(""))
    rules = [(*rule, kind) for kind, rule in FORMATS.items()] + [(CANDIDATE, 0, 20, "random")]
    cut = F.flatten(F.array_compact(F.array(*[matches(text, *rule) for rule in rules])))
    found = stored(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", cut.alias("matches")), "secret-matches")
    span = F.struct("start", "rank", "end", "content").alias("span")
    is_known = F.col("rank") < KINDS.index("random")
    # How far known spans reach that start before a candidate ends: beyond its start, they overlap.
    order = W.partitionBy("row").orderBy(F.when(is_known, 2 * F.col("start") + 1).otherwise(2 * F.col("end")))
    reach = F.max(F.when(is_known, F.col("end"))).over(order.rangeBetween(W.unboundedPreceding, W.currentRow))
    placed = stored(spans(found).select("row", span, is_known.alias("known"), reach.alias("reach")), "secret-spans")
    tokens = placed.where("not known and (reach is null or reach <= span.start)")
    tested = test_randomness(tokens.select("row", "span", F.col("span.content").alias("content")))
    group = F.struct("encoding", F.floor(2 * F.log2(F.length("content"))).alias("size"))
    step = F.greatest(F.floor(-10 * F.log10(F.greatest("p", F.lit(1e-30)))), F.lit(0))
    tested = stored(tested.select("row", "span", group.alias("group"), step.alias("step")), "tested-strings")
    # One row per encoding, length and step: a few thousand at most.
    tally = tested.groupBy("group", "step").count()
    above = tally.select("group", F.col("step").alias("s"), F.col("count").alias("c"))
    levels = (tally.join(above, "group").groupBy("group", "step")
              .agg(F.sum(F.when(F.col("s") >= F.col("step"), F.col("c"))).alias("passing"), F.sum("c").alias("all"))
              .where(F.pow(F.lit(10.0), -F.col("step") / 10) <= false_share * F.col("passing") / F.col("all"))
              .groupBy("group").agg(F.min("step").alias("level")))
    random = tested.join(F.broadcast(levels), "group").where("step >= level").select("row", "span", F.lit(False).alias("known"))
    of_kind = lambda known: F.array_sort(F.collect_list(F.when(F.col("known") == known, F.col("span"))))
    kept = placed.where("known").select("row", "span", "known").unionAll(random).groupBy("row").agg(
        of_kind(True).alias("known"), of_kind(False).alias("random"))
    none = F.array().cast(kept.schema["known"].dataType)
    return found.select("row", "doc_id").join(kept, "row", "left").select(
        "doc_id", *[F.coalesce(c, none).alias(c) for c in ("known", "random")])


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where the whole ``documents`` table holds secrets, without the secrets themselves."""
    found = find_secrets(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    count = lambda kind: F.size(F.filter("known", lambda s: s["rank"] == KINDS.index(kind))).cast("long")
    return found.select("doc_id", *[count(kind).alias(f"n_{kind}") for kind in FORMATS],
                        F.sha2(listed(F.col("known")), 256).alias("base_sha256"),
                        listed(F.concat("known", "random")).alias("spans"))
