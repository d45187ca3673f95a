"""Secrets in texts: credential patterns, and strings that look random to character models.

Two Markov models of character pairs, one of random strings and one of ordinary words and
identifiers, are trained from labelled samples.  A long token is reported when the random
model explains it better, by the log-likelihood ratio.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from procurelake.llm.tables import read
from procurelake.session import cut_lineage

#: Pattern, group that holds the secret, and least length of that group, by kind.  Kinds of equal start sort in this order.
BASE = {
    "assign": (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
RANDOM = "random"
TOKEN = r"[A-Za-z0-9+/_=-]{16,}"
#: Words, identifiers and numbers shorter than tokens, which may be secrets themselves.
WORD = r"(?<![A-Za-z0-9_])[A-Za-z0-9_]{6,15}(?![A-Za-z0-9_])"
KINDS = [*BASE, RANDOM]
#: Natural logarithm of the odds that a reported token must exceed.
LEAST_ODDS = 12.0
#: Weight of a character's overall share against what was seen after the character before it.
SMOOTHING = 20.0


def _pieces(rows: DataFrame, kind: str, pattern: str, group: int) -> DataFrame:
    """A row for each match of a pattern: its number, the length of the gap before it, its own, and the secret in it."""
    regex = F.lit(pattern)
    found = rows.filter(F.rlike("text", regex)).select(
        "doc_id", "row_hash", F.split("text", pattern, -1).alias("gap"),
        F.regexp_extract_all("text", regex, F.lit(0)).alias("hit"), F.regexp_extract_all("text", regex, F.lit(group)).alias("value"))
    each = found.select("doc_id", "row_hash", F.posexplode_outer(F.arrays_zip("gap", "hit", "value")).alias("n", "x"))
    return each.filter("x.hit is not null").select(
        "doc_id", "row_hash", F.lit(kind).alias("kind"), "n", F.length("x.gap").alias("gap"), F.length("x.hit").alias("size"), "x.value")


def candidates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(doc_id, row_hash, kind, start, end, value)`` of every pattern match and every long token.

    Positions are code points, ends exclusive.  Tokens that touch a match of a pattern are left out.
    """
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.xxhash64(text_column).alias("row_hash"),
                       F.col(text_column).alias("text"))
    patterns = {kind: (pattern, group) for kind, (pattern, group, _) in BASE.items()} | {RANDOM: (TOKEN, 0)}
    pieces = [_pieces(rows, kind, pattern, group) for kind, (pattern, group) in patterns.items()]
    # Rows that repeat an id and a text bring each match as often.
    found = reduce(DataFrame.unionByName, pieces).distinct()
    end = F.sum(F.col("gap") + F.col("size")).over(Window.partitionBy("doc_id", "row_hash", "kind").orderBy("n"))
    placed = found.select("doc_id", "row_hash", "kind", (end - F.col("size")).alias("start"), end.alias("end"), "value")
    least = F.create_map(*(F.lit(x) for kind, (_, _, n) in BASE.items() for x in (kind, n)))
    placed = placed.filter((F.col("kind") == RANDOM) | (F.length("value") >= least[F.col("kind")]))
    by_start = Window.partitionBy("doc_id", "row_hash").orderBy("start")
    base = F.col("kind") != RANDOM
    reached = F.max(F.when(base, F.col("end"))).over(by_start.rangeBetween(Window.unboundedPreceding, 0))
    following = F.min(F.when(base, F.col("start"))).over(by_start.rangeBetween(0, Window.unboundedFollowing))
    return (placed.withColumn("_reached", reached).withColumn("_next", following)
            .filter(base | (F.coalesce("_reached", F.lit(0)) <= F.col("start")) & (F.coalesce("_next", "end") >= F.col("end")))
            .drop("_reached", "_next"))


def ordinary_words(docs: DataFrame, text_column: str = "text", sample_rows: int = 2000) -> DataFrame:
    """``(value, secret)`` rows of words and numbers from about ``sample_rows`` texts, drawn by a hash of the text."""
    total = max(1, docs.count())
    drawn = docs.filter(F.pmod(F.xxhash64(text_column), F.lit(1_000_003)) <= int(1_000_003 * min(1.0, sample_rows / total)))
    return drawn.select(F.explode_outer(F.regexp_extract_all(text_column, F.lit(WORD), F.lit(0))).alias("value"),
                        F.lit(False).alias("secret"))


def ordinary_forms(words: DataFrame, numbers: int = 5000) -> DataFrame:
    """``(value, secret)`` rows of ordinary strings that are no words: parts of paths and names, dates and numbers.

    Most words stand between separators, as in a path.  ``numbers`` dates and as many numbers of 6 to 16 digits are made
    by rule, so that digits and separators are as ordinary as letters.
    """
    separator = F.coalesce(F.get(F.array(*map(F.lit, "/-_")), F.pmod(F.xxhash64("value"), F.lit(4)).cast("int")), F.lit(""))
    parts = words.select(F.concat(separator, "value", separator).alias("value"), "secret")
    day = F.date_add(F.lit("1990-01-01").cast("date"), (3 * F.col("id")).cast("int"))
    digits = F.lpad(F.abs(F.xxhash64("id") % 10**15).cast("string"), 16, "7")
    made = F.array(F.date_format(day, "yyyy-MM-dd_"), F.date_format(day, "/yyyy/MM/dd/"), F.left(digits, (6 + F.col("id") % 11).cast("int")),
                   F.regexp_replace(digits, "([0-9]{4})(?=[0-9])", "$1-"))
    return parts.unionByName(words.sparkSession.range(numbers).select(F.explode(made).alias("value"), F.lit(False).alias("secret")))


def random_forms(spark: SparkSession, numbers: int = 2000) -> DataFrame:
    """``(value, secret)`` rows of random strings in base 64, made by rule, as few known secrets have its signs."""
    return spark.range(numbers).select(F.base64(F.unhex(F.sha2(F.col("id").cast("string"), 256))).alias("value"), F.lit(True).alias("secret"))


def train(samples: DataFrame) -> list[float]:
    """Log-likelihood ratios of character pairs from ``(value, secret)`` samples, at ``128 * first + second``.

    After a character that a model has seldom seen, it expects characters as often as they occur
    at all.  Only the table of pairs, of fixed size, reaches the driver.
    """
    values = samples.filter("length(value) > 1").groupBy("value", "secret").count()
    pairs = (values.select("secret", "count", F.explode(F.expr("transform(sequence(1, length(value) - 1), i -> substr(value, i, 2))"))
                           .alias("pair")).groupBy("secret", "pair").agg(F.sum("count").alias("n"))
             .filter("pair rlike '^[A-Za-z0-9+/_=-]{2}$'"))
    counts: dict[bool, dict[str, int]] = {True: {}, False: {}}
    for row in pairs.collect():
        counts[row["secret"]][row["pair"]] = row["n"]
    ratios = [0.0] * (128 * 128)
    alphabet = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
    alone = {k: {x: 1 + sum(n.get(y + x, 0) for y in alphabet) for x in alphabet} for k, n in counts.items()}
    alone = {k: {x: n / sum(of.values()) for x, n in of.items()} for k, of in alone.items()}
    for first in alphabet:
        after = {k: sum(n.get(first + x, 0) for x in alphabet) for k, n in counts.items()}
        for second in alphabet:
            shares = {k: (n.get(first + second, 0) + SMOOTHING * alone[k][second]) / (after[k] + SMOOTHING)
                      for k, n in counts.items()}
            ratios[128 * ord(first) + ord(second)] = round(math.log(shares[True] / shares[False]), 3)
    return ratios


def find_secrets(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 least_odds: float = LEAST_ODDS) -> DataFrame:
    """``(doc_id, row_hash, kind, start, end)`` of every secret: pattern matches and random-looking tokens.

    The random model learns from the values that the patterns find and from random strings, the
    other from words of the same texts and from forms such as paths, dates and numbers.  Null and empty texts have no secrets; rows that repeat an id and a text
    are searched once.
    """
    found = cut_lineage(candidates(docs, id_column, text_column))
    known = found.filter(F.col("kind") != RANDOM).select("value", F.lit(True).alias("secret"))
    ordinary = ordinary_words(docs, text_column).join(known.select("value").distinct(), "value", "left_anti")
    ratios = train(known.unionByName(random_forms(docs.sparkSession)).unionByName(ordinary_forms(ordinary)))
    table = f"cast(split('{','.join(f'{x:g}' for x in ratios)}', ',') as array<double>)"
    odds = F.expr(f"""aggregate(sequence(1, length(value) - 1), 0D,
        (sum, i) -> sum + {table}[128 * ascii(substr(value, i, 1)) + ascii(substr(value, i + 1, 1))])""")
    return found.filter((F.col("kind") != RANDOM) | (odds > least_odds)).drop("value")


def secrets_by_document(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Counts and places of secrets for every row of ``docs``; places are ``kind:start:end``, joined by commas."""
    order = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    place = F.struct("start", order.alias("order"), "end", "kind")
    lists = (find_secrets(docs, id_column, text_column).groupBy(F.col("doc_id").alias("_id"), F.col("row_hash").alias("_hash"))
             .agg(F.sort_array(F.collect_list(place)).alias("places")))
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.xxhash64(text_column).alias("row_hash"))
    joined = rows.join(lists, rows["doc_id"].eqNullSafe(lists["_id"]) & (rows["row_hash"] == lists["_hash"]), "left")
    joined = joined.withColumn("places", F.coalesce("places", F.array().cast(lists.schema["places"].dataType)))
    joined_text = "array_join(transform({}, x -> concat_ws(':', x.kind, x.start, x.end)), ',')"
    return joined.select(
        "doc_id", *(F.expr(f"cast(size(filter(places, x -> x.kind = '{kind}')) as long)").alias(f"n_{kind}") for kind in KINDS),
        F.sha2(F.expr(joined_text.format(f"filter(places, x -> x.kind != '{RANDOM}')")), 256).alias("base_sha256"),
        F.expr(joined_text.format("places")).alias("spans"))


def secrets_query(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in all documents."""
    return secrets_by_document(read(spark, root, "documents", "doc_id", "text"))
