"""Near-duplicate notices across sources, and CPV divisions learnt from titles."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, RegexTokenizer, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from procurelake.sources.store import read_table

BANDS = 16
ROWS_PER_BAND = 5
MIN_SIMILARITY = 0.9


def title_words(title: Column) -> Column:
    """Distinct lower-case words of a title, split on non-letters, one-letter words dropped."""
    words = F.split(F.lower(title), r"[^\p{L}]+")
    return F.array_distinct(F.filter(words, lambda w: F.length(w) > 1))


def minhash_signature(words: Column, size: int = BANDS * ROWS_PER_BAND) -> Column:
    """MinHash signature: for each of ``size`` seeded hashes, the smallest over the words."""
    return F.transform(F.sequence(F.lit(0), F.lit(size - 1)),
                       lambda i: F.array_min(F.transform(words, lambda w: F.xxhash64(w, i))))


def minhash_bands(sig: Column, bands: int = BANDS, rows: int = ROWS_PER_BAND) -> Column:
    """One hash per band of rows consecutive signature entries (``sig`` must be a column)."""
    return F.transform(F.sequence(F.lit(0), F.lit(bands - 1)),
                       lambda b: F.xxhash64(F.slice(sig, b * rows + 1, rows)))


def cross_source_duplicates(tender: DataFrame, min_similarity: float = MIN_SIMILARITY,
                            bands: int = BANDS, rows: int = ROWS_PER_BAND) -> DataFrame:
    """Pairs of notices from different sources with the same deadline day and place and
    near-identical titles, with their exact Jaccard similarity.

    Candidate pairs come from locality-sensitive hashing: two titles share a band
    with probability 1 - (1 - s^rows)^bands, about 0.999999 for s >= 0.9, so no
    block ever has to compare all its members; candidates are then scored exactly.
    """
    base = tender.filter(F.col("notice_deadline").isNotNull() & F.col("performance_country").isNotNull()
                         & F.col("script_name").isNotNull()) \
        .select("posting_id", "script_name", F.to_date("notice_deadline").alias("day"), "performance_country",
                title_words(F.col("notice_title")).alias("words")) \
        .filter(F.size("words") > 0) \
        .withColumn("sig", minhash_signature(F.col("words"), bands * rows))
    banded = base.select("posting_id", "script_name", "day", "performance_country", "words",
                         F.posexplode(minhash_bands(F.col("sig"), bands, rows)).alias("band", "bucket"))
    a = banded.alias("a")
    b = banded.alias("b")
    pairs = a.join(b, (F.col("a.day") == F.col("b.day")) & (F.col("a.performance_country") == F.col("b.performance_country"))
                   & (F.col("a.band") == F.col("b.band")) & (F.col("a.bucket") == F.col("b.bucket"))
                   & (F.col("a.posting_id") < F.col("b.posting_id")) & (F.col("a.script_name") != F.col("b.script_name")))
    cand = pairs.select(F.col("a.posting_id").alias("posting_id_a"), F.col("b.posting_id").alias("posting_id_b"),
                        F.col("a.words").alias("wa"), F.col("b.words").alias("wb")) \
        .dropDuplicates(["posting_id_a", "posting_id_b"])
    sim = F.size(F.array_intersect("wa", "wb")) / F.size(F.array_union("wa", "wb"))
    return cand.select("posting_id_a", "posting_id_b", sim.alias("similarity")) \
        .filter(F.col("similarity") >= min_similarity)


def cpv_labels(cpvs: DataFrame) -> DataFrame:
    """CPV division (first two digits) of each notice's first well-formed code."""
    codes = cpvs.filter(F.col("cpv_code").isNotNull()).select(
        "posting_id", "pos", F.trim("cpv_code").alias("code"))
    first = codes.groupBy("posting_id").agg(F.min(F.struct(F.col("pos").isNull(), "pos", "code")).alias("_f"))
    return first.select("posting_id", F.col("_f.code").alias("code")) \
        .filter(F.col("code").rlike("^[0-9]{8}")).select("posting_id", F.substring("code", 1, 2).alias("label"))


def cpv_from_title(tender: DataFrame, cpvs: DataFrame, holdout_mod: int = 5) -> DataFrame:
    """Multinomial naive Bayes over hashed title words; predicts every titled notice.

    Training notices are the labelled ones whose posting_id is not divisible by
    ``holdout_mod``; the rest are held out for measuring accuracy.  Training is
    one distributed aggregate per label; the model holds labels x 2^16 weights
    whatever the data size.
    """
    titled = tender.filter(F.col("notice_title").isNotNull()).select("posting_id", "notice_title")
    labelled = titled.join(cpv_labels(cpvs), "posting_id", "left")
    train = labelled.filter(F.col("label").isNotNull() & (F.col("posting_id") % holdout_mod != 0))
    indexer = StringIndexer(inputCol="label", outputCol="y", handleInvalid="keep")
    tokens = RegexTokenizer(inputCol="notice_title", outputCol="tokens", pattern=r"[^\p{L}]+", minTokenLength=2)
    tf = HashingTF(inputCol="tokens", outputCol="features", numFeatures=1 << 16)
    nb = NaiveBayes(featuresCol="features", labelCol="y", modelType="multinomial", smoothing=1.0)
    model = Pipeline(stages=[indexer, tokens, tf, nb]).fit(train)
    labels = model.stages[0].labels
    scored = model.transform(labelled.withColumn("label", F.coalesce("label", F.lit(labels[0]))))
    to_label = IndexToString(inputCol="prediction", outputCol="division", labels=labels)
    out = to_label.transform(scored)
    flags = labelled.select("posting_id", F.col("label").isNotNull().alias("is_labelled"))
    return out.select("posting_id", "division", F.array_max(vector_to_array("probability")).alias("score")) \
        .join(flags, "posting_id").select("posting_id", "is_labelled", "division", "score")


def cross_source_duplicates_job(spark: SparkSession, root: str) -> DataFrame:
    return cross_source_duplicates(read_table(spark, root, "tender"))


def cpv_from_title_job(spark: SparkSession, root: str) -> DataFrame:
    return cpv_from_title(read_table(spark, root, "tender"), read_table(spark, root, "notice_cpv_mapping"))
