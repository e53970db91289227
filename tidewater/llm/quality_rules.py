"""Quality rules on text statistics, all in Spark expressions.

Fixed rules reject very short and very repetitive texts.  The others are judged by
a vector of transformed statistics: for each language and source, the minimum
covariance determinant method finds centre and covariance of the regular majority,
and texts far from it in Mahalanobis distance are rejected.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.session import checkpointed, configure, work_dir

SPACES = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"  # as a class of a regular expression
FEATURES = ["word_length", "symbols", "shouting", "repeats"]
#: Share of each group that the covariance is fitted to, and steps towards it.
CORE, STEPS = 0.75, 4
#: A group with so many texts counts as much as its whole language in the estimate that it
#: is judged by, and a language as much as all texts; smaller ones count less.
GROUP_TEXTS = 300
#: Texts farther than this from the centre are rejected; a regular text of four
#: normally distributed features is so far off once in some hundred million.
DISTANCE = 7.0
#: Least standard deviation of a feature, so that constant ones can be used.
LEAST_SPREAD = 0.05


def _count(text: Column, characters: str) -> Column:
    """How many characters of a regular expression's class ``text`` has."""
    return F.length(F.regexp_replace(text, f"[^{characters}]+", "")).cast("long")


def with_counts(docs: DataFrame) -> DataFrame:
    """Add n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words and n_upper."""
    text = F.coalesce("text", F.lit(""))
    trimmed = F.btrim(text, F.lit(SPACES))
    out = docs.select(
        "*", _count(text, SYMBOLS).alias("n_symbols"), _count(text, r"\p{Lu}").alias("n_upper"),
        F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")).alias("_lines"),
        F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+")).alias("_words"))
    n, words = F.size("_words"), F.col("_words")
    out = out.select("*", F.length(F.bin(n)).alias("_bits"))
    bits, found = F.col("_bits"), F.col("_sorted")
    # a hash of each three-word window, with the window's place in its last bits, in order
    window = lambda word, i: F.call_function("shiftleft", F.xxhash64(word, F.get(words, i + 1), F.get(words, i + 2)), bits) + i
    out = out.select("*", F.sort_array(F.transform(F.slice(words, F.lit(1), F.greatest(n - 2, F.lit(0))), window)).alias("_sorted"))
    same = lambda a, b: F.coalesce(F.call_function("shiftrightunsigned", a.bitwiseXOR(b), bits) == 0, F.lit(False))
    again = F.filter(found, lambda x, i: same(x, F.get(found, i + 1)) | same(x, F.get(found, i - 1)))
    place = lambda x: x.bitwiseAND(F.call_function("shiftleft", F.lit(1).cast("long"), bits) - 1)
    out = out.select("*", F.sort_array(F.transform(again, place)).alias("_found"))
    covered = F.zip_with("_found", F.slice("_found", 2, F.greatest(n, F.lit(1))), lambda a, b: F.least(F.coalesce(b - a, F.lit(3)), F.lit(3)))
    return out.select("*", n.cast("long").alias("n_words"), F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
                      (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
                      F.aggregate(covered, F.lit(0).cast("long"), lambda a, x: a + x).alias("n_repeat_words")
                      ).drop("_lines", "_words", "_bits", "_sorted", "_found")


def with_features(counted: DataFrame) -> DataFrame:
    """Add base_failed and the transformed statistics.  Ratios lean on 50 typical words,
    so that short texts do not look odd by chance."""
    words = F.col("n_words") + 50
    return counted.select(
        "*", ((F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))).alias("base_failed"),
        F.log((F.col("word_chars") + 250) / words).alias("word_length"),
        F.sqrt(F.col("n_symbols") / words).alias("symbols"),
        F.sqrt(F.col("n_upper") / (F.col("word_chars") + 250)).alias("shouting"),
        (F.col("n_repeat_words") / words).alias("repeats"))


def _group(level: int) -> Column:
    names = [F.coalesce(F.col(c).cast("string"), F.lit("\0")) for c in ("lang", "source")[: 2 - level]]
    return F.concat_ws("\x01", F.lit(str(level)), *names)


def _distance(centre: str = "m", factor: str = "l") -> Column:
    """Squared Mahalanobis distance by forward substitution with the Cholesky factor."""
    solved: list[Column] = []
    for i, name in enumerate(FEATURES):
        rest = reduce(lambda x, j: x - F.col(f"{factor}{i}{j}") * solved[j], range(i), F.col(name) - F.col(f"{centre}{i}"))
        solved.append(rest / F.col(f"{factor}{i}{i}"))
    return reduce(lambda a, b: a + b, (x * x for x in solved))


def _factor(moments: DataFrame) -> DataFrame:
    """Add the Cholesky factor l of the covariance c."""
    for i in range(len(FEATURES)):
        for j in range(i + 1):
            rest = reduce(lambda x, k: x - F.col(f"l{i}{k}") * F.col(f"l{j}{k}"), range(j), F.col(f"c{i}{j}"))
            value = F.sqrt(F.greatest(rest + LEAST_SPREAD ** 2, F.lit(LEAST_SPREAD ** 2))) if i == j else rest / F.col(f"l{j}{j}")
            moments = moments.withColumn(f"l{i}{j}", value)
    return moments.drop(*[f"c{i}{j}" for i in range(len(FEATURES)) for j in range(i + 1)])


def fit(features: DataFrame) -> DataFrame:
    """Centre and Cholesky factor for each language and source, each language and all
    texts, as a stored table (``group``, ``texts`` and the estimates).

    ``features`` is read once per step, so it should be stored or checkpointed.
    """
    spark = features.sparkSession
    rows = (features.where("not base_failed").select(*FEATURES, F.explode(F.array(*map(_group, range(3)))).alias("group")))
    size = range(len(FEATURES))

    def stored(estimates: DataFrame) -> DataFrame:
        path = work_dir(spark, "quality_rules")
        # one row per group in one small file, so that its size lets the texts stay where they are
        estimates.repartition(1).write.parquet(path)
        return spark.read.schema(estimates.schema).parquet(path)

    middle = rows.groupBy("group").agg(*[F.percentile_approx(name, 0.5).alias(f"m{i}") for i, name in enumerate(FEATURES)])
    middle = stored(middle)
    away = rows.join(middle, "group").groupBy("group").agg(
        F.count(F.lit(1)).alias("texts"), *[F.first(f"m{i}").alias(f"m{i}") for i in size],
        *[(F.percentile_approx(F.abs(F.col(name) - F.col(f"m{i}")), 0.5) * 1.4826).alias(f"s{i}") for i, name in enumerate(FEATURES)])
    estimates = stored(_factor(away.select("group", "texts", *[f"m{i}" for i in size], *[
        (F.col(f"s{i}") ** 2 if i == j else F.lit(0.0)).alias(f"c{i}{j}") for i in size for j in range(i + 1)])))
    for _ in range(STEPS):  # the core is what lies nearest by the last estimate
        near = rows.join(estimates, "group").withColumn("d", _distance())
        limits = stored(near.groupBy("group").agg(
            F.percentile_approx("d", CORE).alias("limit"), *[F.first(c).alias(c) for c in estimates.columns if c != "group"]))
        core = rows.join(limits, "group").where(_distance() <= F.col("limit"))
        estimates = stored(_factor(core.groupBy("group").agg(
            F.first("texts").alias("texts"), *[F.avg(name).alias(f"m{i}") for i, name in enumerate(FEATURES)],
            # the core of a normal distribution is narrower than the whole
            *[(1.6 * F.covar_pop(FEATURES[i], FEATURES[j])).alias(f"c{i}{j}") for i in size for j in range(i + 1)])))
    return estimates


def judge(features: DataFrame, estimates: DataFrame) -> DataFrame:
    """Add ``distance`` and ``kept`` to texts with features."""
    names = [c for c in estimates.columns if c not in ("group", "texts")]
    for level in (0, 1, 2):
        own = estimates.select(F.col("group").alias(f"_group{level}"), F.struct("texts", *names).alias(f"_e{level}"))
        features = features.withColumn(f"_group{level}", _group(level)).join(own, f"_group{level}", "left")

    def blended(name: str) -> Column:
        value = F.col(f"_e2.{name}")
        for own in ("_e1", "_e0"):
            share = F.col(f"{own}.texts") / (F.col(f"{own}.texts") + GROUP_TEXTS)
            value = F.coalesce(value + share * (F.col(f"{own}.{name}") - value), value)
        return value

    # from a generator, so that filters on the verdict don't repeat the estimates wherever they use them
    solved = features.select("*", F.inline(F.array(F.struct(*[blended(c).alias(f"_{c}") for c in names]))))
    out = solved.withColumn("distance", F.sqrt(_distance("_m", "_l")))
    out = out.withColumn("kept", ~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= DISTANCE))
    return out.select(*[c for c in out.columns if not c.startswith("_")])


def text_quality(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text, lang, source): the counts, base_failed,
    distance and kept.

    A null text has no words.  Null languages and sources are groups of their own.
    Repeated rows count as often as they come; an empty table gives no rows.
    """
    configure(docs.sparkSession)
    features = checkpointed(with_features(with_counts(docs.select("doc_id", "text", "lang", "source"))).drop("text"))
    return judge(features, fit(features)).drop("lang", "source", *FEATURES)


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the rules keep, with their columns as they are."""
    configure(docs.sparkSession)
    path = work_dir(docs.sparkSession, "judged_texts")
    whole = with_features(with_counts(docs.select(F.struct("*").alias("row"), "text", "lang", "source")))
    whole.select("row", "lang", "source", "base_failed", *FEATURES).write.parquet(path)
    features = docs.sparkSession.read.parquet(path)
    return judge(features, fit(features)).where("kept").select("row.*")
