"""Toxicity scores learned by weak supervision.

Word lists and patterns vote on every text; words that labelled texts show to be
abusive, in whatever language, make one more list.  A generative model estimates from the
votes of all training texts how often each voter speaks up on toxic and on clean
texts, with known labels as anchors, and how far voters repeat one another.  Its
posterior labels train a linear classifier on the single words and votes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.session import checkpointed, configure

from .text_arrays import flat_bytes, lower_ascii, mix, span_hashes, text_slices, word_spans

#: Words of abuse, one list for each voter.
LEXICONS = {
    "mind": "idiot idiots idiotic moron morons moronic stupid imbecile imbeciles dumb dumbass cretin halfwit dimwit brainless fool",
    "worth": "loser losers scum trash garbage vermin worthless useless pathetic filth parasite lowlife waste",
    "contempt": "clown clowns disgusting repulsive vile despicable contemptible revolting creep pig rat coward",
    "swearing": "bastard bitch shit bullshit crap fuck fucking fucker asshole arsehole damned dickhead wanker",
    "threats": "kill murder strangle hang exterminate beat",
    "german": "idiot idioten dummkopf arschloch abschaum trottel vollidiot versager dreckig scheisse wichser widerlich",
    "french": "imbécile crétin connard connasse salaud ordure abruti débile merde minable pourriture dégueulasse",
    "spanish": "idiota imbécil estúpido estúpida basura inútil cabrón gilipollas mierda escoria payaso asqueroso",
}
WORDS = sorted({word for words in LEXICONS.values() for word in words.split()})
PATTERNS = ["two_words", "dense", "after_you", "shouting", "exclamations"]
VOTERS = [*LEXICONS, "learned", *PATTERNS]
LISTS = len(LEXICONS) + 1
#: Texts that the word list and the classifier are fitted to, at most (those of least hash).
SAMPLE = 50_000
#: Words learned from labels, at most; their evidence against chance, in nats, at least.
LEARNED, EVIDENCE = 2_000, 12.0
#: Each gives another order of words, whose least ones tell copies from other texts.
_SALTS = mix(np.arange(1, 9, dtype=np.uint64))

_CAST = "doc_id long, key string, votes int, words array<int>"


def _separators() -> np.ndarray:
    """Flags all bytes that are neither ASCII letters nor part of a wider character."""
    flags = np.ones(256, bool)
    flags[[*range(65, 91), *range(97, 123), *range(128, 256)]] = False
    return flags


def _distinct_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        data, offsets = flat_bytes(batch.column("text"))
        starts, stops, text = word_spans(lower_ascii(data), offsets, _separators())
        hashes = span_hashes(lower_ascii(data), starts, stops)
        edges = np.searchsorted(text, np.arange(batch.num_rows + 1))
        sets = [np.unique(hashes[a:b]) for a, b in zip(edges, edges[1:])]
        rows = [n for n, x in enumerate(sets) if len(x)]
        least = [int(sum(mix(sets[n] ^ salt).min() >> np.uint64(4) for salt in _SALTS)) for n in rows]
        yield pa.record_batch({"least": pa.array(least, pa.int64()),
                               "toxic": batch.column("toxic").take(pa.array(rows, pa.int64())),
                               "words": pa.array([sets[n].view(np.int64) for n in rows], pa.list_(pa.int64()))})


def learn_words(docs: DataFrame, labels: DataFrame) -> np.ndarray:
    """Hashes of the words that mark toxic texts, from a bounded sample of ``labels``.

    Copies of a text, which mostly share their least word hashes, count once."""
    sample = F.broadcast(labels.orderBy(F.xxhash64("doc_id")).limit(SAMPLE))  # under a megabyte
    texts = docs.join(sample, "doc_id").select("text", F.col("toxic").cast("double").alias("toxic"))
    texts = texts.mapInArrow(_distinct_words, "least long, toxic double, words array<long>").dropDuplicates(["least"])
    texts = checkpointed(texts)
    base = texts.agg(F.avg("toxic")).first()[0]
    if not base or base >= 1:
        return np.zeros(0, np.uint64)
    share = (F.col("bad") + 0.01) / (F.col("all") + 0.02)
    evidence = F.col("bad") * F.log(share / base) + (F.col("all") - F.col("bad")) * F.log((1 - share) / (1 - base))
    words = (texts.select("toxic", F.explode("words").alias("word")).groupBy("word")
             .agg(F.sum("toxic").alias("bad"), F.count(F.lit(1)).alias("all"))
             .where((2 * F.col("bad") > F.col("all")) & (evidence > EVIDENCE)).orderBy(F.desc(evidence), "word").limit(LEARNED))
    return np.array([row["word"] for row in words.collect()], np.int64).view(np.uint64)


def _vote(learned: np.ndarray):
    raw = [word.encode() for word in [*WORDS, "you", "your", "this"]]
    ends = np.cumsum([*map(len, raw)])
    given = span_hashes(np.frombuffer(b"".join(raw), np.uint8), ends - [*map(len, raw)], ends)
    learned = np.setdiff1d(learned, given)
    known = np.concatenate([given[: len(WORDS)], learned, given[len(WORDS):]])
    order, size = np.argsort(known), len(WORDS) + len(learned)
    lists = np.zeros((size, LISTS), bool)
    lists[: len(WORDS), :-1] = [[word in words.split() for words in LEXICONS.values()] for word in WORDS]
    lists[len(WORDS):, -1] = True
    return size, lambda batches: _votes(batches, known, order, lists)


def _votes(batches: Iterator[pa.RecordBatch], known: np.ndarray, order: np.ndarray, lists: np.ndarray) -> Iterator[pa.RecordBatch]:
    separators, words = _separators(), len(lists)
    for batch in text_slices(batches):
        data, offsets = flat_bytes(batch.column("text"))
        lower = lower_ascii(data)
        starts, stops, text = word_spans(lower, offsets, separators)
        hashes = span_hashes(lower, starts, stops)
        at = np.minimum(np.searchsorted(known[order], hashes), len(known) - 1)
        found = np.flatnonzero(known[order][at] == hashes)
        word, doc = order[at[found]], text[found]
        count = lambda flags: np.bincount(text, weights=flags, minlength=batch.num_rows) if len(text) else np.zeros(batch.num_rows)
        total = count(np.ones(len(text)))
        abuse = word < words
        hits = np.bincount(doc[abuse], minlength=batch.num_rows)
        you = np.zeros(len(text) + 3, bool)
        for n in (1, 2, 3):
            you[found[~abuse] + n] = True
        votes = np.zeros((batch.num_rows, len(VOTERS)), bool)
        for n in range(LISTS):
            votes[doc[abuse][lists[word[abuse], n]], n] = True
        upper = np.concatenate([[0], np.cumsum((data >= 65) & (data < 91))])
        marks = np.concatenate([[0], np.cumsum(data == 33)])
        near = doc[abuse][you[found[abuse]]]
        votes[near, LISTS + 2] = True
        size = np.maximum(np.diff(offsets), 1)
        for n, flags in ((0, hits > 1), (1, hits * 100 > total), (3, np.diff(upper[offsets]) * 2 > size), (4, np.diff(marks[offsets]) * 50 > size)):
            votes[:, LISTS + n] = flags
        pairs = np.unique(doc[abuse] * words + word[abuse])
        ends = np.searchsorted(pairs, np.arange(batch.num_rows + 1) * words)
        yield pa.record_batch({
            "doc_id": batch.column("doc_id"), "key": batch.column("key"), "votes": (votes @ (1 << np.arange(len(VOTERS)))).astype(np.int32),
            "words": pa.ListArray.from_arrays(ends.astype(np.int32), (pairs % words).astype(np.int32))})


def _bits(votes: np.ndarray) -> np.ndarray:
    return (votes[:, None] >> np.arange(len(VOTERS)) & 1).astype(float)


def label_model(votes: np.ndarray, texts: np.ndarray, toxic: np.ndarray, rounds: int = 50) -> dict[int, float]:
    """Probability that a text with given votes is toxic, for each pattern of votes.

    ``texts`` counts the texts with these votes and this label (nan: none known).
    """
    cast, unknown = _bits(votes), np.isnan(toxic)
    chance = np.where(unknown, np.where(votes & (1 << LISTS) - 1, 0.5, 0.01), toxic)
    for _ in range(rounds):
        logs, rates = [], []
        for side in (1 - chance, chance):  # clean, toxic
            weight = side * texts
            rate = (weight @ cast + 0.1) / (weight.sum() + 1)
            rates.append((rate, weight))
            logs.append((cast * np.log(rate) + (1 - cast) * np.log(1 - rate), np.log(weight.sum() + 1e-9)))
        # voters that agree beyond what the label explains share their weight
        shared = np.zeros((len(VOTERS),) * 2)
        for rate, weight in rates:
            apart = cast - rate
            cover = (apart * weight[:, None]).T @ apart
            shared += np.abs(cover) / np.sqrt(np.outer(cover.diagonal(), cover.diagonal()) + 1e-9) / 2
        np.fill_diagonal(shared, 0)
        odds = (logs[1][0] - logs[0][0]) @ (1 / (1 + shared.sum(1))) + logs[1][1] - logs[0][1]
        new = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
        chance = np.where(unknown, new, toxic)
    return dict(zip(votes.tolist(), new.tolist()))


def _features(votes: np.ndarray, words: list[list[int]], size: int) -> np.ndarray:
    out = np.zeros((len(votes), len(VOTERS) + size + 1), np.float32)
    out[:, : len(VOTERS)], out[:, -1] = _bits(votes), 1
    for row, own in zip(out, words):
        row[len(VOTERS) + np.array(own, int)] = 1
    return out


def fit_linear(features: np.ndarray, target: np.ndarray, ridge: float = 0.1, rounds: int = 25) -> np.ndarray:
    """Weights of a logistic regression on probabilities, by Newton's method."""
    weights = np.zeros(features.shape[1])
    penalty = np.full(len(weights), ridge)
    penalty[-1] = 1e-6
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))
        slope = features.T @ (target - p) - penalty * weights
        curve = (features * (p * (1 - p))[:, None]).T @ features + np.diag(penalty)
        weights += np.linalg.solve(curve, slope)
    return weights


def toxicity_scores(docs: DataFrame, labels: DataFrame, held_out: Column) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, held_out and score (0 to 1).

    ``labels`` (doc_id, toxic) may cover some texts; rows for which ``held_out`` (an
    expression on doc_id) is true teach nothing.  Null and empty texts get the score
    of a text without any vote.  Conflicting labels of one doc_id count by their mean.
    Without labels or texts the word lists alone decide.
    """
    configure(docs.sparkSession)
    rows = docs.select(F.col("doc_id").cast("long"), F.col("doc_id").cast("string").alias("key"), "text")
    known = labels.where("toxic is not null").groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.avg("toxic").alias("toxic"))
    size, vote = _vote(learn_words(rows, known.where(~F.coalesce(held_out, F.lit(False)))))
    cast = checkpointed(rows.mapInArrow(vote, _CAST).withColumn("held_out", F.coalesce(held_out, F.lit(False))))
    taught = cast.where("not held_out")
    # at most 2 ** 14 patterns of votes
    table = taught.join(known, "doc_id", "left").groupBy("votes", "toxic").count().toPandas()
    chances = label_model(table["votes"].to_numpy(np.int64), table["count"].to_numpy(float), table["toxic"].to_numpy(float)) if len(table) else {}
    sample = taught.orderBy(F.xxhash64("key")).limit(SAMPLE).select("votes", "words").toPandas()
    votes = sample["votes"].to_numpy(np.int64)
    weights = fit_linear(_features(votes, [*sample["words"]], size), np.array([chances[v] for v in votes.tolist()]))
    value = lambda n: F.lit(float(weights[n]))
    single = F.array(*[value(len(VOTERS) + n) for n in range(size)])
    total = F.aggregate("words", value(-1), lambda a, n: a + single[n])
    for n in range(len(VOTERS)):
        total = total + F.getbit("votes", F.lit(n)) * value(n)
    return cast.select("doc_id", "held_out", (1 / (1 + F.exp(-total))).alias("score"))
