"""Toxicity scores by weak supervision.

Many weak voters look at each text: a lexicon of insults, and patterns ("a word that begins
with ...") found in a bounded sample of labelled documents.  A generative label model estimates
from the votes on all documents, labelled or not, how often each voter fires on toxic and on
other ones, and which voters fire together within a class and so repeat each other.  The sample
only gives it a start.  Its posteriors label a sample of documents, and a logistic regression
learns from these.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seatwise.llm.storage import keep
from seatwise.llm.texts import NOT_ALPHANUMERIC, Texts, chunks

#: Words that are insults in most contexts.
LEXICON = ("clown", "disgusting", "dumb", "filth", "freak", "fool", "idiot", "idiots", "imbecile", "loser", "losers", "moron",
           "pathetic", "pig", "scum", "stupid", "trash", "ugly", "vermin", "worthless")
#: At most so many labelled documents are read for patterns and rates.
LABELLED_LIMIT = 20_000
#: At most about so many documents are labelled by the voters to train the classifier.
TRAINING_LIMIT = 20_000
#: Labelled toxic documents that a pattern has at least.
MIN_TOXIC = 2
MAX_VOTERS = 128
#: Passes over the votes in which the label model settles.
PASSES = 6
#: The start counts as much as so many documents of each class.
START_WEIGHT = 5
#: How often no voter fires on a toxic and on another document, as a start.
SILENCE = 0.3, 0.9
#: Different sets of votes that one task counts, so that its sums are few beside them.
SETS_PER_TASK = 100_000
#: From this correlation within toxic documents on, two voters repeat each other.
REPEATS = 0.5
MAX_FEATURES = 2048

_PREFIXES = 4, 6


@dataclass
class Model:
    """features: hashes of words and beginnings, in order; a text's score is the logistic
    function of bias plus the weights of those that it has."""
    features: np.ndarray
    weights: np.ndarray
    bias: float


def held_out(doc_id: Column) -> Column:
    """A fifth of the ids, never used for learning."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def _features(texts: Texts, known: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct features: text numbers and feature hashes, or places in `known`."""
    starts, ends, first = texts.runs(NOT_ALPHANUMERIC)
    owner = np.repeat(np.arange(len(texts)), np.diff(first))
    owners, found = [owner], [texts.hashes(starts, ends)]
    for n in _PREFIXES:
        longer = ends - starts > n
        owners.append(owner[longer])
        found.append(texts.hashes(starts[longer], starts[longer] + n) ^ np.uint64(n))
    owner, hashes = np.concatenate(owners), np.concatenate(found)
    if known is not None:
        if not len(known):
            return owner[:0], owner[:0]
        at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
        there = known[at] == hashes
        pairs = np.unique(owner[there] * len(known) + at[there])
        return pairs // len(known), pairs % len(known)
    order = np.lexsort((hashes, owner))
    owner, hashes = owner[order], hashes[order]
    new = np.ones(len(owner), bool)
    new[1:] = (owner[1:] != owner[:-1]) | (hashes[1:] != hashes[:-1])
    return owner[new], hashes[new]


def _batch(**columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([x if isinstance(x, pa.Array) else pa.array(x) for x in columns.values()], names=list(columns))


def _count_by_label(batches):
    """How many toxic and other documents have each feature."""
    for batch in chunks(batches, size=1 << 23):
        owner, feature = _features(Texts(batch["text"], lower=True))
        toxic = batch["toxic"].to_numpy(zero_copy_only=False).astype(np.int64)
        there, place = np.unique(feature, return_inverse=True)
        yield _batch(feature=there.view(np.int64), toxic=np.bincount(place, toxic[owner], len(there)).astype(np.int64),
                     other=np.bincount(place, 1 - toxic[owner], len(there)).astype(np.int64))


def _known_features(known: np.ndarray):
    """Places in `known` of what each text has."""
    def rows(batches):
        for batch in chunks(batches):
            owner, feature = _features(Texts(batch["text"], lower=True), known)
            ends = np.searchsorted(owner, np.arange(batch.num_rows + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(pa.array(ends), pa.array(feature.astype(np.int32)))], names=["features"])
    return rows


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


@dataclass
class LabelModel:
    """rates: how often each voter fires on toxic and on other documents; shared: how far two voters
    repeat each other (0 to 1, 1 with itself); prior: share of toxic documents;
    start: rates in the labelled sample.

    The last voter fires where no other one does.
    """
    start: np.ndarray
    rates: np.ndarray
    shared: np.ndarray
    prior: float

    def _evidence(self, fires: np.ndarray) -> np.ndarray:
        """What each voter adds to the log odds; those that fire together divide what they share."""
        return fires * np.log(self.rates[:, 0] / self.rates[:, 1]) / np.maximum(fires @ self.shared, 1)

    def posterior(self, fires: np.ndarray) -> np.ndarray:
        """Chance that each row of votes is of a toxic document."""
        return _logistic(np.log(self.prior / (1 - self.prior)) + self._evidence(fires).sum(1))

    def posterior_of_others(self, fires: np.ndarray) -> np.ndarray:
        """The same for each voter without itself and what others share with it, so that no voter confirms itself.

        Where no other voter fires, their silence and the labelled sample decide.
        """
        evidence = self._evidence(fires)
        alone = np.clip(1 - fires @ (1 - self.shared), 0, 1)
        silence = np.log(SILENCE[0] / SILENCE[1]) + np.log(self.start[:, 0] / self.start[:, 1])
        return _logistic(np.log(self.prior / (1 - self.prior)) + evidence.sum(1)[:, None] - evidence @ self.shared + alone * silence)


def _fires(row: np.ndarray, voter: np.ndarray, n_rows: int, n: int) -> np.ndarray:
    """Which of n voters fire on each row, and last whether none does."""
    fires = np.zeros((n_rows, n + 1))
    fires[row, voter] = 1
    fires[:, n] = ~fires.any(1)
    return fires


def _expected(model: LabelModel):
    """How many documents, and how many toxic ones as the model sees them, each two voters fire on.

    The last row counts the toxic ones of each voter as the others see them, its last column all.
    """
    def count(batches):
        size = len(model.rates) + 1
        every, toxic = np.zeros((size, size)), np.zeros((size, size))
        for batch in batches:
            votes, n = batch["votes"], batch["n"].to_numpy()
            fires = _fires(votes.value_parent_indices().to_numpy(), votes.flatten().to_numpy(), len(votes), size - 2)
            chance, agreed = model.posterior(fires), (fires * model.posterior_of_others(fires) * n[:, None]).sum(0)
            fires = np.hstack([fires, np.ones((len(fires), 1))])
            every += fires.T @ (fires * n[:, None])
            toxic[:-1] += fires[:, :-1].T @ (fires * (n * chance)[:, None])
            toxic[-1] += [*agreed, n @ chance]
        a, b = np.nonzero(every)
        yield _batch(a=a.astype(np.int32), b=b.astype(np.int32), n=every[a, b], toxic=toxic[a, b])
    return count


def _shared(joint: np.ndarray, total: float) -> np.ndarray:
    """How far voters repeat each other, from how often each two of them fire together in a class."""
    joint = joint / max(total, 1e-9)
    alone = np.diag(joint)
    spread = np.sqrt(np.maximum(alone * (1 - alone), 1e-12))
    correlation = np.minimum((joint - np.outer(alone, alone)) / np.outer(spread, spread), 1)
    shared = np.where(correlation > REPEATS, correlation, 0)
    np.fill_diagonal(shared, 1)
    return shared


def _label_model(votes: DataFrame, start: np.ndarray, prior: float) -> LabelModel:
    """Expectation maximisation over `votes` (votes: numbers of the voters that fire, n: documents).

    start: rates to begin with; `prior` stays.
    """
    start = np.vstack([start, SILENCE])
    model = LabelModel(start, start, np.eye(len(start)), prior)
    for _ in range(PASSES):
        every, toxic = np.zeros((2, len(start) + 1, len(start) + 1))
        sums = votes.mapInArrow(_expected(model), "a int, b int, n double, toxic double").groupBy("a", "b").agg(F.sum("n"), F.sum("toxic"))
        for a, b, n, expected in sums.collect():
            every[a, b], toxic[a, b] = n, expected
        fired = np.stack([toxic[-1], every[-1] - toxic[-1]], axis=1)  # by class; in the last row all documents
        rates = (fired[:-1] + START_WEIGHT * start) / (fired[-1] + START_WEIGHT)
        model = LabelModel(start, rates, _shared(toxic[:-1, :-1], toxic[-1, -1]), prior)
    return model


def _fit_classifier(rows: list[np.ndarray], labels: np.ndarray, n_features: int) -> tuple[np.ndarray, float]:
    """Logistic regression by gradient steps, with a slight pull of weights to zero."""
    at = np.repeat(np.arange(len(rows)), [len(x) for x in rows])
    feature = np.concatenate([*rows, np.zeros(0, np.int64)]).astype(np.int64)
    weights, bias = np.zeros(n_features), 0.0
    squares, bias_square = np.full(n_features, 1e-8), 1e-8
    for _ in range(400):
        error = _logistic(bias + np.bincount(at, weights[feature], len(rows))) - labels
        gradient = np.bincount(feature, error[at], n_features) / len(rows) + 1e-5 * weights
        squares += gradient ** 2
        bias_square += error.mean() ** 2
        weights -= 0.3 * gradient / np.sqrt(squares)
        bias -= 0.3 * error.mean() / np.sqrt(bias_square)
    return weights, float(bias)


def fit(docs: DataFrame, labels: DataFrame) -> Model:
    """Learn from `docs` (doc_id, text) and `labels` (doc_id, toxic 0 or 1) outside the held-out fifth.

    Without any toxic or any other labelled document only the lexicon votes.
    """
    learn = labels.where(~held_out(F.col("doc_id"))).select(F.col("doc_id").alias("_id"), F.col("toxic").cast("int").alias("toxic"))
    learn = learn.where("_id is not null and toxic in (0, 1)").dropDuplicates(["_id"]).orderBy(F.xxhash64("_id"), "_id").limit(LABELLED_LIMIT)
    labelled = docs.select("doc_id", "text").join(F.broadcast(learn), F.col("doc_id") == F.col("_id")).select("text", "toxic")
    counts = labelled.mapInArrow(_count_by_label, "feature long, toxic long, other long").groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
    n = dict(learn.groupBy("toxic").count().collect())
    n_toxic, n_other = n.get(1, 0) + 1, n.get(0, 0) + 1

    lexicon = Texts(pa.array(LEXICON))
    insults = np.unique(lexicon.hashes(lexicon.bounds[:-1], lexicon.bounds[1:]))
    share = (F.col("toxic") + 0.05) / n_toxic / ((F.col("other") + 0.5) / n_other)
    telling = (counts.where(F.col("toxic") >= MIN_TOXIC).withColumn("gain", F.col("toxic") * F.log(share)).where(share > 3)
               .orderBy(F.desc("gain"), "feature").limit(MAX_FEATURES).toPandas())
    rates = {x: (0.3, 0.001) for x in insults.tolist()}
    strong = []
    for row in telling.itertuples():
        feature = int(np.int64(row.feature).view(np.uint64))
        measured = (row.toxic + 0.5) / n_toxic, (row.other + 2) / n_other  # a few chance hits prove little
        if feature in rates:
            rates[feature] = measured
        elif measured[0] > 8 * measured[1] and len(strong) < MAX_VOTERS - len(insults):
            strong.append(feature)
            rates[feature] = measured
    voters = np.array(sorted(rates), np.uint64)
    features = np.union1d(voters, telling["feature"].to_numpy(np.int64).view(np.uint64))

    given = docs.select("text").mapInArrow(_known_features(voters), "features array<int>")
    votes = keep(given.groupBy(F.col("features").alias("votes")).agg(F.count("*").alias("n")))
    sets, total = votes.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    votes = votes.coalesce(1 + sets // SETS_PER_TASK)
    model = _label_model(votes, np.array([rates[x] for x in voters.tolist()]), n_toxic / (n_toxic + n_other))

    part = min(1.0, TRAINING_LIMIT / max(1.0, total * 0.8))
    chosen = docs.where(~held_out(F.col("doc_id")) & (F.pmod(F.xxhash64(F.lit("train"), "doc_id"), F.lit(1_000_000)) < int(part * 1_000_000)))
    rows = [np.array(x[0], np.int64) for x in chosen.select("text").mapInArrow(_known_features(features), "features array<int>").collect()]
    row, feature = np.repeat(np.arange(len(rows)), [len(x) for x in rows]), np.concatenate([*rows, np.zeros(0, np.int64)]).astype(np.int64)
    voter = np.full(len(features), -1)
    voter[np.searchsorted(features, voters)] = np.arange(len(voters))
    votes_there = voter[feature] >= 0
    fires = _fires(row[votes_there], voter[feature][votes_there], len(rows), len(voters))
    posterior = model.posterior(fires)
    if not rows:
        return Model(features, np.zeros(len(features)), 0.0)
    weights, bias = _fit_classifier(rows, posterior, len(features))
    return Model(features, weights, bias)


def _score(model: Model):
    def score(batches):
        for batch in chunks(batches):
            owner, feature = _features(Texts(batch["text"], lower=True), model.features)
            total = model.bias + np.bincount(owner, model.weights[feature], batch.num_rows)
            yield _batch(doc_id=batch["doc_id"], held_out=batch["held_out"], score=_logistic(total))
    return score


def toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per row of `docs` (doc_id, text): held_out, score (0 to 1) and predicted (score >= 0.5).

    Null and empty texts have no features and get the score of a text without insults.
    Repeated rows get equal scores.  Only the text decides the score; further columns are
    not read.
    """
    given = docs.select(F.col("doc_id").cast("long"), "text")
    scored = given.select("doc_id", "text", held_out(F.col("doc_id")).alias("held_out")).mapInArrow(_score(fit(given, labels)), "doc_id long, held_out boolean, score double")
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def toxicity_job(spark: SparkSession, root: str) -> DataFrame:
    """Score all documents."""
    return toxicity(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/labels.parquet"))
