"""Toxicity by weak supervision.

Labels on documents are few and partly wrong.  They only serve to find many
small voters: a lexicon of words and a set of patterns (beginnings of words)
that toxic texts use more densely.  A label model then estimates how far each
voter can be trusted and which voters repeat each other, takes the given label
as one more voter, and says how likely each text is toxic.  A linear classifier
learns these likelihoods and scores all texts.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cairn.llm.staging import sample_rows, staged
from cairn.sources.tables import spread

WORDS = re.compile(r"[^\W\d_]+")
# Patterns are beginnings of these lengths; whole words carry a closing space.
BEGINNINGS = range(4, 9)
# Documents of each label that the voters and the classifier are learnt from, and the number of voters.
SAMPLE_PER_LABEL = 5_000
VOTERS = 300
# A voter needs so many toxic texts, in which it is so many times as dense as in others.
LEAST_TEXTS = 3
LEAST_RATIO = 5.0
# Each task keeps the voters of the first so many words it meets, and hands counts on at that many marks.
REMEMBERED = 300_000
ROUNDS = 20
LEAST_CORRELATION = 0.1


def words_of(text: str | None) -> list[str]:
    return WORDS.findall((text or "").lower())


def marks_of(word: str) -> list[str]:
    """The word itself, with a closing space, and its beginnings."""
    return [f"{word} ", *[word[:n] for n in BEGINNINGS if n <= len(word)]]


class Voters(dict):
    """The numbers of the voters that a word belongs to."""

    def __init__(self, marks: list[str]):
        super().__init__()
        self.numbers = {mark: i for i, mark in enumerate(marks)}

    def __missing__(self, word: str) -> tuple[int, ...]:
        found = tuple(self.numbers[mark] for mark in marks_of(word) if mark in self.numbers)
        if len(self) < REMEMBERED:
            self[word] = found
        return found

    def density(self, text: str | None) -> np.ndarray:
        """Each voter's share of the words of a text."""
        words, shares = words_of(text), np.zeros(len(self.numbers))
        for found in filter(None, map(self.__getitem__, words)):
            shares[list(found)] += 1
        return shares / max(len(words), 1)


@dataclass
class ToxicityModel:
    """Voters, the density each has in toxic texts, and the classifier's weights."""

    marks: list[str] = field(default_factory=list)
    usual: np.ndarray = field(default_factory=lambda: np.zeros(0))
    weights: np.ndarray = field(default_factory=lambda: np.zeros(0))
    offset: float = -np.inf

    def features(self, density: np.ndarray) -> np.ndarray:
        """Density in proportion to that of toxic texts; more than twice that tells nothing new."""
        return np.minimum(density / self.usual, 2.0)


def sigmoid(x):
    with np.errstate(over="ignore"):
        return 1 / (1 + np.exp(-x))


def label_model(votes: np.ndarray, labels: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """How likely each text is toxic, from its votes and its given label.

    ``votes`` are 1 where a voter speaks up, else 0, one column for each;
    ``sizes`` says how many texts each row stands for.  How often every voter
    speaks in toxic and in other texts is estimated in turn with the
    likelihoods.  Voters that go together beyond what toxicity explains are
    correlated: k that always agree count as the square root of k.
    """
    ballots = np.column_stack([votes, labels]).astype(float)
    toxic = np.where(labels == 1, 0.9, 0.02)
    for _ in range(ROUNDS):
        sides = np.column_stack([1 - toxic, toxic])
        mass = sides * sizes[:, None]
        rates = (ballots.T @ mass + 0.5) / (mass.sum(axis=0) + 1)
        evidence = ballots * np.log(rates[:, 1] / rates[:, 0]) + (1 - ballots) * np.log((1 - rates[:, 1]) / (1 - rates[:, 0]))
        unexplained = ballots - sides @ rates.T
        together = unexplained.T @ (unexplained * sizes[:, None])
        scale = np.sqrt(np.diag(together)) + 1e-9
        together = together / np.outer(scale, scale)
        voice = 1 / np.sqrt(np.maximum(np.where(together >= LEAST_CORRELATION, together, 0).sum(axis=1), 1))
        toxic = sigmoid(np.log((mass[:, 1].sum() + 1) / (mass[:, 0].sum() + 1)) + evidence @ voice)
    return toxic


def linear_classifier(features: np.ndarray, toxic: np.ndarray, sizes: np.ndarray, penalty: float = 1.0) -> tuple[np.ndarray, float]:
    """Logistic regression on likelihoods, by Newton's method."""
    inputs = np.column_stack([features, np.ones(len(features))])
    weights, ridge = np.zeros(inputs.shape[1]), np.r_[np.full(features.shape[1], penalty), 1e-3]
    for _ in range(ROUNDS):
        guess = sigmoid(inputs @ weights)
        slope = inputs.T @ (sizes * (guess - toxic)) + ridge * weights
        curve = (inputs * (sizes * guess * (1 - guess))[:, None]).T @ inputs + np.diag(ridge)
        weights = weights - np.linalg.solve(curve, slope)
    return weights[:-1], float(weights[-1])


def count_marks(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Occurrences of each mark, texts that hold it, and the words of those texts, by label."""
    counts: dict[tuple[str, int], list[int]] = {}

    def held() -> pd.DataFrame:
        rows = [(*key, *numbers) for key, numbers in counts.items()]
        counts.clear()
        return pd.DataFrame(rows, columns=["mark", "toxic", "n", "texts", "words"])

    for frame in frames:
        for text, toxic in zip(frame["text"], frame["toxic"]):
            words = words_of(text)
            found = Counter(mark for word in words for mark in marks_of(word))
            for mark, n in (*found.items(), ("", len(words))):
                entry = counts.setdefault((mark, toxic), [0, 0, 0])
                entry[0] += n
                entry[1] += 1
                entry[2] += len(words)
            if len(counts) > REMEMBERED:
                yield held()
    yield held()


def find_voters(sample: DataFrame, voters: int) -> pd.DataFrame:
    """The marks that tell toxic texts best: ``mark``, ``usual`` density in toxic texts and ``rare`` density in others."""
    counted = sample.mapInPandas(count_marks, "mark string, toxic int, n long, texts long, words long")
    sums = {f"{c}{toxic}": F.coalesce(F.sum(F.when(F.col("toxic") == toxic, F.col(c))), F.lit(0)) for toxic in (0, 1) for c in ("n", "texts", "words")}
    marks = counted.groupBy("mark").agg(*[total.alias(name) for name, total in sums.items()])
    whole = marks.filter("mark = ''").first()
    ratio = ((F.col("n1") + 0.5) / (whole["n1"] + 1)) / ((F.col("n0") + 0.5) / (whole["n0"] + 1))
    useful = marks.filter((F.col("mark") != "") & (F.col("texts1") >= LEAST_TEXTS)).withColumn("ratio", ratio).filter(F.col("ratio") >= LEAST_RATIO)
    best = useful.withColumn("worth", F.col("texts1") * F.log("ratio")).orderBy(F.desc("worth"), "mark").limit(8 * voters).toPandas()
    # Of nested beginnings with the same counts the longest says it all.
    best["size"] = best["mark"].str.len()
    best["stem"] = best["mark"].str[: BEGINNINGS[0]]
    best = best.sort_values(["worth", "size"], ascending=False).drop_duplicates(["stem", "n0", "n1", "texts1"]).head(voters)
    return pd.DataFrame({"mark": best["mark"], "usual": best["n1"] / best["words1"], "rare": (best["n0"] + 0.5) / (whole["n0"] + 1)})


def learn_toxicity(
    docs: DataFrame, labels: DataFrame, row_id: str = "doc_id", text: str = "text", toxic: str = "toxic", per_label: int = SAMPLE_PER_LABEL, voters: int = VOTERS
) -> ToxicityModel:
    """Learn from at most ``per_label`` labelled documents of each kind, picked by a hash of their ids.

    Labels that are null or belong to no document are left out.  Without labels
    of both kinds there are no voters, and all texts get the same score: the
    share of toxic labels (0 without any).
    """
    known = labels.filter(F.col(toxic).isNotNull()).select(row_id, (F.col(toxic) > 0).cast("int").alias("toxic"))
    given = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    if len(given) < 2:
        return ToxicityModel(offset=np.inf if given.get(1) else -np.inf)
    chosen = sample_rows(known, row_id, per_label, within="toxic")
    sample = staged(docs.select(row_id, F.col(text).alias("text")).join(F.broadcast(chosen), row_id).select("text", "toxic"), "labelled")
    sample = spread(sample)
    best = find_voters(sample, voters)
    model = ToxicityModel(best["mark"].tolist(), best["usual"].to_numpy())
    marks = model.marks

    def densities(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known_voters = Voters(marks)
        for frame in frames:
            rows = [(label, len(words_of(content)), known_voters.density(content)) for content, label in zip(frame["text"], frame["toxic"])]
            yield pd.DataFrame(rows, columns=["toxic", "words", "density"])

    seen = sample.mapInPandas(densities, "toxic int, words long, density array<double>").toPandas()
    if seen["toxic"].nunique() < 2:
        return ToxicityModel(offset=np.inf if (seen["toxic"] == 1).any() else -np.inf)
    density, label = np.array(seen["density"].tolist()).reshape(len(seen), len(marks)), seen["toxic"].to_numpy()
    sizes = label * given[1] / (label == 1).sum() + (1 - label) * given[0] / (label == 0).sum()
    # A voter speaks up where its density is likelier in toxic texts than in others; long texts hold any word now and then.
    rare = best["rare"].to_numpy()
    leaning = seen["words"].to_numpy()[:, None] * (density * np.log(np.maximum(model.usual / rare, 1.01)) - np.maximum(model.usual - rare, 0))
    likely = label_model((density > 0) & (leaning > 0), label, sizes)
    # Scaled so that the penalty means the same for any number of labels.
    model.weights, model.offset = linear_classifier(model.features(density), likely, sizes * len(seen) / sizes.sum())
    return model


def toxicity_of(docs: DataFrame, model: ToxicityModel, text: str = "text") -> Column:
    """A column expression over ``docs``: how likely each whole text is toxic, from 0 to 1.

    Null, empty and wordless texts score as texts without any voter do.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known = shared.value
        voters = Voters(known.marks)
        for texts in batches:
            found = [float(sigmoid(known.features(voters.density(content)) @ known.weights + known.offset)) for content in texts]
            yield pd.Series(found, dtype="float64")

    return score.asNondeterministic()(F.col(text))
