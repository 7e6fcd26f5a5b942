"""Score texts for toxicity with a weighted pattern grammar.

Words fall into classes: insults, whose weights are learned from labelled
documents, threats, the people addressed, negations, and verbs of reported
speech.  Small weighted transducers say how each class changes what an insult or
threat counts: an addressed person raises it, a negation or reported speech
before it lowers it.  Composed into one machine they score whole clauses, and a
document's clauses add up to its score.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.tables import read_table

#: English, German, French and Spanish words of each class but insults.
WORD_CLASSES = {
    "threat": "kill hurt destroy punish töten umbringen verletzen tuer frapper détruire matar golpear destruir",
    "target": "you your yourself he him she her they them du dich dir dein ihr euch tu toi vous votre ton tú ti usted tus",
    "negation": "not never no without nicht nie kein keine ohne pas jamais aucun sans nunca jamás ningún sin",
    "report": "said says wrote called quoted reported sagte schrieb nannte dit écrit appelé dijo escribió llamó",
}
THREAT_WEIGHT = 0.5
#: Most labelled documents to learn from; their words bound the number of insults learned.
SAMPLE_ROWS = 20_000
#: An insult stands in so many toxic documents at least, and is so many times as frequent there as elsewhere.
LEAST_DOCS, LEAST_RATIO = 3, 24

_WORD = re.compile(r"[^\W\d_]+")
_CLAUSE = re.compile(r"[.!?;:\n]+")


@dataclass(frozen=True)
class Transducer:
    """Reads word classes and gives each a factor; a class without an arc keeps the state and the factor 1.

    ``arcs`` maps state and class to the next state, ``factors`` a state to the
    factor of insults and threats read in it, and ``final`` an end state to that
    of the whole clause.
    """

    arcs: dict
    factors: dict = field(default_factory=dict)
    final: dict = field(default_factory=dict)
    start: object = 0

    def __matmul__(self, other: Transducer) -> Transducer:
        """The composition: both machines read the clause and their factors multiply."""
        start, arcs, factors, final = (self.start, other.start), {}, {}, {}
        classes = {kind for _, kind in [*self.arcs, *other.arcs]}
        todo, seen = [start], {start}
        while todo:
            state = todo.pop()
            a, b = state
            factors[state] = self.factors.get(a, 1) * other.factors.get(b, 1)
            final[state] = self.final.get(a, 1) * other.final.get(b, 1)
            for kind in classes:
                following = self.arcs.get((a, kind), a), other.arcs.get((b, kind), b)
                arcs[state, kind] = following
                if following not in seen:
                    seen.add(following)
                    todo.append(following)
        return Transducer(arcs, factors, final, start)

    def score(self, clause: list[tuple[str, float]]) -> float:
        """The sum of the clause's weights times their factors."""
        state, total = self.start, 0.0
        for kind, weight in clause:
            total += weight * self.factors.get(state, 1)
            state = self.arcs.get((state, kind), state)
        return total * self.final.get(state, 1)


INSULT = Transducer({(0, "insult"): 1, (1, "insult"): 1}, factors={1: 1.2})
THREAT = Transducer({(0, "threat"): 1}, factors={1: 1.2})
TARGET = Transducer({(0, "target"): 1}, final={1: 1.5})
NEGATION = Transducer({(0, "negation"): 1, (1, "insult"): 0, (1, "threat"): 0}, factors={1: 0.4})
REPORTED = Transducer({(0, "report"): 1}, factors={1: 0.6})
GRAMMAR = INSULT @ THREAT @ TARGET @ NEGATION @ REPORTED


@dataclass
class ToxicityModel:
    """Insults with their weights, and how a document's sum becomes a probability."""

    insults: dict[str, float]
    slope: float = 1.0
    offset: float = -2.0

    def __post_init__(self):
        self.words = {word: (kind, THREAT_WEIGHT if kind == "threat" else 0.0)
                      for kind, words in WORD_CLASSES.items() for word in words.split()}
        self.words |= {word: ("insult", weight) for word, weight in self.insults.items()}
        self.weighty = {word for word, (_, weight) in self.words.items() if weight}

    def clause_sum(self, text: str | None) -> float:
        """The scores of the text's clauses, added up and dampened."""
        text = (text or "").lower()
        if self.weighty.isdisjoint(_WORD.findall(text)):
            return 0.0
        total = 0.0
        for clause in _CLAUSE.split(text):
            found = [self.words[word] for word in _WORD.findall(clause) if word in self.words]
            if any(weight for _, weight in found):
                total += GRAMMAR.score(found)
        return math.log1p(total)

    def probability(self, total: float) -> float:
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, self.slope * total + self.offset))))


def learn_insults(labelled: DataFrame) -> dict[str, float]:
    """Words that mark toxic documents, weighted by how far they pass ``LEAST_RATIO``, from rows of ``text`` and ``toxic``."""
    words = (labelled.select("toxic", F.explode(F.array_distinct(
        F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}\p{M}]+"), F.lit(0)))).alias("word"))
        .groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("other"))
        .where(F.col("toxic") >= LEAST_DOCS))
    sizes = labelled.agg(F.sum("toxic"), F.sum(1 - F.col("toxic"))).first()
    n_toxic, n_other = (sizes[0] or 0) + 1, (sizes[1] or 0) + 1
    ratio = (F.col("toxic") + 0.5) / n_toxic / ((F.col("other") + 1) / n_other)
    top = words.select("word", F.log(ratio / LEAST_RATIO).alias("weight")).where(F.col("weight") > 0)
    return {row.word: row.weight for row in top.collect()}


def calibrate(totals: np.ndarray, toxic: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and offset of a logistic regression on one feature, held back by a small penalty."""
    features, weights = np.column_stack([totals, np.ones(len(totals))]), np.array([1.0, -2.0])
    for _ in range(steps):
        expected = 1 / (1 + np.exp(-features @ weights))
        slope = features.T @ (toxic - expected) - 0.1 * (weights - [1.0, -2.0])
        curve = (features * (expected * (1 - expected))[:, None]).T @ features + 0.1 * np.eye(2)
        weights = weights + np.clip(np.linalg.solve(curve, slope), -2, 2)
    return float(max(weights[0], 0.1)), float(weights[1])


def train(docs: DataFrame, labels: DataFrame, *, sample_rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Learn from at most about ``sample_rows`` labelled documents, drawn by the hash of their ids.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` ``doc_id`` and ``toxic`` (0
    or 1).  One in four documents is kept from the word weights and sets the
    probabilities.  Rows without an id, text or label are passed over, and
    without toxic examples no word is an insult.
    """
    known = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(
        F.max("toxic").cast("long").alias("toxic"))
    share = min(1.0, sample_rows / max(known.count(), 1))
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000))
    known = known.where(place < F.lit(int(share * 1_000_000))).withColumn("part", F.pmod(F.hash("doc_id"), F.lit(4)))
    labelled = docs.where("text is not null").join(F.broadcast(known), "doc_id").select("text", "toxic", "part")
    model = ToxicityModel(learn_insults(labelled.where("part > 0")))
    rows = labelled.where("part = 0").select(_totals(model)("text").alias("total"), "toxic").toPandas()
    if rows.toxic.nunique() == 2:
        model.slope, model.offset = calibrate(rows.total.to_numpy(float), rows.toxic.to_numpy(float))
    return model


def _totals(model: ToxicityModel):
    shared = SparkSession.active().sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def totals(texts: pd.Series) -> pd.Series:
        return pd.Series([shared.value.clause_sum(text) for text in texts], dtype=float)

    return totals


def toxicity(model: ToxicityModel, text: str | Column) -> Column:
    """The probability that a text is toxic; NULL and empty texts get that of a text without hits."""
    return 1 / (1 + F.exp(-F.least(F.lit(30.0), F.greatest(
        F.lit(-30.0), model.slope * _totals(model)(text) + model.offset))))


def toxicity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document, by a model that saw no label of the held-out fifth."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = train(docs, read_table(spark, data_dir, "labels").where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), toxicity(model, "text").alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))
