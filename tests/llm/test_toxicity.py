"""The grammar's effects on single clauses, and accuracy on held-out documents made for the test."""

import random

from shoplens.llm.toxicity import GRAMMAR, NEGATION, TARGET, ToxicityModel, toxicity, train

MODEL = ToxicityModel({"fool": 3.0})


def test_context_changes_what_an_insult_counts():
    plain = MODEL.clause_sum("what a fool")
    assert MODEL.clause_sum("you are a fool") > plain
    assert MODEL.clause_sum("that is not a fool") < plain
    assert MODEL.clause_sum("someone wrote fool") < plain
    assert MODEL.clause_sum("not here. a fool") == plain
    assert MODEL.clause_sum(None) == MODEL.clause_sum("you are kind") == 0


def test_composition_multiplies_factors():
    clause = [("target", 0.0), ("negation", 0.0), ("insult", 2.0), ("insult", 2.0)]
    both = TARGET @ NEGATION
    assert both.score(clause) == 1.5 * NEGATION.score(clause)
    assert GRAMMAR.score([]) == 0


def test_held_out_accuracy(spark):
    rng = random.Random(2)
    vocabulary = [f"{a}{b}" for a in "bcdfghkl" for b in ("ado", "emi", "uru", "ola", "ine")]
    insults = ["zork", "glimp", "vrax", "snud"]
    rows = []
    for i in range(600):
        toxic = i % 5 == 0
        words = rng.choices(vocabulary, k=60)
        if toxic:
            for _ in range(4):
                words.insert(rng.randrange(60), rng.choice(insults))
        rows.append((i, " ".join(words), int(toxic)))
    rows += [(600, None, None), (601, "", 0), (None, "zork", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = train(docs.select("doc_id", "text"), docs.select("doc_id", "toxic").where("doc_id % 3 > 0"))
    scored = docs.where("doc_id % 3 = 0 and doc_id < 600").select("toxic", toxicity(model, "text").alias("score"))
    assert all((r.score >= 0.5) == bool(r.toxic) for r in scored.collect())
    assert docs.where("doc_id >= 600").select(toxicity(model, "text").alias("s")).where("s < 0.5").count() == 2


def test_without_labels(spark):
    docs = spark.createDataFrame([(1, "text")], "doc_id long, text string")
    model = train(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert 0 < docs.select(toxicity(model, "text")).first()[0] < 0.5
