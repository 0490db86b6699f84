"""The classifier on texts that it has not seen."""

import random

from tessera.llm.toxicity import THRESHOLD, toxicity_score, train
from tests.llm.helpers import SCHEMA, clashing, documents, prose

#: Made up: words that mark a text as toxic in this test.
INSULTS = ["grumblehead", "nastyface", "foulbrain"]


def corpus(count, first=0):
    pick = random.Random(first)
    texts, labels = [], []
    for i in range(count):
        toxic = i % 4 == 0
        words = prose(pick.randint(5, 60), first + i).split()
        if toxic:
            words.insert(pick.randrange(len(words)), pick.choice(INSULTS))
        texts.append(" ".join(words))
        labels.append((first + i, int(toxic)))
    return texts, labels


def test_held_out_texts(spark):
    texts, labels = corpus(300)
    model = train(documents(spark, texts), spark.createDataFrame(labels, "doc_id long, toxic int"))
    unseen, truth = corpus(200, 10_000)
    docs = clashing(documents(spark, unseen, 10_000)).select("*", toxicity_score(model)("text").alias("toxicity"))
    right = [(r.toxicity >= THRESHOLD) == bool(dict(truth)[r.doc_id]) for r in docs.collect()]
    assert sum(right) >= 0.97 * len(right)


def test_odd_rows(spark):
    texts, labels = corpus(80)
    docs = documents(spark, [*texts, None, "", prose(50_000), texts[0].upper()])
    labels += [(80, None), (81, 7), (9999, 1), (0, 1)]
    model = train(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
    scores = [r.s for r in docs.select("doc_id", toxicity_score(model)("text").alias("s")).orderBy("doc_id").collect()]
    assert all(0 <= s <= 1 for s in scores)
    assert scores[80] == scores[81] and abs(scores[83] - scores[0]) < 1e-9


def test_repeated_ids_count_once(spark):
    texts, labels = corpus(80)
    docs = documents(spark, texts)
    once = train(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
    often = train(docs.unionByName(docs).unionByName(docs.filter("doc_id = 4")),
                  spark.createDataFrame(labels + labels[:9], "doc_id long, toxic int"))
    assert often.slots.tolist() == once.slots.tolist() and often.weights.tolist() == once.weights.tolist()


def test_without_labels_of_both_kinds(spark):
    docs = documents(spark, ["one", "two", None])
    for labels in ([], [(0, 1), (1, 1)], [(0, 0)]):
        model = train(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
        assert len({r.s for r in docs.select(toxicity_score(model)("text").alias("s")).collect()}) == 1
    nothing = spark.createDataFrame([], SCHEMA)
    assert nothing.select(toxicity_score(model)("text")).count() == 0
