"""Quality scores on held-out labels and odd texts."""

import numpy as np
from pyspark.sql import functions as F

from pagepulse.llm import boosted_trees, quality


def test_trees_learn_a_rule_of_two_features():
    random = np.random.default_rng(2)
    rows = random.normal(size=(4000, 3))
    labels = ((rows[:, 0] > 0.3) != (rows[:, 2] > 0)).astype(float)
    model = boosted_trees.fit(rows[:3000], labels[:3000])
    assert ((model.probability(rows[3000:]) > 0.5) == labels[3000:]).mean() > 0.97
    # One row at a time, node by node.
    for row in rows[:20]:
        odds = model.base
        for tree in range(len(model.leaf)):
            node = 0
            while node < model.feature.shape[1]:
                node = 2 * node + 1 + int(row[model.feature[tree, node]] > model.threshold[tree, node])
            odds += model.leaf[tree, node - model.feature.shape[1]]
        assert np.isclose(model.probability(row[None])[0], 1 / (1 + np.exp(-odds)))


def test_trees_without_a_choice_give_the_frequency():
    same = boosted_trees.fit(np.zeros((8, 2)), np.array([1.0] * 6 + [0.0] * 2))
    assert abs(same.probability(np.ones((1, 2)))[0] - 0.75) < 0.05
    assert boosted_trees.fit(np.zeros((0, 2)), np.zeros(0)).probability(np.ones((2, 2))).tolist() == [0.5, 0.5]


def test_held_out_labels_are_predicted(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    scored = quality.run_score_quality(spark, sf001).join(labels, "doc_id").where("held_out").collect()
    assert np.mean([r.predicted == r.quality for r in scored]) > 0.93
    good, bad = ([r.score for r in scored if r.quality == k] for k in (1, 0))
    assert np.mean([[g > b for b in bad] for g in good]) > 0.97  # the better text has the higher score


def test_odd_texts_and_labels(spark):
    texts = [None, "", "\n\n", "☃", "word " * 500_000, "a b. c\nd"] * 2
    schema = "doc_id long, text string, label string, _quality long"
    documents = spark.createDataFrame([(k, t, None, 1) for k, t in enumerate(texts)] + [(None, "x", None, 1)], schema)
    labels = spark.createDataFrame([(0, 1), (1, 0), (2, None), (4, 0), (5, 1), (99, 1), (None, 1)], "doc_id long, quality int")
    for known in labels, labels.limit(0):
        model = quality.train(documents, known)
        scores = documents.select(quality.quality_score(spark, model, F.col("text")).alias("s")).collect()
        assert len(scores) == 13 and all(0 <= r.s <= 1 for r in scores)
        assert scores[0].s == scores[1].s == scores[6].s
    assert quality.keep_good_documents(spark, documents.drop("_quality"), model).count() == 13  # every score is 0.5
    assert quality.train(documents.limit(0), labels).probability(np.zeros((1, quality.STATISTICS))).tolist() == [0.5]


def test_statistics_of_a_text():
    found = quality.statistics("Go go go. 12\nGo go go. 12\n|é|")
    words = [b"Go", b"go", b"go.", b"12", b"Go", b"go", b"go.", b"12", "|é|".encode()]
    assert np.isclose(found[1], np.log1p(len(words)))
    assert found[4] == len(set(words)) / 9 and found[5] == len(set(zip(words, words[1:]))) / 9
    assert found[7:10] == [3, 2 / 3, 0]
    assert np.isclose(sum(found[10:]), 1)  # every byte is of one kind
