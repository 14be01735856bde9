"""The language model's probabilities add up, and context tells words of a class apart."""

import random

import numpy as np
from pyspark.sql import functions as F

from revlens.llm import language_model as lm


def fitted(docs):
    docs = docs.withColumn("text", F.col("text").cast("binary"))
    counts = lm.count_words(docs)
    return counts.toPandas(), lm.train(docs, *lm.place_words(counts, lm.common_words(counts)), counts.count())


def test_probabilities_add_up_to_one(spark):
    rng = random.Random(3)
    texts = [" ".join(f"{rng.choice('abcdefgh')}{int(rng.paretovariate(0.4)) % 20000}" for _ in range(400)) for _ in range(60)]
    counts, model = fitted(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert len(counts) > 3000  # so some words share a slot

    places = np.flatnonzero(model.mass.reshape(-1))
    mass = model.mass.reshape(-1)
    code = model.codes.of(counts["word"].to_numpy(np.int64).view(np.uint64), counts["prefix"].to_numpy())
    hashes, _, offsets = lm.tokens([texts[0].encode(), b"never seen before"])
    context = lm.contexts(hashes, offsets)
    for at in (0, 1, 7, len(hashes) - 1):
        chance = np.zeros(len(mass))
        chance[places] = np.exp(model.log_odds(np.repeat(context[:, at:at + 1], len(places), axis=1), places))
        known = (chance[code] * (counts["n"].to_numpy() + 1) / mass[code]).sum()
        shared = np.arange(len(mass)).reshape(model.mass.shape)[lm.OWN_CLASS:, -lm.HASHED:].reshape(-1)
        unknown = (chance[shared] / mass[shared]).sum()  # one unknown word for each shared slot
        assert abs(known + unknown - 1) < 1e-4
        assert 0 < unknown < 0.5


def test_context_chooses_between_words_of_a_class(spark):
    # "wa0 wb0", "wa1 wb1", ...: all words share their first two bytes with half of the others, and come equally often.
    rng = random.Random(5)
    texts = [" ".join(f"wa{k} wb{k}" for k in (rng.randrange(60) for _ in range(150))) for _ in range(120)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    scores = lm.score_texts(docs.union(spark.createDataFrame([(1000, "wa7 wb7 wa9 wb9 wa30 wb30"), (1001, "wa7 wb9 wa9 wb30 wa30 wb7")], docs.schema)),
                            F.col("doc_id") < 1000)
    found = {r.doc_id: r.score for r in scores.where("doc_id >= 1000").collect()}
    assert found[1000] > found[1001] + 1  # ten times likelier at least
