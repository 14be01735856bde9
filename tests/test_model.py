"""Rating model: learns a signal when the text carries one (held-out accuracy)."""

from __future__ import annotations

import random

from revlens.operators import model


def test_learns_rating_words(spark):
    # Made-up reviews: the rating is carried by a few words among filler words.
    rng = random.Random(7)
    words = {1: ["awful", "broken"], 2: ["poor", "meh"], 3: ["okay", "average"], 4: ["good", "nice"],
             5: ["excellent", "perfect"]}
    filler = ["phone", "case", "box", "the", "it", "was", "screen", "delivery"]
    rows = []
    for i in range(3000):
        stars = rng.choice([1, 2, 3, 4, 5, 5, 5])
        text = " ".join(rng.sample(filler, 4) + [rng.choice(words[stars])] + rng.sample(filler, 2))
        rows.append((f"https://shop.example/dp/P{i % 37}", i // 10, i % 10, 1, f"{stars}.0", text))
    rows.append(("https://shop.example/dp/P0", 999, 0, 1, None, "no rating"))
    rows.append(("https://shop.example/dp/P0", 999, 1, 1, "4.5", None))
    raw = spark.createDataFrame(rows, "product_url string, page_no int, position int, crawl_id long, "
                                      "stars string, text string")
    typed = raw.select("product_url", "page_no", "position", "crawl_id",
                       model.fx.type_stars("stars").alias("stars"), "text")
    prepared = model.prepare(typed)
    scored = model.score(model.train(prepared), prepared)
    assert scored.count() == len(rows)
    acc = model.held_out_accuracy(scored).first()
    assert acc.held_out > 400
    assert acc.accuracy > 0.9 > acc.baseline_accuracy
    splits = {r.split for r in scored.where("page_no = 999").collect()}
    assert splits == {"unrated"}


def test_scores_every_stored_record(spark, sf_odd):
    scored = model.stars_from_text(spark, sf_odd)
    n = spark.read.parquet(f"{sf_odd}/review_records.parquet").count()
    assert scored.count() == n
    assert scored.where("predicted_stars is null").count() == 0
