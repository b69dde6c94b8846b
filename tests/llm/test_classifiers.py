from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from tests.llm.rows import ODD_TEXTS, documents, sentences
from trendlens.llm.language_id import fit_languages, identify_languages
from trendlens.llm.toxicity import fit_severity, fit_thresholds, grade_severity

# Made-up vocabularies: two invented languages, and invented insults.
NORTH = ["skjold", "vann", "bjerk", "fjell", "kveld", "strand"]
SOUTH = ["amore", "vita", "bella", "canto", "luna", "piazza"]
INSULTS = ["grumblewit", "snotgoblin", "dunderfop"]


def languages(spark, rows, seed):
    return documents(spark, sentences(NORTH, rows, 12, seed), lang="north").unionByName(
        documents(spark, sentences(SOUTH, rows, 12, seed + 1), lang="south").withColumn("doc_id", F.col("doc_id") + rows)
    )


def test_held_out_languages(spark):
    model = fit_languages(languages(spark, 60, 1))
    found = identify_languages(languages(spark, 40, 7), model)
    assert found.where(F.col("lang") != F.col("lang_pred")).count() == 0
    assert found.where(~F.col("lang_score").between(0.3, 1) | F.col("lang_rejected")).count() == 0


def test_unlearned_languages_and_random_letters_are_rejected(spark):
    # Made-up texts: an invented language that the model has not seen, and random letters.
    model = fit_languages(languages(spark, 60, 1))
    other = sentences(["wzgorze", "przyszedl", "ktory", "chleb", "dziwny", "mysz"], 20, 12, 3)
    junk = sentences(list("abcdefghijklmnopqrstuvwxyz"), 20, 80, 4)
    found = identify_languages(documents(spark, other + [t.replace(" ", "") for t in junk]), model)
    assert found.where(~F.col("lang_rejected")).count() == 0


def test_odd_texts_have_a_language_or_none(spark):
    model = fit_languages(languages(spark, 60, 1).unionByName(documents(spark, [None, ""], lang="north")))
    for r in identify_languages(documents(spark, ODD_TEXTS), model).collect():
        lettered = any(c.isalpha() for c in r.text or "")
        assert (r.lang_pred == "und") == (not lettered) and r._found == "extra"
        assert 0 <= r.lang_score <= 1 and (lettered or r.lang_rejected)


def test_language_of_nothing_learned(spark):
    docs = documents(spark, ["some text"], lang=None)
    assert [r.lang_pred for r in identify_languages(docs, fit_languages(docs)).collect()] == ["und"]


def insulted(spark, rows, seed, ids=0):
    clean = sentences(NORTH + SOUTH, 2 * rows, 30, seed)
    toxic = [f"{t} {' '.join(INSULTS[: 1 + k % 3])} end" for k, t in enumerate(clean[:rows])]
    docs = documents(spark, toxic + clean[rows:]).withColumn("doc_id", F.col("doc_id") + ids)
    return docs, docs.select("doc_id", (F.col("doc_id") < ids + rows).cast("int").alias("toxic"))


def test_held_out_toxicity(spark):
    model = fit_severity(*insulted(spark, 80, 3))
    docs, labels = insulted(spark, 40, 9, ids=1000)
    found = grade_severity(docs, model).join(labels.withColumnRenamed("toxic", "label"), "doc_id")
    assert found.where(F.col("toxic").cast("int") != F.col("label")).count() == 0
    milder = found.where("text like '%grumblewit end'").agg(F.max("severity")).first()[0]
    harsher = found.where("text like '%dunderfop end'").agg(F.min("severity")).first()[0]
    assert milder < harsher <= 2


def test_toxicity_of_odd_texts_and_labels(spark):
    docs, labels = insulted(spark, 80, 3)
    more = spark.createDataFrame([(None, 1), (5, None), (10**9, 1)], "doc_id long, toxic int")
    found = grade_severity(documents(spark, ODD_TEXTS), fit_severity(docs, labels.unionByName(more)))
    assert found.where("toxic or severity is null").count() == 0 and found.count() == len(ODD_TEXTS)
    unlearned = fit_severity(docs, labels.where("toxic = 0"))
    assert grade_severity(docs, unlearned).where("severity > 0 or toxic").count() == 0


def test_thresholds_recover_ordered_grades():
    rng = np.random.default_rng(6)
    x = rng.integers(0, 2, (4000, 3)).astype(float)
    score = x @ [2.0, 1.0, 0.0] + rng.logistic(size=4000)
    weights, thresholds = fit_thresholds(x, np.digitize(score, [0.5, 2.0, 3.5]), penalty=0)
    assert np.allclose(weights, [2, 1, 0], atol=0.25) and np.allclose(thresholds, [0.5, 2, 3.5], atol=0.25)


def test_a_language_of_copies_is_learned(spark):
    copies = documents(spark, ["strand fjell kveld vann"] * 3000, lang="north")
    model = fit_languages(copies.unionByName(documents(spark, sentences(SOUTH, 300, 12, 2), lang="south")), sample_rows=100)
    assert set(model.languages) == {"north", "south"}
    found = identify_languages(documents(spark, ["vann strand fjell", "luna bella vita"]), model).orderBy("doc_id").collect()
    assert [r.lang_pred for r in found] == ["north", "south"]


def test_real_sentences_are_known_and_random_letters_are_not(spark, sf001):
    sentences_of = {
        "en": "The weather was fine this morning, so we decided to walk along the river before breakfast.",
        "de": "Die Stadtbibliothek verleiht Bücher, Filme und Musik an alle, die in der Stadt wohnen.",
        "fr": "Il faisait beau ce matin, alors nous avons décidé de marcher le long de la rivière avant le petit déjeuner.",
        "es": "La biblioteca pública presta libros, películas y música a todos los que viven en la ciudad.",
    }
    model = fit_languages(spark.read.parquet(f"{sf001}/documents.parquet"))
    junk = [t.replace(" ", "") for t in sentences(list("abcdefghijklmnopqrstuvwxyz"), 10, 200, 4)]
    rows = identify_languages(documents(spark, [*sentences_of.values(), *junk]), model).orderBy("doc_id").collect()
    assert [(r.lang_pred, r.lang_rejected) for r in rows[:4]] == [(lang, False) for lang in sentences_of]
    assert all(r.lang_rejected for r in rows[4:])
