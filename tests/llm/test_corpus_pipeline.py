"""Made-up documents on their way from raw text to packed sequences."""

from __future__ import annotations

import random

import corpus_pipeline

WORDS = {"en": "the river runs past old stone houses where people trade wool bread and news every market day before rain comes again".split(),
         "es": "la casa blanca mira hacia el mar mientras los barcos vuelven despacio con pescado fresco para todos nuestros vecinos del puerto".split()}


def prose(language: str, seed: int) -> str:
    rng = random.Random(seed)
    return "\n".join(" ".join(rng.choice(WORDS[language]) + rng.choice(["", "", "s", "ly"]) for _ in range(12)) + "." for _ in range(8))


def _kept(spark, folder, rows):
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame([(i, t, lang, "web", len(t or "")) for i, (t, lang) in enumerate(rows)], schema).write.parquet(f"{folder}/documents.parquet")
    return {r.doc_id for r in corpus_pipeline.run(spark, folder).select("doc_id").distinct().collect()}


def test_clean_documents_stay_with_and_without_labels(spark, scratch):
    clean = [prose("en" if i % 2 else "es", i) for i in range(120)]
    rest = [None, "", "12 34 . 56 !?" * 30, clean[0], clean[1] + " ", "| # | $ | " * 60]  # no text, no letters, copies, symbols
    for name, label in (("labelled", lambda i: "en" if i % 2 else "es"), ("unlabelled", lambda i: None)):
        rows = [(t, label(i)) for i, t in enumerate(clean + rest)]
        assert _kept(spark, f"{scratch}/{name}", rows) == set(range(len(clean)))
