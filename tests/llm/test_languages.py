"""Languages of texts, on held-out documents and on mixtures made up for the tests."""

import os
import random

from pyspark.sql import functions as F

from quarry.llm import languages

SYLLABLES = {"aa": "ka lo mi ten sur vek", "bb": "bru scht oum pfer gni tzo", "cc": "éan çou ière aux ñol ção"}


def talk(rng, lang, n):
    return " ".join("".join(rng.choices(SYLLABLES[lang].split(), k=rng.randrange(1, 4))) for _ in range(n))


def test_held_out_documents_get_their_language(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    known = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    rows = languages.document_languages(spark, folder).where("held_out").join(known, "doc_id").select("lang_pred", "lang").collect()
    assert len(rows) > 2000 and sum(r[0] == r[1] for r in rows) / len(rows) >= 0.99


def test_mixtures_and_odd_texts(spark):
    rng = random.Random(2)
    docs = spark.createDataFrame([(talk(rng, x, 60), x, 0) for x in SYLLABLES for _ in range(40)] + [(None, "aa", 0), ("zzz", None, 0)],
                                 "text string, lang string, n int")
    model = languages.train(docs)
    assert model.names == ["aa", "bb", "cc"]
    mixed = " ".join(talk(rng, "aa", 10) if i % 3 else talk(rng, "cc", 10) for i in range(60))
    texts = [talk(rng, "bb", 5), mixed, None, "", " 12 !\n", talk(rng, "aa", 200_000)]
    df = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "id int, text string, lang string")
    found = {r.id: dict(r.languages) for r in languages.identify(df, model).where("lang = 'kept'").collect()}
    assert set(found[0]) == {"bb"} and set(found[5]) == {"aa"} and found[2] == found[3] == found[4] == {}
    assert set(found[1]) == {"aa", "cc"} and abs(found[1]["aa"] - 2 / 3) < 0.08
    none = languages.train(docs.where("false"))
    assert languages.identify(df, none).where(F.size("languages") > 0).count() == 0


def test_case_and_marks_do_not_matter():
    assert [x.tolist() for x in languages.letter_runs("Ab, cd!")] == [x.tolist() for x in languages.letter_runs("  ab\ncD 7")]
