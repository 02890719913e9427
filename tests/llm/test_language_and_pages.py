import os

from pyspark.sql import functions as F

from cohortspark.llm import jobs, language, main_text


def test_held_out_documents_are_named_rightly(spark, root):
    found = jobs.document_languages(spark, root).join(jobs.table(spark, root, "documents").select("doc_id", "lang"), "doc_id")
    right = found.where("held_out").select(F.avg((F.col("lang") == F.col("lang_pred")).cast("double")), F.avg(F.col("accepted").cast("double"))).first()
    assert right[0] > 0.98 and right[1] > 0.98


# Everyday sentences in languages that the corpus doesn't have.
UNSEEN = {
    "pl": ["Wszyscy ludzie rodzą się wolni i równi.", "Dzisiaj rano poszliśmy na targ, żeby kupić warzywa i chleb.", "Pociąg odjeżdża za dziesięć minut."],
    "fi": ["Kaikki ihmiset syntyvät vapaina ja tasavertaisina.", "Tänään aamulla menimme torille ostamaan vihanneksia.", "Juna lähtee kymmenen minuutin kuluttua."],
    "tr": ["Bütün insanlar hür ve eşit doğarlar.", "Bu sabah sebze ve ekmek almak için pazara gittik.", "Tren on dakika sonra ikinci perondan kalkıyor."],
    "sw": ["Watu wote wamezaliwa huru, hadhi na haki zao ni sawa.", "Leo asubuhi tulikwenda sokoni kununua mboga.", "Treni itaondoka baada ya dakika kumi."],
}


def test_unseen_languages_are_rejected(spark, root):
    documents = jobs.table(spark, root, "documents")
    model = language.train_language_model(documents, F.col("lang"), ~language.held_out())
    accepted = model.predict([text for texts in UNSEEN.values() for text in texts])[2]
    assert accepted.mean() <= 0.1


def test_training_takes_the_labelled_rows_only(spark):
    rows = [(n, f"the {n} and of that {n}", "en") for n in range(40)] + [(n, f"der {n} und die nicht", "de") for n in range(40, 80)]
    others = [(n, text, lang) for n in range(0, 80, 7) for text, lang in ((None, "en"), ("", "de"), ("12 !", None))]
    frames = [spark.createDataFrame(r, "doc_id long, text string, lang string") for r in (rows, rows + others)]
    first, second = (language.train_language_model(f, F.col("lang"), F.lit(True)) for f in frames)
    assert first.languages == second.languages and (first.scores == second.scores).all()


def test_texts_without_letters_are_rejected(spark):
    rows = [(n, f"the {n} and of that {n}", "en") for n in range(40)] + [(n, f"der {n} und die nicht", "de") for n in range(40, 80)]
    rows += [(90, None, "en"), (91, "", "de"), (92, "12 !! ", None), (93, "und der the", None), (94, "ДА", None), (95, "the and " * 50_000, None)]
    documents = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, lang string, score string")
    model = language.train_language_model(documents, F.col("lang"), F.col("doc_id") < 90)
    got = {r.doc_id: r for r in language.identify(documents, model).collect()}
    assert len(got) == len(rows)
    assert all(got[i].lang_pred == "und" and got[i].score == 0 and not got[i].accepted for i in (90, 91, 92))
    assert all(got[i].lang_pred == lang for i, _, lang in rows[:80]) and got[95].lang_pred == "en"
    kept = language.only_accepted(documents, model)
    assert kept.columns == documents.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, r in got.items() if r.accepted}
    assert language.train_language_model(documents.where("lang is null"), F.col("lang"), F.lit(True)) is None
    assert {r.lang_pred for r in language.identify(documents, None).collect()} == {"und"}


# Made-up pages for the parts that surround an article.
ARTICLE = "<h1>A title</h1><p>First  &amp; <b>best</b>\nparagraph, with some words in it.<p>Second one &lt;here&gt; is a little longer, and it ends. <br>So."
EXPECTED = "A title First & best paragraph, with some words in it. Second one <here> is a little longer, and it ends. So."
AROUND = [
    "<html><head><title>T</title><script>var a='<p>no</p>'</script></head><body><header class=top><a href=/>Site</a></header><article>{}</article><footer>&copy; all rights reserved.</footer>",
    "<body><nav><ul><li><a href=1>one</a><li><a href=2>two</a></ul></nav><div class='container'><div id=content class=\"post\">{}</div><aside class=sidebar><h3>More</h3><p>Other stories of the day, and of the week.</p></aside></div></body>",
    "<div class='cookie-notice'><p>We use cookies, as everybody does. Please agree.</p><button>OK</button></div><main><article class=story>{}</article><section class='comments'><h3>2 comments</h3>"
    "<div class=comment><p>I do not agree with this at all, not one word of it.</p></div><div class=comment><p>Me too, it is wrong.</p></div></section></main>",
    "<article class=entry>{}<div class='ad'>Buy this now, it is cheap.</div></article><form><label>Name</label><input name=n><button>Send</button></form><!-- <p>gone</p> --><style>p{{}}</style>",
]


def test_main_text_of_pages_with_clutter(spark):
    rows = [(n, "u", page.format(ARTICLE), "x") for n, page in enumerate(AROUND)] + [(10, None, None, "x"), (11, "v", "", "x"), (12, "v", "<<< <p <a '", None), (0, "u", AROUND[0].format(ARTICLE), "x")]
    got = main_text.main_texts(spark.createDataFrame(rows, "page_id long, url string, html string, text string")).collect()
    assert len(got) == len(rows)
    texts = {r.page_id: r.text for r in got}
    assert {texts[n] for n in range(len(AROUND))} == {EXPECTED}
    assert (texts[10], texts[11]) == ("", "")


def test_unseen_layouts():
    from cohortspark.llm.dom import Page
    from cohortspark.llm.layouts import MARK, labelled_pages

    pages = labelled_pages(150, seed=5)
    right = 0
    for html, text in zip(pages, main_text.extract([p.replace(f" {MARK}", "") for p in pages], main_text.trained_model())):
        page = Page(html)
        main = [MARK in a for a in page.attributes]
        for n, up in enumerate(page.parents):
            main[n] |= up >= 0 and main[up]
        right += text == " ".join(t for t, keep in zip(page.texts, main) if t and keep)
    assert right / len(pages) > 0.93


def test_pipeline_keeps_clean_documents_and_packs_them(spark, tmp_path):
    import corpus_pipeline

    source = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "documents.parquet"))
    item = "Which word of these eleven is the one that nobody else has said before now?"
    source.select("doc_id", F.when(F.col("doc_id") == 7, F.concat("text", F.lit(f" {item} "), "text")).otherwise(F.col("text")).alias("text"), "lang", "source", "n_chars").union(
        source.where("doc_id in (3, 5)").withColumn("doc_id", F.col("doc_id") + 10_000)).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    kept = {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).select("doc_id").distinct().collect()}
    assert not kept & {7, 10_003, 10_005}
    assert len(kept) > 0.8 * source.count()
