"""Named jobs over the text tables: each takes the session and the tables' folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark.llm import decontaminate, id_files, language, main_text, packing, quality, search, simhash, tokens, warc, whitening
from cohortspark.session import new_folder


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of every document, and whether it is longer than 512 tokens."""
    counts = tokens.token_counts(table(spark, root, "documents"), tokens.tokenizer_path("byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > 512)


def document_id_files(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place and checksum in the token-id files, as read back from them."""
    stored = id_files.stored_ids(table(spark, root, "documents"), tokens.tokenizer_path("word_bpe_49k.json"))
    return stored.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of at most 4096 tokens."""
    packed = packing.packed_documents(table(spark, root, "documents"), tokens.tokenizer_path("word_bpe_49k.json"))
    return packed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The predicted language of every document, from a model that never saw the held-out quarter."""
    documents = table(spark, root, "documents")
    model = language.train_language_model(documents, F.col("lang"), ~language.held_out())
    return language.identify(documents, model).select("doc_id", F.coalesce(language.held_out(), F.lit(False)).alias("held_out"), "lang_pred", "score", "accepted")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and group of every document; groups link texts whose fingerprints differ in at most 4 bits."""
    found = simhash.near_duplicates(table(spark, root, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def benchmark_items(spark: SparkSession, root: str) -> DataFrame:
    """The benchmark's items; the table holds question and answer in one text."""
    return table(spark, root, "benchmark").select("item_id", F.col("text").alias("question"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every benchmark item that a document contains."""
    return decontaminate.contaminated(table(spark, root, "documents"), benchmark_items(spark, root))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """The ten best matches in the whole corpus for every twentieth document."""
    return search.top_documents(table(spark, root, "documents"), F.col("doc_id") % 20 == 0)


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """All pages written to WARC archives, as the archives list them when read back."""
    folder = new_folder(spark, "archives")
    warc.write_archives(table(spark, root, "pages"), folder)
    records = warc.read_archives(spark, folder).where("reason is null")
    return records.select(
        warc.page_number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        warc.page_number("refers_to").alias("refers_to"))


def page_main_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    return main_text.main_texts(table(spark, root, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """The chance that each document is good, from the labels of all but a held-out fifth."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    scored = quality.score_quality(table(spark, root, "documents"), table(spark, root, "labels"), ~held_out)
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding's place on the 32 components of largest variance."""
    return whitening.whiten(table(spark, root, "embeddings"))
