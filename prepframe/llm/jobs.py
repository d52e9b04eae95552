"""Ready-made jobs over the tables ``documents``, ``labels``, ``pages`` and ``embeddings`` of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from prepframe.llm import contamination, embeddings, language, mixing, packing, passages, phrases, repetition, simhash, toxicity, urls, warc


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _fold(folds: int) -> Column:
    """A fixed number from 0 to ``folds`` - 1 for each document, to hold some out of training."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def tokenizer_file() -> str:
    """The lower-casing word tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    return simhash.near_duplicates(_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a third of them is held out of training."""
    docs = _table(spark, data_dir, "documents")
    model = language.fit_languages(docs.filter(_fold(3) != 1))
    found = language.predict_languages(docs, model)
    return found.select("doc_id", (_fold(3) == 1).alias("held_out"), "lang_pred", "score")


def document_repetition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, repetition measures and the quality verdict for every document."""
    return repetition.repetition_report(_table(spark, data_dir, "documents"))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the mix takes, beside its source's size and target."""
    plan = mixing.plan_mix(_table(spark, data_dir, "documents"))
    taken = plan.copies.groupBy("doc_id").agg(F.sum("size").alias("taken"))
    texts = plan.texts.alias("t")
    return (texts.join(taken, texts["doc_id"].eqNullSafe(taken["doc_id"]), "left")
            .select("t.doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken")))


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every page to WARC archives and list the records read back from them."""
    folder = warc.write_warc(_table(spark, data_dir, "pages"))
    return (warc.read_warc(spark, folder, with_payload=False)
            .select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"))


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block the address of every page."""
    return urls.judge_urls(_table(spark, data_dir, "pages"))


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Direct links and the component of every vector."""
    return embeddings.similar_vectors(_table(spark, data_dir, "embeddings"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that share a passage of 50 words or more, with the shared spans and those to drop."""
    return passages.shared_passages(_table(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every piece of every document in token sequences of fixed length."""
    pieces = packing.token_pieces(_table(spark, data_dir, "documents"), tokenizer_file())
    return packing.pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document; a fifth of them is held out of training."""
    docs = _table(spark, data_dir, "documents")
    model = toxicity.fit_toxicity(docs, _table(spark, data_dir, "labels").filter(_fold(5) != 0))
    return toxicity.score_toxicity(docs, model).select("doc_id", (_fold(5) == 0).alias("held_out"), "score", "predicted")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document comes verbatim from benchmark items, and from how many of them."""
    found = contamination.benchmark_traces(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def document_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return phrases.collocations(_table(spark, data_dir, "documents"))
