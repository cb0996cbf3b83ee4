"""The operators of this package applied to whole tables, with production settings.

Each function takes a Spark session and the folder that holds the tables.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

import storewright
from storewright.llm import (
    chat, embedding_dedup, jaccard_join, language, mixing, packing, passages, phrases, secrets, token_links, toxicity,
    warc,
)
from storewright.llm import nearest as vectors
from storewright.llm.storage import table
from storewright.session import new_work_dir, use_utc

#: Texts handed to Python at once.  They vary a lot in length, so few keep memory even.
BATCH_ROWS = "500"
#: From this score on a text counts as toxic.
TOXIC_FROM = 0.7


def ready(spark: SparkSession) -> None:
    use_utc(spark, fine_shuffles=False)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)
    # Workers on this machine find the package where this process does; a cluster has it installed or shipped.
    spark.sparkContext.environment.setdefault("PYTHONPATH", str(Path(storewright.__file__).parents[1]))


def _held_out(parts: int, part: int) -> Column:
    """Whether a document teaches a model nothing: one of ``parts`` by the hash of its id, and those without an id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == part, F.lit(True))


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    ready(spark)
    return vectors.nearest(table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The languages of every document, learnt from three quarters of them."""
    ready(spark)
    docs = table(spark, folder, "documents").select("doc_id", "text", "lang")
    model = language.fit(docs.filter(~_held_out(4, 2)))
    found = language.predict(docs, model)
    return found.select("doc_id", _held_out(4, 2).alias("held_out"), "lang_pred", "score", "langs", "shares")


def chat_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Training texts of all conversations that no longer one continues."""
    ready(spark)
    return chat.render(table(spark, folder, "conversations"))


def linked_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate vectors of each label."""
    ready(spark)
    return embedding_dedup.link_embeddings(table(spark, folder, "embeddings"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every piece of every document in training sequences."""
    ready(spark)
    return packing.pack(table(spark, folder, "documents"), tokenizer_file())


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document, with the number of those that look live."""
    ready(spark)
    found = secrets.scan(table(spark, folder, "documents"))
    of_kind = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    sure = F.filter("spans", lambda s: s["kind"].isin([k for k, rule in secrets.KINDS.items() if rule[3]]))
    return found.select(
        "doc_id", of_kind("assign"), of_kind("access"), of_kind("hex"),
        F.sha2(secrets.describe(sure), 256).alias("base_sha256"), secrets.describe(F.col("spans")).alias("spans"),
        F.size(F.filter("spans", lambda s: s["live"])).cast("long").alias("n_live"),
    )


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents repeated so that small sources weigh more, in random order."""
    ready(spark)
    return mixing.mix(table(spark, folder, "documents"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as its WARC record tells it after a round trip through archives."""
    ready(spark)
    archives = new_work_dir(spark, "warc")
    chunks = warc.read_archives(warc.write_archives(table(spark, folder, "pages"), archives), archives)
    return chunks.filter("is_last").select("page_id", "payload_bytes", F.col("digest").alias("payload_digest"), "record_type", "refers_to")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The class of documents with nearly the same text that each one is in."""
    ready(spark)
    return jaccard_join.join_similar(table(spark, folder, "documents"))


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """A lexicon learnt from two thirds of the labelled documents."""
    return toxicity.fit(docs.filter(~_held_out(3, 1)), labels)


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document."""
    ready(spark)
    docs = table(spark, folder, "documents")
    scores = toxicity.score(docs, toxicity_model(docs, table(spark, folder, "labels")))
    return scores.select(
        "doc_id", _held_out(3, 1).alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"), "n_terms"
    )


def linked_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers match in every document, and how common their pairs are."""
    ready(spark)
    pieces = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    documents, _ = token_links.link_tokens(table(spark, folder, "documents"), tokenizer_file(), pieces)
    return documents


def cut_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the passages that an earlier one has."""
    ready(spark)
    return passages.cut_repeats(table(spark, folder, "documents")).drop("spans")


def frequent_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """Each language's phrases whose words belong together."""
    ready(spark)
    return phrases.collocations(table(spark, folder, "documents"))
