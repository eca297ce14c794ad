"""The operators applied to whole tables: each function takes the session and the folder of the tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oncoframe.llm import embedding_neighbors, fingerprints, language_id, ngram_join, personal_data, piece_codec, secret_ledger, source_mix, toxicity, url_rules
from oncoframe.llm.common import fold_of


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def edit_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Invertible sketches of every document and an edited version, with their likeness."""
    return fingerprints.fingerprint_edits(table(spark, folder, "documents"))


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how many secrets of each basic kind its text holds, and where all of them are."""
    found, _ = secret_ledger.scan_versions(table(spark, folder, "documents"))
    base = F.filter("spans", lambda s: s["kind"].isin("assign", "access", "hex"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", count("assign"), count("access"), count("hex"), F.sha2(secret_ledger.listed(base), 256).alias("base_sha256"), secret_ledger.listed(F.col("spans")).alias("spans"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document go into a mix with target weights by source."""
    return source_mix.mix_sources(table(spark, folder, "documents"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's url is allowed or blocked, by rule or by its aliases."""
    return url_rules.judge_urls(table(spark, folder, "pages"))


def shared_ngrams(spark: SparkSession, folder: str) -> DataFrame:
    """Documents joined where their distinct three-word shingles agree to nine tenths."""
    return ngram_join.ngram_components(table(spark, folder, "documents"), n=3, percent=90)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's probability of being toxic, learned from two thirds of the labels."""
    documents, held_out = table(spark, folder, "documents"), fold_of("doc_id", 3) == 1
    model = toxicity.fit_toxicity(documents, table(spark, folder, "labels").where(~held_out))
    scores = toxicity.score_toxicity(documents, model)
    return scores.select("doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.7).cast("int").alias("predicted"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's piece ids, how many they are, and whether they decode to the text."""
    documents = table(spark, folder, "documents")
    coded = piece_codec.PieceCodec(spark).encode(documents)
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_pieces"), "ids", F.sha2("decoded", 256).alias("decoded_sha256"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's language, learned from the labels of three quarters of them."""
    documents, held_out = table(spark, folder, "documents"), fold_of("doc_id", 4) == 2
    network = language_id.fit_language_network(documents.where(~held_out))
    found = language_id.identify_languages(documents, network)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def embedding_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Each embedding's near-copies of its label: how many, the group's smallest id, and whether it stays."""
    return embedding_neighbors.near_copies(table(spark, folder, "embeddings"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how much personal data of each basic kind its text holds, and where all of it is."""
    found = personal_data.find_personal_data(table(spark, folder, "documents"))
    basic = ("email", "ip", "card", "phone")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("spans", lambda s: s["kind"].isin(*basic))
    return found.select("doc_id", *map(count, basic), F.sha2(secret_ledger.listed(base), 256).alias("base_sha256"), secret_ledger.listed(F.col("spans")).alias("spans"))
