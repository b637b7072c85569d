"""The corpus operators applied to the tables of a folder, with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casewise.llm import (
    boilerplate, curve, languages, neighbours, packing, pieces, private, ranking, simhash, spots, suffix_tree, wrappers)
from casewise.llm.common import read_table, stored

SEQUENCE_TOKENS = 2048
DOCUMENT_END_ID = 1


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold(folds: int) -> F.Column:
    """A document's fold, from a checksum of its id; it stays the same in any order of rows."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(folds))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: plain counts per kind, a digest of the plain spans, all spans."""
    found = private.personal_data(read_table(spark, folder, "documents"))
    plain = F.filter("spans", lambda s: ~s["disguised"])
    told = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    kinds = F.transform(plain, lambda s: s["kind"])
    counts = [F.size(F.array_remove(kinds, kind)) for kind in private.KINDS]
    counts = [(F.size(kinds) - others).cast("long").alias(f"n_{kind}") for kind, others in zip(private.KINDS, counts)]
    return found.select("doc_id", *counts, F.sha2(told(plain), 256).alias("base_sha256"),
                        told(F.col("spans")).alias("spans"),
                        F.size(F.filter("spans", lambda s: s["disguised"])).cast("long").alias("n_disguised"))


def site_unique_text(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without the lines that ten or more sources share."""
    found = boilerplate.without_shared_lines(read_table(spark, folder, "documents"), "source", min_sites=10)
    return found.select("doc_id", "text", F.length("text").cast("long").alias("n_chars"), "lines_removed")


def page_articles(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    found = wrappers.main_text(read_table(spark, folder, "pages"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def spot_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, with their likeness."""
    found = spots.edited_likeness(read_table(spark, folder, "documents"))
    return found.select("doc_id", F.length("text").cast("long").alias("n_chars"),
                        F.sha2("edited", 256).alias("edited_sha256"),
                        spots.fingerprint("signatures").alias("fingerprint"),
                        spots.fingerprint("edited_signatures").alias("edited_fingerprint"),
                        "near_edited", "near_next")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    vectors = read_table(spark, folder, "embeddings")
    return neighbours.nearest(vectors.where("vec_id % 20 = 0"), vectors, k=20)


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document's text is, learned from six sevenths of the documents."""
    docs = read_table(spark, folder, "documents")
    found = suffix_tree.scores(docs, docs.where(fold(7) != 2))
    return found.select("doc_id", (fold(7) == 2).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                        "base_score", "score")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The main language of every document, learned from four fifths of the labelled ones."""
    docs = read_table(spark, folder, "documents")
    found = languages.identify(docs, languages.learn(docs.where(fold(5) != 0)))
    main = F.try_element_at("languages", F.lit(1))
    return found.select("doc_id", (fold(5) == 0).alias("held_out"),
                        F.coalesce(main["lang"], F.lit("und")).alias("lang_pred"),
                        F.coalesce(main["share"], F.lit(0.0)).alias("score"), "languages")


def piece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's piece ids and of the text decoded from them."""
    found = pieces.round_trip(read_table(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model"))
    return found.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's token pieces, packed into sequences of 2,048 tokens."""
    return pack_documents(read_table(spark, folder, "documents"))


def pack_documents(docs: DataFrame) -> DataFrame:
    tokens = packing.token_pieces(docs, tokenizer_file("word_bpe_49k.json"), SEQUENCE_TOKENS, DOCUMENT_END_ID)
    found = tokens.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens")
    return packing.pack(found, SEQUENCE_TOKENS).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents: three-word shingles, at most three differing bits."""
    found = simhash.near_duplicates(read_table(spark, folder, "documents"), shingle_words=3, max_distance=3)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                        "component_id")


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return ranking.rank_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"), k=10)


def curve_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 16 shards of equally many rows, along a curve through language, source and length."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, folder, "documents").select(
        "doc_id", "lang", "source", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"))
    placed = curve.shards(stored(docs, "document-sizes"), ["lang", "source", "size"], count=16)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
