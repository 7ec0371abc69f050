"""Jobs that run each corpus operator with production parameters on a full table in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from tickframe.frames import derive, project
from tickframe.llm.embedding_dedup import find_embedding_duplicates
from tickframe.llm.html_extraction import extract_main_text
from tickframe.llm.jaccard_join import jaccard_join
from tickframe.llm.labels import IS_HELD_OUT
from tickframe.llm.line_dedup import dedup_lines
from tickframe.llm.nearest_neighbours import build_index, search
from tickframe.llm.packing import DEFAULT_TOKENIZER, pack_pieces, tokenise_into_pieces
from tickframe.llm.quality import fit_quality
from tickframe.llm.sentence_pieces import DEFAULT_MODEL, decode_pieces, encode_pieces
from tickframe.llm.toxicity import fit_toxicity
from tickframe.llm.url_filter import Rule, classify_urls, label_junk_pages
from tickframe.session import configure

# Minimum scores for classifying a document as high quality or toxic.
QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.5

URL_RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``pages`` or ``embeddings`` table."""
    configure(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_training_labels(spark: SparkSession, data_dir: str, column: str) -> DataFrame:
    """Read one column of ``labels`` as ``label``, excluding held-out documents."""
    return project(
        read_corpus_table(spark, data_dir, "labels"), "doc_id", label=column
    ).where(f"NOT {IS_HELD_OUT}")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using a Jaccard similarity threshold of 0.9 on three-word shingles."""
    return jaccard_join(
        read_corpus_table(spark, data_dir, "documents"), words=3, threshold=0.9
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and whether it was held out from training."""
    documents = read_corpus_table(spark, data_dir, "documents")
    model = fit_toxicity(documents, read_training_labels(spark, data_dir, "toxic"))
    return _build_predictions(documents, model.probability("text"), TOXICITY_THRESHOLD)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality and whether it was held out from training."""
    documents = read_corpus_table(spark, data_dir, "documents")
    model = fit_quality(documents, read_training_labels(spark, data_dir, "quality"))
    return _build_predictions(documents, model.probability("text"), QUALITY_THRESHOLD)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of an earlier line in the corpus from each document."""
    return derive(
        dedup_lines(read_corpus_table(spark, data_dir, "documents")),
        n_chars="bigint(length(text))",
    )


def sentence_piece_ids(
    spark: SparkSession, data_dir: str, model_file: str = DEFAULT_MODEL
) -> DataFrame:
    """Encode each document as SentencePiece ids and check whether the text round-trips."""
    documents = project(
        read_corpus_table(spark, data_dir, "documents"),
        "doc_id",
        "text",
        text_hash="xxhash64(text)",
    )
    decoded = decode_pieces(encode_pieces(documents, model_file), model_file)
    return project(
        decoded,
        "doc_id",
        "ids",
        "n_chunks",
        n_ids="array_size(ids)",
        restored="xxhash64(text) = text_hash",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, dropping boilerplate such as menus, adverts and comments."""
    extracted = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return project(
        extracted,
        "page_id",
        "url",
        "text",
        "bigint(length(text)) AS n_chars",
        "content_path",
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_file: str = DEFAULT_TOKENIZER
) -> DataFrame:
    """Return the position of each document piece within packed training sequences of 1,024 tokens."""
    return build_packing_manifest(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_file
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL by rule, falling back to how much junk its path template has served."""
    return classify_urls(
        label_junk_pages(read_corpus_table(spark, data_dir, "pages")), URL_RULES
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate vectors using a cosine similarity threshold of 0.95 and flag the one to keep."""
    return find_embedding_duplicates(
        read_corpus_table(spark, data_dir, "embeddings"), threshold=0.95
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every twentieth vector."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return search(build_index(vectors), vectors.where("vec_id % 20 = 0"), neighbours=20)


def build_packing_manifest(
    documents: DataFrame, tokenizer_file: str = DEFAULT_TOKENIZER
) -> DataFrame:
    """Pack the documents, replacing each piece's token ids with their checksum."""
    return pack_pieces(
        derive(
            tokenise_into_pieces(documents, tokenizer_file), ids_crc32="crc32(ids)"
        ).drop("ids")
    )


def _build_predictions(
    documents: DataFrame, score: Column, threshold: float
) -> DataFrame:
    scored = documents.select("doc_id", score.alias("score"))
    held_out_expr = f"nvl({IS_HELD_OUT}, false) AS held_out"
    return project(
        scored,
        "doc_id",
        held_out_expr,
        "score",
        predicted=f"int(score >= {threshold}D)",
    )
