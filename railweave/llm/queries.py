"""Full-table queries that run the corpus operators with production settings, as functions of ``(spark, data_dir)``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railweave.llm.blob_ledger import BlobLedger
from railweave.llm.bpe import decode_documents, encode_documents, load_tokenizer
from railweave.llm.html_extraction import extract_main_text
from railweave.llm.minmax import SimilarityConfig
from railweave.llm.near_duplicates import cluster_near_duplicates
from railweave.llm.packing import assemble_sequences, tokenize_and_split, pack_pieces
from railweave.llm.periodic_runs import find_periodic_runs, most_repeated_run
from railweave.llm.quality_ranker import (
    Ranker,
    fit_ranker,
    preferences_from_labels,
    rank_documents,
)
from railweave.llm.quality_rules import (
    DecisionList,
    evaluate_rules,
    learn_decision_list,
)
from railweave.llm.secret_scan import BASE_RULES, format_spans, scan_for_secrets
from railweave.llm.selection import is_held_out
from railweave.llm.tables import read_corpus_table, read_training_labels
from railweave.llm.top_k import quantize, top_k_search
from railweave.llm.toxicity import fit_toxicity, score_toxicity
from railweave.llm.url_filter import classify_urls, build_url_rules
from railweave.llm.vector_codes import compress_vectors
from railweave.parallel import join_salted
from railweave.storage.workspace import materialize

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT_ID = 2
TOXICITY_THRESHOLD = 0.7
ALLOWED_URLS = ("org/", "com/fr/")
BLOCKED_URLS = ("example.org/es/", "example.org/en/1", "com/de/")

# Brute-force DuckDB reference query for ``nearest_vectors`` that scores every pair.
NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scores AS (
    SELECT query.vec_id AS query_id, other.vec_id, list_inner_product(query.vector, other.vector)::BIGINT AS score
    FROM vectors AS query JOIN vectors AS other ON query.vec_id <> other.vec_id
    WHERE query.vec_id % 50 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scores
QUALIFY rank <= 5
"""


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page URL by the longest matching rule, falling back to host reputation.

    A page is linked to a document if its URL path ends in that document's id. Its outcome is bad if the document
    is labelled low-quality or toxic. Other pages are classified but do not contribute to host reputation.
    """
    pages, labels = (
        read_corpus_table(spark, data_dir, table) for table in ("pages", "labels")
    )
    doc_id = F.regexp_extract(
        "url", r"://[^?#]*/(\d+)(\.html?|/)?([?#]|$)", 1
    ).try_cast("long")
    doc_urls = pages.select("url", doc_id.alias("doc_id")).dropna()
    doc_flags = labels.selectExpr(
        "bigint(doc_id) AS doc_id", "greatest(quality = 0, toxic = 1) AS bad"
    )
    outcomes = join_salted(doc_urls, doc_flags, ["doc_id"], "url")
    return classify_urls(
        pages, outcomes, build_url_rules(spark, ALLOWED_URLS, BLOCKED_URLS)
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, removing menus, adverts and other boilerplate."""
    return extract_main_text(read_corpus_table(spark, data_dir, "pages"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts, and whether it passes the base and learnt rules."""
    evaluated = evaluate_rules(
        read_corpus_table(spark, data_dir, "documents"),
        train_quality_rules(spark, data_dir),
    )
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return evaluated.select("doc_id", *count_columns, "base_failed", "kept", "rule")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and predicted label from a ranker trained without the held-out labels."""
    docs = read_corpus_table(spark, data_dir, "documents")
    labels = read_training_labels(spark, data_dir)
    ranked = rank_documents(docs, train_quality_ranker(spark, data_dir), labels=labels)
    held_out = is_held_out(F.col("doc_id"))
    predicted = F.col("kept").cast("int")
    return ranked.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "quantile",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and most toxic term. Holds out a third of the labels."""
    docs, labels = (
        read_corpus_table(spark, data_dir, table) for table in ("documents", "labels")
    )
    held_out = is_held_out(F.col("doc_id"), n_folds=3, fold=1)
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    scored = score_toxicity(docs, fit_toxicity(docs, labels.filter(~held_out)))
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "term",
    )


def periodic_run_digests(docs: DataFrame) -> DataFrame:
    """Return each document's periodic run count, most repeated run, and digests of its runs and collapsed text."""
    run_lines = r"transform(runs, run -> concat_ws(',', run.start, run.length, run.period) || '\n')"
    return (
        find_periodic_runs(docs)
        .withColumn("top", most_repeated_run(F.col("runs")))
        .selectExpr(
            "doc_id",
            "bigint(size(runs)) AS n_runs",
            "top.*",
            "1000 * top.length div top.period AS exponent_milli",
            f"sha2(array_join({run_lines}, ''), 256) AS runs_sha256",
            "sha2(collapsed, 256) AS collapsed_sha256",
        )
    )


def duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents that share at least 80% of their word bigrams, and flag those kept by deduplication."""
    return cluster_near_duplicates(
        read_corpus_table(spark, data_dir, "documents"),
        SimilarityConfig(shingle_words=2),
    )


def secret_findings(
    spark: SparkSession, data_dir: str, ledger: str | None = None
) -> DataFrame:
    """Return the credential spans in each document, with counts and a digest of the base rules' findings.

    Reusing a ``ledger`` directory makes the scan incremental: only new texts and new rules are processed.
    """
    findings = scan_for_secrets(
        read_corpus_table(spark, data_dir, "documents"), BlobLedger(spark, ledger)
    )
    kinds = [rule.kind for rule in BASE_RULES]
    counts = (
        F.expr(f"bigint(size(filter(spans, span -> span.kind = '{kind}'))) AS n_{kind}")
        for kind in kinds
    )
    base_spans = format_spans(F.filter("spans", lambda span: span.kind.isin(kinds)))
    return findings.select(
        "doc_id",
        *counts,
        F.sha2(base_spans, 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five neighbours of every 50th embedding by inner product, flooring values to multiples of 1/256."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantize(F.col("embedding")).alias("vector"))
    return top_k_search(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's four-byte code and quantization error, its label's total error, and a codebook digest."""
    codes, codebooks, _ = compress_vectors(
        read_corpus_table(spark, data_dir, "embeddings"), carried=["label"]
    )
    # Wrap the label in a struct to make the join null-safe.
    keyed = codes.withColumn("label", F.struct("label"))
    totals = materialize(
        keyed.groupBy("label").agg(
            F.try_sum("error").alias("label_error"), F.expr("count(*) AS n")
        )
    )
    digest = F.sha2(F.lit(",".join(map(str, codebooks.ravel()))), 256).alias(
        "codebooks_sha256"
    )
    return join_salted(keyed, totals, ["label"], "vec_id", "n").select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        digest,
        "clipped",
    )


def token_digests(
    spark: SparkSession, data_dir: str, vocabulary: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token ids and decoded text."""
    tokenizer = load_tokenizer(vocabulary)
    encoded = encode_documents(
        read_corpus_table(spark, data_dir, "documents"), tokenizer
    )
    return decode_documents(encoded, tokenizer).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(cast(ids AS array<string>), ','), 256) AS ids_sha256",
        "sha2(text, 256) AS decoded_sha256",
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, vocabulary: str | None = None
) -> DataFrame:
    """Return each document piece's position in the training sequences, replacing its token ids with a checksum."""
    docs = read_corpus_table(spark, data_dir, "documents")
    pieces = tokenize_and_split(
        docs, load_tokenizer(vocabulary), SEQUENCE_TOKENS, END_OF_DOCUMENT_ID
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def build_training_sequences(
    docs: DataFrame, vocabulary: str | None = None
) -> DataFrame:
    """Tokenize documents and pack their token ids into sequences of at most 1,024 tokens."""
    pieces = tokenize_and_split(
        docs, load_tokenizer(vocabulary), SEQUENCE_TOKENS, END_OF_DOCUMENT_ID
    )
    return assemble_sequences(pack_pieces(pieces, SEQUENCE_TOKENS), SEQUENCE_TOKENS)


def train_quality_rules(spark: SparkSession, data_dir: str) -> DecisionList:
    """Train a decision list on the documents and training labels in ``data_dir``."""
    return learn_decision_list(
        read_corpus_table(spark, data_dir, "documents"),
        read_training_labels(spark, data_dir),
    )


def train_quality_ranker(spark: SparkSession, data_dir: str) -> Ranker:
    """Train a quality ranker on the documents and training labels in ``data_dir``."""
    preferences = preferences_from_labels(read_training_labels(spark, data_dir))
    return fit_ranker(read_corpus_table(spark, data_dir, "documents"), preferences)
